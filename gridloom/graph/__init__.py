"""Graph operators. ``edges`` is an adjacency matrix ``(i, j, v)`` with one row per edge."""

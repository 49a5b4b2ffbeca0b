"""Query plan helpers for the operators: skew-aware joins, grids, ranking, loops and materialization."""

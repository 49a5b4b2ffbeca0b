"""Predefined queries over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

The directory contains the Parquet tables listed in ``gridloom.queries.inputs``. Queries that also
write files accept an ``output_dir``, which defaults to a new path in the cluster's shared directory.

Where a query can be expressed in SQL, a ``*_SQL`` constant next to it gives the DuckDB equivalent,
over views named after the tables. It documents the query and serves as the reference in tests.
"""

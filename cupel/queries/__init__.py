"""Predefined queries over a directory of raw Parquet tables; each is a function of ``(spark, data_dir)``.

Queries that write intermediate tables use a temporary namespace in the cluster's shared scratch directory.
A ``<QUERY>_SQL`` constant holds the equivalent DuckDB SQL, and the tests compare the two results.
"""

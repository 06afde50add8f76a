"""Predefined queries: each takes a Spark session and a dataset directory, and runs a job or report end to end.

A plan only selects inputs and parameters and delegates to the rest of the library. Plans that write tables do so in a
new directory under `spark.checkpoint.dir`. If a plan's result can be expressed in SQL, a `*_SQL` constant follows the
plan. This reference query is written for DuckDB over the same tables, and the tests compare the two results.
"""

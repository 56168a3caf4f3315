"""Predefined jobs that run on a directory of tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding job module. The tests
compare the jobs' output with the results of those queries.
"""

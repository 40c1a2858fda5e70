"""Batch jobs and reports.

A report is a function of ``(spark, data_dir)`` that reads a directory of Parquet tables. The matching
``*_sql`` module defines the equivalent DuckDB query, which the tests use as the reference result.
"""

"""Runnable jobs: each reads the landed tables of a folder and returns a result.

Every job is a function of ``(spark, base)`` where ``base`` is the folder
holding the landed Parquet tables. Some jobs carry a DuckDB statement over
the same tables (a ``*_SQL`` constant beside the job) that states the same
result independently; the test suite compares the two.
"""

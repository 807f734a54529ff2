"""Batch jobs and reports.

Each job's entry point takes ``(spark, data_dir)`` and runs on a directory of tables; the functions above it are
reusable DataFrame transforms. Jobs that write files take an ``out_dir``, which defaults to a new scratch directory.
A ``.sql`` file named after the job holds the DuckDB reference query used by the tests.
"""

"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

Queries that run a job write its output to scratch space under ``spark.checkpoint.dir``, which lasts until the
application ends. To keep the output, call the job in ``plans`` or ``streaming`` with your own output path.

Each module has a ``_sql`` counterpart with equivalent DuckDB queries. The tests compare their results.
"""

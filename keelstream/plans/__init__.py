"""Predefined pipelines that run the jobs and operators over a directory of Parquet tables.

Every plan is a function ``(spark, data_dir) -> DataFrame``. Plans write their output to a new
directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference
queries that define the expected results of the corresponding plan module.
"""

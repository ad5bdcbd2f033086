"""Predefined analytical queries over a directory of Parquet tables, each a function taking ``(spark, data_dir)``.

Each ``*_sql`` module reimplements the corresponding module's queries in DuckDB SQL as an independent check.
"""

"""Batch analyses and jobs, composed from the operators.

Each module defines DataFrame transformations, followed by queries that take ``(spark, data_dir)``
and run them on a dataset directory. The matching ``*_sql`` module has the equivalent DuckDB SQL.
"""

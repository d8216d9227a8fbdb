"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of input tables.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""

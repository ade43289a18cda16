"""Named queries: functions of ``(spark, data_dir)`` that read the input tables and return one DataFrame.

Each module has a matching ``<module>_sql.py`` with independent DuckDB reference queries used by the tests.
"""

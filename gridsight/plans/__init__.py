"""End-to-end jobs: ``job(spark, tables_dir, ...) -> DataFrame``.

Each job reads the grid tables from ``tables_dir`` (``<name>.parquet`` per table), pins
the session zone to UTC and returns a lazy DataFrame.  Some modules also carry a
reference SQL text per job (DuckDB dialect over the same tables) used by the tests.
"""

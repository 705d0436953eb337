"""Jobs: each reads named tables from a data folder and returns a DataFrame.

A job is ``fn(spark, data_dir) -> DataFrame``. Where a job's answer can be
stated in SQL, the module carries it as a DuckDB reference query
(``<NAME>_SQL``) over the same tables, used by the test suite.
"""

"""Named queries over a directory of Parquet tables, each a function of `(spark, table_dir)`.

Each module's `_sql` counterpart has equivalent DuckDB queries, which the tests compare against.
"""

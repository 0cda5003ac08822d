"""Named queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write their result
also take an ``output`` directory, which defaults to a new one in the shared workspace. Each module
has a companion ``*_sql`` module with reference DuckDB SQL that the tests compare results against.
"""

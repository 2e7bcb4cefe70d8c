"""Built-in queries over a folder of Parquet tables. Each is a function taking ``(spark, data_dir)``.

Queries never modify the input tables. Output tables, exports and models are written to ``folder``, which
defaults to a new workspace in the shared checkpoint folder. Working copies always use a new workspace.
Most queries have an equivalent DuckDB SQL statement that the tests use as a reference.
"""

"""Predefined queries over a data directory: each takes ``(spark, data_dir)``, returns a DataFrame.

Queries never modify the data directory. Jobs that write use a temporary warehouse or output under
the session's checkpoint directory, which lasts until the application ends. Each ``*_sql`` module
defines the expected results of its query module in DuckDB SQL, and the tests compare the two.
"""

"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write files also take an ``out_dir``. Each module has a matching ``<module>_sql`` that defines
the same results in plain DuckDB SQL, as a readable reference implementation that the tests compare against.
"""

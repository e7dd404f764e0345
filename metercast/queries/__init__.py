"""Predefined queries: functions that take `(spark, data_dir)` and run one job on a directory of input tables.

The input directory is never modified. Jobs that write use a scratch workspace initialized from those
tables, so queries are safe to experiment with. Each module has a matching `*_sql` module with a
reference implementation in plain DuckDB SQL, which the tests compare the Spark results against.
"""

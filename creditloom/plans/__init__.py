"""The jobs. Each takes a session and the folder of the bank's tables and returns its result.

Jobs that also export tables or write reports take an ``output_dir``. Beside most modules, a
``*_sql`` module states the same results in DuckDB's SQL, as an independent definition for tests.
"""

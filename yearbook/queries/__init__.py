"""Named queries. Each takes a session and a data directory, runs one job and returns its result.

The data directory is read-only. It is either a lake root or contains each table as
``NAME.parquet``. Jobs that write data use an isolated lake in shared scratch space, which is kept
until the application ends, and return the output read back from it.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for tests to compare with.
"""

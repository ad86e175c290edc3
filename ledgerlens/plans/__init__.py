"""Ready-made queries and jobs over a folder of Parquet tables.

Every query function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; the folder holds ``ledger_rows.parquet`` and, where a query
needs them, ``export_lines.parquet``, ``address_tags.parquet`` and
``class_rules.parquet``.  Where a query's result can be stated in plain SQL,
its module carries that SQL (DuckDB dialect, tables as views of the same
names) as a module constant, which the tests compare against.
"""

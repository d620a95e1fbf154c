"""Whole jobs bound to a folder of Parquet tables or to input and output files.

Each table-bound job takes ``(spark, folder)`` where ``folder`` holds the
tables as ``<name>.parquet``.  Where the result can be stated in SQL, the
module keeps that SQL (DuckDB dialect, tables as views under their names)
next to the job as an independent statement of what it returns.
"""

"""End-to-end jobs: each reads the tables of a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds the input tables
as ``<name>.parquet``.  Parameters the analyses hard-code elsewhere (focus
area, k, cut-off days, start dates) are keyword arguments with defaults.
"""

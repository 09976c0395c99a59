"""Composite jobs: each function takes (spark, warehouse) and returns a DataFrame.

``warehouse`` is a folder holding one ``<table>.parquet`` dataset per table.
Where a report can be stated in plain SQL, the module also holds that SQL
(DuckDB dialect, tables as views under their names) as a top-level constant
beside the job; the tests compare the two.
"""

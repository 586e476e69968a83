"""Reports and jobs, each exposed as a function taking a SparkSession and an export folder (``sf_dir``).

An export is read-only and contains one ``<table>.parquet`` per table. Jobs that write data run against
a sandbox warehouse in scratch space to preview their effect on the real one. Queries that can be
expressed in SQL have a DuckDB reference statement next to them, and the tests compare the results.
"""

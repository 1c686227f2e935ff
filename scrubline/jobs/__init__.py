"""Ready-to-run jobs over the outcome tables.

Each job takes a SparkSession and the folder holding the tables and returns
a DataFrame; nothing is collected.  Where a job's result can be stated in
SQL, the module holds that SQL beside the job as a constant (DuckDB dialect,
tables registered as views under their own names) so tests can compare.
"""

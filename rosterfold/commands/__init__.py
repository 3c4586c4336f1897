"""CLI wrappers for the jobs, taking paths instead of DataFrames.

Every public function in these modules is a command. An input table can be plain Parquet or a table
written by another job.
"""

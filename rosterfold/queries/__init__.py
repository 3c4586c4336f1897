"""Predefined reports and jobs over a folder of tables.

Each takes ``(spark, folder)`` and returns a DataFrame. The folder contains ``<table>.parquet`` for
each table listed in the README. Jobs write to a new folder under ``spark.checkpoint.dir`` and
return the written data. ``sql/`` contains equivalent SQL queries that the tests compare against.
"""

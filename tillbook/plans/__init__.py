"""Jobs and queries, grouped by domain. ``tillbook.catalog`` lists them all.

Each query has an entry point of the same name that takes ``(spark, data_dir)`` and reads the
tables. It delegates to a transformation in the same module that takes DataFrames and thresholds.
"""

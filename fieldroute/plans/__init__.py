"""Jobs: each reads its input tables from a folder and returns the result DataFrame.

Every job takes ``(spark, base_dir)`` plus keyword parameters with the documented
defaults, so it can be run as is over a folder of Parquet tables.
"""

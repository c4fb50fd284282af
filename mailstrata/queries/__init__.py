"""Built-in jobs that run on an export folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Jobs that persist tables write them to a new folder under ``spark.checkpoint.dir`` and compute their result
from those tables. To use other dates, inputs or targets, call the underlying functions directly.
"""

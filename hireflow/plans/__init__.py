"""Runnable jobs.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
input tables as ``<name>.parquet``, reads what it needs with the declared
schemas, performs the writes the job owns under the session's output folder
and returns the result as a DataFrame.
"""

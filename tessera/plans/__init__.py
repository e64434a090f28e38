"""Jobs and named queries composed from the operators.

Each public query function takes ``(spark, folder)`` where ``folder`` holds the
raw input tables as ``<name>.parquet``, and returns a DataFrame.
"""

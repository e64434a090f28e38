"""tessera: Spark-native ELT, feature building, data-quality checks and profiling
for daily disk telemetry (SMART readings with failure labels) and taxi trips.

Every operator takes and returns lazy DataFrames; pipelines in ``tessera.plans``
compose them into jobs that read raw tables and write layered Parquet tables.
"""

__all__ = ["registry", "session"]

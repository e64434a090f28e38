"""Readers and writers: raw tables, landing archives, CSV, monthly Parquet, layered tables."""

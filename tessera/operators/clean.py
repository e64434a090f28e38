"""Typing and cleaning of telemetry and failure labels (the Silver layer).

Typing is lenient: a value that does not parse becomes NULL and no row is
dropped; the required-field checks surface those NULLs.  Cleaning splits typed
rows exactly into rows with at least one retained measurement and a quarantine
of rows without any.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import registry as R
from ..functions.keys import sha256_key
from ..functions.parse import (MEASURE_TYPE, clean_code, lenient_decimal, lenient_whole_number,
                               strict_date, strict_timestamp_ntz)

Field = Callable[[str], Column]

SILVER_TELEMETRY_HEAD = ["silver_record_id", "source_file_row_hash_key", "disk_id",
                         "observation_date", "model_code"]
#: Typed tables may carry whether a row has any retained measure, so that splitting them reads no measures.
MEASURED = "has_measure"
SILVER_LINEAGE = ["source_archive", "source_file", "source_row", "source_date",
                  "source_sha256", "bronze_ingested_at"]
CLEAN_HEAD = ["silver_record_id", "disk_id", "observation_date", "model_code",
              "source_archive", "source_file", "source_row", "source_date"]


def column_field(name: str) -> Column:
    """Field accessor for raw rows whose payload is still one column per CSV field."""
    return F.col(name)


def map_field(map_col: str = "raw_record") -> Field:
    """Field accessor for raw rows whose payload is a text map."""
    return lambda name: F.try_element_at(F.col(map_col), F.lit(name))


def source_date_of(member) -> Column:
    """The yyyyMMdd date in a member's file name; NULL when the name carries none."""
    member = F.col(member) if isinstance(member, str) else member
    digits = F.regexp_extract(member, r"(?:^|/)(\d{8})\.(?i:csv)$", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def type_telemetry(raw: DataFrame, field: Field = column_field, measures=R.ALL_MEASURES) -> DataFrame:
    """One typed row per raw row: integer disk id, date, model code and decimal measures (wide)."""
    return raw.select(
        sha256_key("source_archive", "source_file", "source_row").alias("silver_record_id"),
        sha256_key("source_file", "source_sha256").alias("source_file_row_hash_key"),
        lenient_whole_number(field("disk_id")).alias("disk_id"),
        strict_date(field("ds")).alias("observation_date"),
        clean_code(field("model")).alias("model_code"),
        *[lenient_decimal(field(m)).alias(m) for m in measures],
        "source_archive", "source_file", F.col("source_row").cast("bigint").alias("source_row"),
        "source_date", "source_sha256", F.col("ingested_at").alias("bronze_ingested_at"),
    )


def type_events(raw: DataFrame, field: Field = column_field) -> DataFrame:
    """One typed row per raw failure label: disk id, model code, failure moment and date."""
    failure_at = strict_timestamp_ntz(field("failure_time"))
    return raw.select(
        sha256_key("source_archive", "source_file", "source_row").alias("silver_record_id"),
        sha256_key("source_file", "source_sha256").alias("source_file_row_hash_key"),
        lenient_whole_number(field("disk_id")).alias("disk_id"),
        clean_code(field("model")).alias("model_code"),
        failure_at.alias("failure_at"),
        F.to_date(failure_at).alias("failure_date"),
        "source_archive", "source_file", F.col("source_row").cast("bigint").alias("source_row"),
        "source_sha256", F.col("ingested_at").alias("bronze_ingested_at"),
    )


def pack_measures(df: DataFrame, measures: list[str], into: str = "measures",
                  value_type: str = MEASURE_TYPE) -> Column:
    """Map of measure name to value, every name present (NULL values kept)."""
    entries = []
    for m in measures:
        entries += [F.lit(m), F.col(m).cast(value_type)]
    return F.create_map(*entries).alias(into)


def unpack_measures(map_col: str, measures: list[str]) -> list[Column]:
    return [F.try_element_at(F.col(map_col), F.lit(m)).alias(m) for m in measures]


def has_any_measure(measures: list[str]) -> Column:
    """Some measure is non-null: the first non-null of them exists (all share one type)."""
    return F.coalesce(*[F.col(m) for m in measures]).isNotNull()


def all_measures_null(measures: list[str]) -> Column:
    return F.coalesce(*[F.col(m) for m in measures]).isNull()


def drop_unavailable(typed: DataFrame, keep=R.RETAINED_MEASURES, head=CLEAN_HEAD) -> DataFrame:
    """Keep identity, lineage and the retained measures; the empty attributes go."""
    return typed.select(*head, *keep)


def quarantine_all_null(typed: DataFrame, measures=R.RETAINED_MEASURES,
                        head=CLEAN_HEAD) -> tuple[DataFrame, DataFrame]:
    """Exact split on "every retained measure is NULL" into (clean, audit).

    Audit rows gain the year of their file and the quarantine reason.  The two
    predicates are complements, so every typed row lands in exactly one output.
    A ``MEASURED`` column of ``typed`` must tell the same of ``measures``.
    """
    measured = F.col(MEASURED) if MEASURED in typed.columns else has_any_measure(list(measures))
    clean = drop_unavailable(typed.where(measured), measures, head)
    audit = (drop_unavailable(typed.where(~measured), measures, head)
                     .withColumn("source_year", F.year("source_date").cast("int"))
                     .withColumn("audit_reason", F.lit(R.ALL_NULL_REASON)))
    return clean, audit


def specialise_cohort(clean: DataFrame, cohort: str = R.TARGET_COHORT, measures=R.MC1_MEASURES,
                      head=CLEAN_HEAD, col: str = "model_code") -> DataFrame:
    """Rows of one cohort (case-insensitive) with only the attributes it reports."""
    return clean.where(F.upper(F.col(col)) == F.lit(cohort.upper())).select(*head, *measures)


def union_periods(*parts: DataFrame) -> DataFrame:
    """UNION ALL of equally shaped period tables; duplicates are kept."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def period_filter(df: DataFrame, year: int | None, date_col: str = "source_date") -> DataFrame:
    """Rows of one year (by the file's date), or all rows when ``year`` is None."""
    return df if year is None else df.where(F.year(date_col) == F.lit(int(year)))


def incremental_rows(raw: DataFrame, high_water, ts: str = "ingested_at") -> DataFrame:
    """Raw rows strictly newer than the target's high-water mark (all when it is None)."""
    return raw if high_water is None else raw.where(F.col(ts) > F.lit(high_water))

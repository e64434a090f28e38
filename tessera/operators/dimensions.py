"""Dimensional modelling: entity, calendar, time-of-day and code dimensions, and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import date_key, is_weekend, iso_weekday
from ..functions.keys import sha256_key


def entity_dimension(*sources: DataFrame, id_col: str = "disk_id", code_col: str = "model_code",
                     key_name: str = "ssd_key") -> DataFrame:
    """Distinct (id, code) pairs seen in any source, both non-null, with a hash key."""
    pairs = None
    for s in sources:
        p = s.select(id_col, code_col)
        pairs = p if pairs is None else pairs.unionByName(p)
    pairs = pairs.where(F.col(id_col).isNotNull() & F.col(code_col).isNotNull()).distinct()
    return pairs.select(sha256_key(id_col, code_col).alias(key_name), id_col, code_col)


def date_spine(*date_columns: DataFrame) -> DataFrame:
    """Every day from the smallest to the largest date in the inputs, gaps included.

    Each input is a one-column DataFrame of dates.  The bounds are one global
    aggregate; the spine itself has one row per day of that span.
    """
    dates = None
    for d in date_columns:
        d = d.toDF("d")
        dates = d if dates is None else dates.unionByName(d)
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"), d.alias("full_date"),
        F.year(d).cast("int").alias("year"), F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"), F.date_format(d, "MMM").alias("month_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"), F.dayofmonth(d).cast("int").alias("day_of_month"),
        iso_weekday(d).alias("day_of_week"), F.date_format(d, "EEE").alias("day_name"),
        is_weekend(d).alias("is_weekend"))


def observed_date_dimension(df: DataFrame, ts_col: str) -> DataFrame:
    """Calendar rows only for dates that occur (gaps stay); Sunday is day 1."""
    days = df.select(F.to_date(ts_col).alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"), d.alias("full_date"),
        F.year(d).cast("int").alias("year"), F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"), F.dayofweek(d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"), is_weekend(d).alias("is_weekend"))


def time_key(ts) -> F.Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)).cast("int")


# Day periods of the time-of-day dimension, by hour ranges.
DAY_PERIODS = (("Madrugada", 0, 5), ("Mañana", 6, 11), ("Tarde", 12, 17), ("Noche", 18, 23))


def time_dimension(df: DataFrame, ts_col: str) -> DataFrame:
    """Distinct seconds of the day with HHmmss key and a four-part day period."""
    keys = df.select(time_key(ts_col).alias("time_key")).where(F.col("time_key").isNotNull()).distinct()
    hour = (F.col("time_key") / 10000).cast("int")
    minute = ((F.col("time_key") / 100).cast("int") % 100).cast("int")
    second = (F.col("time_key") % 100).cast("int")
    period = None
    for label, lo, hi in DAY_PERIODS:
        cond = hour.between(lo, hi)
        period = F.when(cond, F.lit(label)) if period is None else period.when(cond, F.lit(label))
    return keys.select(
        "time_key", F.format_string("%02d:%02d:%02d", hour, minute, second).alias("time_text"),
        hour.alias("hour"), minute.alias("minute"), second.alias("second"), period.alias("day_period"))


def code_dimension(df: DataFrame, col: str, labels: dict, code_type: str | None = None,
                   keep_null: bool = False, default: str = "Other") -> DataFrame:
    """Distinct codes present in ``df`` with their description (``default`` when unknown)."""
    codes = df.select(F.col(col).alias("code")).distinct()
    if not keep_null:
        codes = codes.where(F.col("code").isNotNull())
    desc = None
    for code, label in labels.items():
        cond = F.col("code") == F.lit(code)
        desc = F.when(cond, F.lit(label)) if desc is None else desc.when(cond, F.lit(label))
    desc = F.lit(default) if desc is None else desc.otherwise(F.lit(default))
    cols = [F.col("code").cast("bigint").alias("code"), desc.alias("description")]
    if code_type is not None:
        cols = [F.lit(code_type).alias("code_type")] + cols
    return codes.select(*cols)


def lookup_dimension(seed: DataFrame, key: str, key_name: str, columns: list[str]) -> DataFrame:
    """A seed lookup whose natural id doubles as the dimension key."""
    return seed.select(F.col(key).cast("int").alias(key_name), *columns)


def snapshot_fact(obs: DataFrame, dim_entity: DataFrame, dim_date: DataFrame, measures,
                  id_col: str = "disk_id", code_col: str = "model_code", date_col: str = "observation_date",
                  entity_key: str = "ssd_key", fact_key: str = "smart_daily_key",
                  date_key_name: str = "observation_date_key", carry=("silver_record_id",)) -> DataFrame:
    """Daily snapshot fact: inner joins on the entity business key and the date.

    Rows whose key parts or date are NULL, or absent from a dimension, are
    dropped.  The calendar is small (one row per day of the data's span) and the
    entity dimension is joined by key; adaptive execution broadcasts it when its
    measured size allows and keeps a shuffle join beyond that.
    """
    ents = dim_entity.select(entity_key, id_col, code_col)
    days = dim_date.select(F.col("full_date").alias(date_col), F.col("date_key").alias(date_key_name))
    joined = obs.join(ents, [id_col, code_col], "inner").join(F.broadcast(days), [date_col], "inner")
    measure_cols = [F.col(m) for m in measures] if isinstance(measures, (list, tuple)) else [measures]
    return joined.select(
        sha256_key(F.col(entity_key), F.date_format(date_col, "yyyy-MM-dd")).alias(fact_key),
        entity_key, date_key_name, date_col, *carry, *measure_cols)


def event_fact(events: DataFrame, dim_entity: DataFrame, dim_date: DataFrame, cohort: str | None = None,
               id_col: str = "disk_id", code_col: str = "model_code", entity_key: str = "ssd_key") -> DataFrame:
    """One additive row per event (failure_count = 1), keyed to entity and date."""
    ents = dim_entity.select(entity_key, id_col, code_col)
    if cohort is not None:
        ents = ents.where(F.upper(F.col(code_col)) == F.lit(cohort.upper()))
    days = dim_date.select(F.col("full_date").alias("failure_date"), F.col("date_key").alias("failure_date_key"))
    joined = events.join(ents, [id_col, code_col], "inner").join(F.broadcast(days), ["failure_date"], "inner")
    return joined.select(
        sha256_key(F.col(entity_key), F.col("silver_record_id")).alias("failure_event_key"),
        entity_key, "failure_date_key", "failure_date", "failure_at",
        F.lit(1).cast("int").alias("failure_count"))

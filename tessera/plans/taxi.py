"""Taxi trip pipeline: monthly files -> ledgered raw table -> clean, deduplicated
trips -> date, time, zone and code dimensions -> trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_key
from ..functions.keys import md5_fingerprint
from ..operators import dimensions as D
from ..operators import quality as Q
from ..sources import trips as T
from ..sources.tables import TableStore, read_table
from .telemetry import store_for

TRIPS, ZONES, LEDGER = "trip_records", "zone_lookup", "load_ledger"

# Code descriptions of the vendor, rate and payment dimensions; other codes are 'Other'.
VENDOR_CODES = {1: "Creative Mobile Technologies, LLC", 2: "Curb Mobility, LLC", 6: "Myle Technologies Inc",
                7: "Helix"}
RATE_CODES = {1: "Standard rate", 2: "JFK", 3: "Newark", 4: "Nassau or Westchester", 5: "Negotiated fare",
              6: "Group ride", 99: "Null/unknown"}
PAYMENT_CODES = {0: "Flex Fare", 1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown",
                 6: "Voided trip"}
CODE_DIMENSIONS = (("vendor", "vendorid", VENDOR_CODES), ("rate", "ratecodeid", RATE_CODES),
                   ("payment", "payment_type", PAYMENT_CODES))
TRIP_FIELD_NAMES = [c for c, _ in T.TRIP_FIELDS]


# ------------------------------------------------------------------ operators

def filter_valid_trips(raw: DataFrame) -> DataFrame:
    """Both times present, dropoff not before pickup, distance, fare and total not negative.
    A NULL in any of these drops the row."""
    pick, drop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    ok = (pick.isNotNull() & drop.isNotNull() & (drop >= pick) & (F.col("trip_distance") >= 0)
          & (F.col("fare_amount") >= 0) & (F.col("total_amount") >= 0))
    return raw.where(F.coalesce(ok, F.lit(False)))


def with_duration(df: DataFrame, start: str = "tpep_pickup_datetime", end: str = "tpep_dropoff_datetime") -> DataFrame:
    """Whole minutes between the two times, each truncated to the minute."""
    minutes = F.timestamp_diff("MINUTE", F.date_trunc("minute", F.col(start)), F.date_trunc("minute", F.col(end)))
    return df.withColumn("trip_duration_minutes", minutes.cast("bigint"))


def trip_fingerprint() -> F.Column:
    """MD5 of vendor, both times, both zones and total, '|'-joined, NULL as ''."""
    ts = "yyyy-MM-dd HH:mm:ss"
    return md5_fingerprint(F.col("vendorid"), F.date_format("tpep_pickup_datetime", ts),
                           F.date_format("tpep_dropoff_datetime", ts), F.col("pulocationid"),
                           F.col("dolocationid"), F.format_string("%.2f", F.col("total_amount")))


def copy_number() -> F.Column:
    """Numbers the copies of each trip_id from 1, those of the earliest file first; the
    remaining columns break ties so the order is repeatable."""
    order = [F.col("_source_file").asc()] + [F.col(c).asc_nulls_last() for c in TRIP_FIELD_NAMES]
    return F.row_number().over(Window.partitionBy("trip_id").orderBy(*order))


def dedupe_by_fingerprint(df: DataFrame) -> DataFrame:
    """One row per trip_id: the copy from the earliest file."""
    return df.withColumn("_rn", copy_number()).where(F.col("_rn") == 1).drop("_rn")


def clean_trips(raw: DataFrame) -> DataFrame:
    valid = with_duration(filter_valid_trips(raw)).withColumn("trip_id", trip_fingerprint())
    return dedupe_by_fingerprint(valid).select(*TRIP_FIELD_NAMES, "trip_duration_minutes", "trip_id",
                                                "_source_file", "_source_year", "_source_month")


def trip_outcomes(raw: DataFrame) -> DataFrame:
    """Every raw trip with its ``outcome``: KEPT by :func:`clean_trips`, REPEATED if it keeps another
    copy, or the first rule that the trip breaks.  Only valid trips are shuffled."""
    pick, drop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")

    def bad(amount: str) -> F.Column:
        return F.col(amount).isNull() | (F.col(amount) < 0)

    broken = (F.when(pick.isNull() | drop.isNull(), "MISSING_TIME").when(drop < pick, "NEGATIVE_DURATION")
               .when(bad("trip_distance"), "BAD_DISTANCE").when(bad("fare_amount"), "BAD_FARE")
               .when(bad("total_amount"), "BAD_TOTAL"))
    judged = raw.withColumn("outcome", broken)
    valid = judged.where(F.col("outcome").isNull()).withColumn("trip_id", trip_fingerprint())
    valid = valid.withColumn("outcome", F.when(copy_number() == 1, "KEPT").otherwise("REPEATED")).drop("trip_id")
    return judged.where(F.col("outcome").isNotNull()).unionByName(valid)


def travel_times(fact: DataFrame, zones: DataFrame, times: DataFrame) -> DataFrame:
    """Median and 90th percentile of the minutes between two zones, by part of the day.

    Trips are counted per minute of duration first, which tasks do before any shuffle.  The
    exact percentiles come from running totals of these counts, so a busy zone needs no sort of
    its trips.  Both dimensions are small whatever the number of trips.
    """
    group = ["pickup_location_key", "dropoff_location_key", "day_period"]
    periods = F.broadcast(times.select("time_key", "day_period"))
    per_minute = (fact.where("pickup_location_key is not null and dropoff_location_key is not null")
                  .join(periods, "time_key").groupBy(*group, "trip_duration_minutes")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")))
    whole = Window.partitionBy(*group)
    so_far = whole.orderBy("trip_duration_minutes").rowsBetween(Window.unboundedPreceding, 0)
    counted = per_minute.withColumn("up_to", F.sum("n").over(so_far)).withColumn("all", F.sum("n").over(whole))

    def percentile(p: int) -> F.Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("all") * p, F.col("trip_duration_minutes")))

    result = counted.groupBy(*group).agg(F.sum("n").alias("trips"), percentile(50).alias("median_minutes"),
                                         percentile(90).alias("p90_minutes"), F.sum("amount").alias("revenue"))
    for role in ("pickup", "dropoff"):
        names = zones.select(F.col("location_key").alias(f"{role}_location_key"), F.col("zone").alias(f"{role}_zone"))
        result = result.join(F.broadcast(names), f"{role}_location_key")
    return result.select(*group, "pickup_zone", "dropoff_zone", "trips", "median_minutes", "p90_minutes", "revenue")


def code_dimensions(clean: DataFrame) -> DataFrame:
    out = None
    for code_type, col, labels in CODE_DIMENSIONS:
        dim = D.code_dimension(clean, col, labels, code_type)
        out = dim if out is None else out.unionByName(dim)
    return out


def zone_dimension(zones: DataFrame) -> DataFrame:
    return D.lookup_dimension(zones, "locationid", "location_key", ["borough", "zone", "service_zone"])


def trip_fact(clean: DataFrame, zones: DataFrame, codes: DataFrame) -> DataFrame:
    """Clean trips keyed to their dimensions; unknown codes get NULL keys.

    The zone dimension is a fixed lookup (265 rows), so it is broadcast; the code
    dimensions hold one row per distinct code and are joined by key.
    """
    zone_keys = F.broadcast(zones.select(F.col("location_key").cast("bigint").alias("_z")))
    fact = clean
    for role, col in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        z = zone_keys.select(F.col("_z").alias(f"_{role}"))
        fact = fact.join(z, fact[col] == z[f"_{role}"], "left")
    for code_type, col, _ in CODE_DIMENSIONS:
        c = codes.where(F.col("code_type") == code_type).select(F.col("code").alias(f"_{code_type}"))
        fact = fact.join(c, fact[col] == c[f"_{code_type}"], "left")
    pick = F.col("tpep_pickup_datetime")
    return fact.select(
        "trip_id", date_key(F.to_date(pick)).alias("date_key"), D.time_key(pick).alias("time_key"),
        F.col("_pickup").cast("int").alias("pickup_location_key"),
        F.col("_dropoff").cast("int").alias("dropoff_location_key"),
        F.col("_payment").alias("payment_key"), F.col("_rate").alias("rate_key"), F.col("_vendor").alias("vendor_key"),
        "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee", "cbd_congestion_fee",
        "trip_duration_minutes", "_source_file", "_source_year", "_source_month")


def zone_day_summary(fact: DataFrame, zones: DataFrame, dates: DataFrame) -> DataFrame:
    z = F.broadcast(zones.select(F.col("location_key").alias("pickup_location_key"), "borough", "zone"))
    d = dates.select("date_key", "full_date")
    joined = fact.join(z, "pickup_location_key", "left").join(d, "date_key", "left")
    unmatched = F.col("pickup_location_key").isNull()
    return (joined.select(F.when(unmatched, F.lit("UNMATCHED")).otherwise(F.col("borough")).alias("borough"),
                          F.when(unmatched, F.lit("UNMATCHED")).otherwise(F.col("zone")).alias("zone"),
                          "full_date", "passenger_count", "trip_distance", "total_amount")
                  .groupBy("borough", "zone", "full_date")
                  .agg(F.count(F.lit(1)).alias("trips"),
                       F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers"),
                       F.coalesce(F.sum("trip_distance"), F.lit(0.0)).alias("distance"),
                       F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue")))


def trip_relationships(clean: DataFrame, zones: DataFrame, codes: DataFrame) -> DataFrame:
    parents = [("pulocationid", zones.select(F.col("location_key").cast("bigint").alias("k"))),
               ("dolocationid", zones.select(F.col("location_key").cast("bigint").alias("k")))]
    parents += [(col, codes.where(F.col("code_type") == t).select(F.col("code").alias("k")))
                for t, col, _ in CODE_DIMENSIONS]
    out = None
    for col, parent in parents:
        orphans = (clean.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("code"))
                        .agg(F.count(F.lit(1)).alias("trips"))
                        .join(parent.withColumnRenamed("k", "code"), "code", "left_anti")
                        .select(F.lit(col).alias("fk_column"), F.col("code").cast("bigint"), "trips"))
        out = orphans if out is None else out.unionByName(orphans)
    return out


# ------------------------------------------------------------------ lazy layers

def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every monthly file typed with lineage (one load time per file: the first
    time this plan runs), as a full load would write it."""
    return T.with_lineage(read_table(spark, folder, TRIPS))


def stg(spark: SparkSession, folder: str) -> DataFrame:
    return clean_trips(raw_trips(spark, folder))


# --------------------------------------------------------------------- pipeline

def run_trip_pipeline(spark: SparkSession, folder: str, store: TableStore | None = None,
                      ledger: DataFrame | None = None) -> dict:
    """Load new files, rebuild clean trips and dimensions in full, write the fact
    partitioned by pickup month, and test the star schema."""
    store = store or store_for(spark, "taxi")
    trips = read_table(spark, folder, TRIPS)
    appended, failed = T.load_new_files(spark, store, trips, ledger)
    raw = store.read("bronze", "trips_raw")
    clean = store.overwrite(clean_trips(raw), "silver", "stg_trips_clean")
    zones = store.overwrite(zone_dimension(read_table(spark, folder, ZONES)), "gold", "dim_zone")
    codes = code_dimensions(clean)
    for code_type, _, _ in CODE_DIMENSIONS:
        store.overwrite(codes.where(F.col("code_type") == code_type), "gold", f"dim_{code_type}")
    codes = store.read("gold", "dim_vendor").unionByName(store.read("gold", "dim_rate")) \
                 .unionByName(store.read("gold", "dim_payment"))
    dates = store.overwrite(D.observed_date_dimension(clean, "tpep_pickup_datetime"), "gold", "dim_date")
    times = store.overwrite(D.time_dimension(clean, "tpep_pickup_datetime"), "gold", "dim_time")
    fact = trip_fact(clean, zones, codes).withColumn("pickup_month", (F.col("date_key") / 100).cast("int"))
    written = store.overwrite(fact, "gold", "fct_trips", ["pickup_month"]).drop("pickup_month")
    tests = {
        "not_null_trip_id": Q.not_null(written, ["trip_id", "date_key", "time_key"], "trip_id", "fct_trips").count(),
        "unique_trip_id": Q.unique(written, ["trip_id"]).count(),
        "relationships": trip_relationships(clean, zones, codes).count(),
        "date_keys": Q.relationships(written, ["date_key"], dates, ["date_key"]).count(),
        "time_keys": Q.relationships(written, ["time_key"], times, ["time_key"]).count(),
    }
    return {"store": store, "ledger_rows": appended, "failed": failed, "fact": written, "tests": tests,
            "clean": clean, "zones": zones, "codes": codes, "dates": dates, "times": times}


# ------------------------------------------------------------------ named queries

def trip_raw_with_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every monthly file loaded (one load per file) into the raw trips table."""
    store = store_for(spark, "trips_raw")
    T.load_new_files(spark, store, read_table(spark, folder, TRIPS))
    return store.read("bronze", "trips_raw").select(*[c for c, _ in T.TRIP_FIELDS + T.LINEAGE])


def trip_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows appended by loading the files not yet logged SUCCESS."""
    store = store_for(spark, "trips_incremental")
    appended, _ = T.load_new_files(spark, store, read_table(spark, folder, TRIPS), read_table(spark, folder, LEDGER))
    return appended


def trip_load_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return T.load_inventory(read_table(spark, folder, TRIPS), read_table(spark, folder, LEDGER))


def trip_ledger_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return T.ledger_year_totals(read_table(spark, folder, LEDGER))


def stg_trips_clean(spark: SparkSession, folder: str) -> DataFrame:
    return stg(spark, folder)


def dim_trip_date(spark: SparkSession, folder: str) -> DataFrame:
    return D.observed_date_dimension(stg(spark, folder), "tpep_pickup_datetime")


def dim_trip_time(spark: SparkSession, folder: str) -> DataFrame:
    return D.time_dimension(stg(spark, folder), "tpep_pickup_datetime")


def dim_trip_codes(spark: SparkSession, folder: str) -> DataFrame:
    return code_dimensions(stg(spark, folder))


def dim_zone(spark: SparkSession, folder: str) -> DataFrame:
    return zone_dimension(read_table(spark, folder, ZONES))


def fct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact as written by the full pipeline run (partitioned by pickup month)."""
    out = run_trip_pipeline(spark, folder)
    if any(out["tests"].values()) and out["tests"]["unique_trip_id"]:
        raise RuntimeError(f"star schema tests failed: {out['tests']}")
    return out["fact"]


def trips_by_zone_and_day(spark: SparkSession, folder: str) -> DataFrame:
    clean = stg(spark, folder)
    zones = zone_dimension(read_table(spark, folder, ZONES))
    fact = trip_fact(clean, zones, code_dimensions(clean))
    return zone_day_summary(fact, zones, D.observed_date_dimension(clean, "tpep_pickup_datetime"))


def trip_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and money per file and outcome of cleaning; dropped trips go to a quarantine table."""
    store = store_for(spark, "trips_audit")
    outcomes = store.overwrite(trip_outcomes(raw_trips(spark, folder)), "silver", "trip_outcomes")
    store.overwrite(outcomes.where("outcome != 'KEPT'"), "silver", "trips_quarantine")
    return (outcomes.groupBy(F.col("_source_file").alias("source_file"), "outcome")
                    .agg(F.count(F.lit(1)).alias("row_count"), F.sum("total_amount").alias("total_amount")))


def zone_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and slow travel times between zones, from the written star schema."""
    out = run_trip_pipeline(spark, folder)
    return travel_times(out["fact"], out["zones"], out["times"])


def check_trip_relationships(spark: SparkSession, folder: str) -> DataFrame:
    clean = stg(spark, folder)
    return trip_relationships(clean, zone_dimension(read_table(spark, folder, ZONES)), code_dimensions(clean))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the input tables (registered as views under their
# names) that state what the queries above return; the tests compare them.

TRIP_LEDGER_YEAR_TOTALS_SQL = """
SELECT CAST(source_year AS INTEGER) AS source_year, count(*) AS files,
       CAST(coalesce(sum(row_count), 0) AS BIGINT) AS logged_rows
FROM load_ledger WHERE status = 'SUCCESS' GROUP BY source_year
"""

TRIP_LOAD_INVENTORY_SQL = r"""
WITH per AS (
  SELECT source_file, count(*) AS row_count, min(tpep_pickup_datetime) AS min_pickup,
         max(tpep_pickup_datetime) AS max_pickup
  FROM trip_records GROUP BY source_file),
latest AS (
  SELECT source_file, status AS ledger_status, row_count AS ledger_row_count
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC) AS rn FROM load_ledger)
  WHERE rn = 1)
SELECT p.source_file,
       CAST(regexp_extract(p.source_file, 'tripdata_(\d{4})-(\d{2})', 1) AS INTEGER) AS source_year,
       CAST(regexp_extract(p.source_file, 'tripdata_(\d{4})-(\d{2})', 2) AS INTEGER) AS source_month,
       p.row_count, p.min_pickup, p.max_pickup, l.ledger_status, l.ledger_row_count
FROM per p LEFT JOIN latest l USING (source_file)
"""

DIM_ZONE_SQL = """
SELECT CAST(locationid AS INTEGER) AS location_key, borough, zone, service_zone FROM zone_lookup
"""

VALID_TRIPS_SQL = """
SELECT * FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND tpep_dropoff_datetime >= tpep_pickup_datetime AND trip_distance >= 0
  AND fare_amount >= 0 AND total_amount >= 0
"""

CLEAN_TRIPS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY source_file) AS rn FROM (
    SELECT *, md5(concat_ws('|', coalesce(CAST(vendorid AS VARCHAR), ''),
                   coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), ''),
                   coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), ''),
                   coalesce(CAST(pulocationid AS VARCHAR), ''), coalesce(CAST(dolocationid AS VARCHAR), ''),
                   coalesce(printf('%.2f', total_amount), ''))) AS trip_id
    FROM ({VALID_TRIPS_SQL})))
WHERE rn = 1
"""

DIM_TRIP_DATE_SQL = f"""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       strftime(d, '%a') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS d FROM ({VALID_TRIPS_SQL}))
"""

DIM_TRIP_TIME_SQL = f"""
SELECT time_key, printf('%02d:%02d:%02d', h, m, s) AS time_text, h AS hour, m AS minute, s AS second,
       CASE WHEN h <= 5 THEN 'Madrugada' WHEN h <= 11 THEN 'Mañana' WHEN h <= 17 THEN 'Tarde' ELSE 'Noche' END
         AS day_period
FROM (SELECT DISTINCT CAST(hour(tpep_pickup_datetime) * 10000 + minute(tpep_pickup_datetime) * 100
                           + CAST(floor(second(tpep_pickup_datetime)) AS INTEGER) AS INTEGER) AS time_key,
             CAST(hour(tpep_pickup_datetime) AS INTEGER) AS h, CAST(minute(tpep_pickup_datetime) AS INTEGER) AS m,
             CAST(floor(second(tpep_pickup_datetime)) AS INTEGER) AS s
      FROM ({VALID_TRIPS_SQL}))
"""

TRIPS_BY_ZONE_AND_DAY_SQL = f"""
SELECT coalesce(z.borough, 'UNMATCHED') AS borough, coalesce(z.zone, 'UNMATCHED') AS zone,
       CAST(t.tpep_pickup_datetime AS DATE) AS full_date, count(*) AS trips,
       CAST(coalesce(sum(t.passenger_count), 0) AS BIGINT) AS passengers,
       coalesce(sum(t.trip_distance), 0) AS distance, coalesce(sum(t.total_amount), 0) AS revenue
FROM ({CLEAN_TRIPS_SQL}) t LEFT JOIN zone_lookup z ON z.locationid = t.pulocationid
GROUP BY 1, 2, 3
"""

CHECK_TRIP_RELATIONSHIPS_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
codes AS (
  SELECT 'pulocationid' AS fk_column, pulocationid AS code FROM c
  UNION ALL SELECT 'dolocationid', dolocationid FROM c)
SELECT fk_column, CAST(code AS BIGINT) AS code, count(*) AS trips
FROM codes WHERE code IS NOT NULL AND code NOT IN (SELECT locationid FROM zone_lookup)
GROUP BY 1, 2
"""

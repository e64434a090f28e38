"""Monthly trip files: typed load with lineage, ledger-driven incremental loads, inventory."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import TableStore

# The 20 source fields of a monthly trip file and their types.
TRIP_FIELDS = [
    ("vendorid", "bigint"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"), ("trip_distance", "double"), ("ratecodeid", "bigint"),
    ("store_and_fwd_flag", "string"), ("pulocationid", "bigint"), ("dolocationid", "bigint"),
    ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"), ("airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
]
LINEAGE = [("_source_file", "string"), ("_source_year", "int"), ("_source_month", "int"),
           ("_loaded_at", "timestamp_ntz")]
LEDGER_COLUMNS = ["source_file", "source_year", "source_month", "loaded_at", "row_count", "status"]
LEDGER_SCHEMA = ("source_file string, source_year int, source_month int, loaded_at timestamp_ntz, "
                 "row_count bigint, status string")
SUCCESS, FAILED = "SUCCESS", "FAILED"


def file_year(col) -> F.Column:
    return F.regexp_extract(col, r"tripdata_(\d{4})-(\d{2})", 1).cast("int")


def file_month(col) -> F.Column:
    return F.regexp_extract(col, r"tripdata_(\d{4})-(\d{2})", 2).cast("int")


def with_lineage(rows: DataFrame, file_col: str = "source_file", loaded_at=None) -> DataFrame:
    """Cast the 20 fields and add source file, its year and month, and the load time."""
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None \
        else F.current_timestamp().cast("timestamp_ntz")
    return rows.select(*[F.col(c).cast(t).alias(c) for c, t in TRIP_FIELDS],
                       F.col(file_col).alias("_source_file"), file_year(F.col(file_col)).alias("_source_year"),
                       file_month(F.col(file_col)).alias("_source_month"), stamp.alias("_loaded_at"))


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def load_file(store: TableStore, rows: DataFrame, source_file: str, loaded_at: dt.datetime,
              layer: str = "bronze", name: str = "trips_raw") -> int:
    """Load one monthly file; reloading a file replaces its rows (its partition)."""
    part = with_lineage(rows.where(F.col("source_file") == source_file), loaded_at=loaded_at)
    store.merge_partitions(part, layer, name, "_source_file")
    return store.read(layer, name).where(F.col("_source_file") == source_file).count()


def load_new_files(spark: SparkSession, store: TableStore, trips: DataFrame, ledger: DataFrame | None = None,
                   layer: str = "bronze", name: str = "trips_raw", ledger_name: str = "load_ledger",
                   run_time: dt.datetime | None = None):
    """Load every file without a SUCCESS ledger row; append one ledger row per file.

    Each file is its own load: a failure is logged FAILED and later files still
    load.  The ledger row is appended only after the file's rows are written, so a
    run stopped part-way resumes with the files it had not finished.  Returns
    (appended ledger rows, failed files).
    """
    if ledger is not None and not store.exists(layer, ledger_name):
        store.append(ledger.select(*LEDGER_COLUMNS), layer, ledger_name)
    current = store.read(layer, ledger_name) if store.exists(layer, ledger_name) else \
        spark.createDataFrame([], LEDGER_SCHEMA)
    done = current.where(F.col("status") == SUCCESS).select("source_file").distinct()
    # one name per monthly file: a small control-plane list
    todo = [r[0] for r in trips.select("source_file").distinct().join(done, "source_file", "left_anti")
            .orderBy("source_file").collect()]
    run_time = run_time or now_utc()
    appended, failed = [], []
    if not todo:
        return spark.createDataFrame([], LEDGER_SCHEMA), failed
    try:  # fast path: every new file in one job; per-file loads only when it fails
        batch = with_lineage(trips.where(F.col("source_file").isin(*todo)), loaded_at=run_time)
        store.merge_partitions(batch, layer, name, "_source_file")
        counts = {r[0]: r[1] for r in store.read(layer, name).where(F.col("_source_file").isin(*todo))
                  .groupBy("_source_file").count().collect()}
        rows = [(f, _year(f), _month(f), run_time, counts.get(f, 0), SUCCESS) for f in todo]
        store.append(spark.createDataFrame(rows, LEDGER_SCHEMA), layer, ledger_name)
        return spark.createDataFrame(rows, LEDGER_SCHEMA), failed
    except Exception as error:
        logging.getLogger(__name__).warning("loading %d files together failed, trying each alone: %s", len(todo), error)
    for f in todo:
        try:
            count = load_file(store, trips, f, run_time, layer, name)
            row = (f, _year(f), _month(f), run_time, count, SUCCESS)
        except Exception:  # the file is logged FAILED; later files still load
            failed.append(f)
            row = (f, _year(f), _month(f), run_time, None, FAILED)
        store.append(spark.createDataFrame([row], LEDGER_SCHEMA), layer, ledger_name)
        appended.append(row)
    return spark.createDataFrame(appended, LEDGER_SCHEMA), failed


def _year(f: str):
    import re
    m = re.search(r"tripdata_(\d{4})-(\d{2})", f)
    return int(m.group(1)) if m else None


def _month(f: str):
    import re
    m = re.search(r"tripdata_(\d{4})-(\d{2})", f)
    return int(m.group(2)) if m else None


def load_inventory(trips: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file: rows, pickup span and the ledger's latest status and count."""
    per = trips.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"),
                                           F.min("tpep_pickup_datetime").alias("min_pickup"),
                                           F.max("tpep_pickup_datetime").alias("max_pickup"))
    latest = ledger.groupBy("source_file").agg(
        F.max_by(F.struct(F.col("status").alias("ledger_status"), F.col("row_count").alias("ledger_row_count")),
                 F.col("loaded_at")).alias("_l"))
    out = per.join(latest, "source_file", "left")
    return out.select("source_file", file_year(F.col("source_file")).alias("source_year"),
                      file_month(F.col("source_file")).alias("source_month"), "row_count",
                      F.col("min_pickup").cast("timestamp_ntz").alias("min_pickup"),
                      F.col("max_pickup").cast("timestamp_ntz").alias("max_pickup"),
                      F.col("_l.ledger_status").alias("ledger_status"),
                      F.col("_l.ledger_row_count").alias("ledger_row_count"))


def ledger_year_totals(ledger: DataFrame) -> DataFrame:
    ok = ledger.where(F.col("status") == SUCCESS)
    return ok.groupBy(F.col("source_year").cast("int").alias("source_year")).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("logged_rows"))


def latest_per_key(df: DataFrame, key: list[str], order) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

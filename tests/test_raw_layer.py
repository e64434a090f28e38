"""Raw-layer upsert rules, incremental typing and reruns."""

import datetime as dt
import time

from pyspark.sql import functions as F

from tessera.operators.envelope import fold_batches
from tessera.operators.quality import multiset_difference
from tessera.plans import telemetry as T
from tessera.sources.tables import TableStore

T0 = dt.datetime(2026, 1, 1)


def ts(h):
    return T0 + dt.timedelta(hours=h)


def test_fold_keeps_earliest_time_of_last_unchanged_run(spark):
    rows = [("a", "f", 2, ts(1), "h1"), ("a", "f", 2, ts(2), "h2"), ("a", "f", 2, ts(3), "h2"),
            ("a", "f", 3, ts(1), "h9"), ("a", "f", 3, ts(2), "h9"),
            ("a", "f", 4, ts(1), "h1"), ("a", "f", 4, ts(2), "h2"), ("a", "f", 4, ts(3), "h1"),
            ("a", "f", 4, ts(3), "h1")]  # a copy delivered twice in one batch
    df = spark.createDataFrame(rows, "source_archive string, source_file string, source_row long, "
                                     "ingested_at timestamp, source_sha256 string")
    out = {r["source_row"]: (r["ingested_at"], r["source_sha256"]) for r in fold_batches(df).collect()}
    assert out[2] == (ts(2), "h2")
    assert out[3] == (ts(1), "h9")
    assert out[4] == (ts(3), "h1")


def test_fold_is_idempotent_when_batches_are_replayed(spark):
    rows = [("a", "f", 2, ts(1), "h1"), ("a", "f", 2, ts(2), "h2"), ("a", "f", 2, ts(3), "h2")]
    df = spark.createDataFrame(rows, "source_archive string, source_file string, source_row long, "
                                     "ingested_at timestamp, source_sha256 string")
    once = fold_batches(df)
    again = fold_batches(once.unionByName(df))
    assert sorted(once.collect()) == sorted(again.collect())


def test_incremental_loads_equal_one_full_load(spark, sf0001):
    raw = T.raw_telemetry(spark, sf0001)
    listing = spark.read.parquet(f"{sf0001}/landing_listing.parquet")
    first = T.store_for(spark, "test_full")
    full = T.load_raw_telemetry(spark, first, raw, listing)
    typed_full = T.merge_typed(first, full, "smart_typed", T.telemetry_typer)
    second = T.store_for(spark, "test_incremental")
    cut = raw.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    for part in (raw.where(F.unix_micros("ingested_at") <= cut), raw, raw):
        inc = T.load_raw_telemetry(spark, second, part, listing)
        typed_inc = T.merge_typed(second, inc, "smart_typed", T.telemetry_typer)

    def norm(df):
        return df.select(*[F.to_json(F.map_entries(c)).alias(c) if c in ("measures", "raw_record") else F.col(c)
                           for c in df.columns])
    assert norm(full).exceptAll(norm(inc)).count() == 0 and norm(inc).exceptAll(norm(full)).count() == 0
    assert norm(typed_full).exceptAll(norm(typed_inc)).count() == 0
    assert typed_inc.count() == typed_full.count() == full.count()


def test_lazy_typed_rows_equal_written_typed_table(spark, sf0001):
    store = T.store_for(spark, "test_lazy")
    raw = T.load_raw_telemetry(spark, store, T.raw_telemetry(spark, sf0001),
                               spark.read.parquet(f"{sf0001}/landing_listing.parquet"))
    written = T.merge_typed(store, raw, "smart_typed", T.telemetry_typer)
    lazy = T.typed_telemetry(spark, sf0001)
    cols = ["silver_record_id", "disk_id", "observation_date", "model_code", "bronze_ingested_at", "source_sha256"]
    diff = multiset_difference(written.select(*cols), lazy.select(*cols), "ONLY_WRITTEN", "ONLY_LAZY")
    assert diff.count() == 0
    assert written.count() == lazy.count() > 0


def test_written_tables_leave_no_shuffle_files(spark, shuffle_files, tmp_path):
    before = shuffle_files()
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    store = TableStore(spark, str(tmp_path))
    store.stage(rows, "silver", "staged", "once")
    store.merge_partitions(rows, "silver", "merged", "k")
    deadline = time.time() + 20
    while shuffle_files() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert store.read("silver", "merged").count() == 7

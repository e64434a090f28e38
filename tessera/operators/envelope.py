"""Raw-layer envelope and the batch upsert rules of the raw (Bronze) layer.

A raw table keeps one row per record key with the payload as a text map, the
SHA-256 of that map and the time of the load batch it came from.  Re-delivered
records replace the payload only when its hash changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import json_sha256
from ..functions.parse import blank_to_null

RECORD_KEY = ["source_archive", "source_file", "source_row"]
RAW_COLUMNS = ["source_archive", "source_file", "source_row", "source_date",
               "source_sha256", "raw_record", "ingested_at"]


def to_raw_envelope(df: DataFrame, payload_cols: list[str],
                    lineage_cols: tuple[str, ...] = ("source_archive", "source_file", "source_row",
                                                     "source_date", "ingested_at")) -> DataFrame:
    """Pack the payload columns into ``raw_record`` (keys in ascending byte order,
    '' as NULL, NULL entries kept) and hash its compact JSON into ``source_sha256``."""
    keys = sorted(payload_cols, key=lambda k: k.encode("utf-8"))
    entries = []
    for k in keys:
        entries += [F.lit(k), blank_to_null(F.col(k).cast("string"))]
    record = F.create_map(*entries)
    return (df.select(*lineage_cols, record.alias("raw_record"))
              .withColumn("source_sha256", json_sha256(F.col("raw_record")))
              .select(*[c for c in RAW_COLUMNS if c in set(lineage_cols) | {"raw_record", "source_sha256"}]))


def fold_batches(rows: DataFrame, key: list[str] = RECORD_KEY, ts: str = "ingested_at",
                 hash_col: str = "source_sha256") -> DataFrame:
    """State left by applying load batches one at a time, in ``ts`` order, per key.

    Rule per batch: a new key inserts; an equal hash changes nothing; a different
    hash replaces the payload and hash and stamps the batch time.  Hence the result
    holds the latest batch's payload, and ``ts`` is the earliest batch time from
    which the hash never changed.  Rows equal in key and ``ts`` are one record.

    The whole sequence is resolved with one shuffle on the key: a window holding
    the key's batches yields the last hash, the last time it differed, and the
    first batch after that.  A current table row may be part of ``rows``: its
    ``ts`` is the start of its unchanged run, so folding it with newer batches
    gives the same state as upserting them into it, and re-applying batches that
    are already folded in changes nothing.
    """
    # one exchange on the key serves both the copy removal and the window
    rows = rows.repartition(*key).dropDuplicates(key + [ts])
    by_key = Window.partitionBy(*key)
    last_ts = F.max(ts).over(by_key)
    last_hash = F.max_by(F.col(hash_col), F.col(ts)).over(by_key)
    marked = rows.withColumn("_last_ts", last_ts).withColumn("_last_hash", last_hash)
    changed_at = F.max(F.when(~F.col(hash_col).eqNullSafe(F.col("_last_hash")), F.col(ts))).over(by_key)
    marked = marked.withColumn("_changed_at", changed_at)
    stable_from = F.min(F.when(F.col("_changed_at").isNull() | (F.col(ts) > F.col("_changed_at")),
                               F.col(ts))).over(by_key)
    return (marked.withColumn("_stable_from", stable_from)
                  .where(F.col(ts) == F.col("_last_ts"))
                  .withColumn(ts, F.col("_stable_from"))
                  .drop("_last_ts", "_last_hash", "_changed_at", "_stable_from"))


def upsert_changed(target: DataFrame | None, staged: DataFrame, key: list[str] = RECORD_KEY,
                   ts: str = "ingested_at", hash_col: str = "source_sha256") -> DataFrame:
    """New state of the target's rows for the keys in ``staged`` (and new keys).

    Only touched keys are returned; callers rewrite the partitions holding them.
    """
    if target is None:
        return fold_batches(staged, key, ts, hash_col)
    touched = target.join(staged.select(*key).distinct(), key, "left_semi")
    return fold_batches(touched.unionByName(staged.select(*target.columns)), key, ts, hash_col)


def reconcile_load(staged: DataFrame, target: DataFrame, key: list[str] = RECORD_KEY) -> DataFrame:
    """Staged record keys missing from the target after a load (empty means complete)."""
    return staged.select(*key).distinct().join(target.select(*key), key, "left_anti")


def correction_log(rows: DataFrame, payload_cols: list[str], key: list[str] = RECORD_KEY,
                   ts: str = "ingested_at") -> DataFrame:
    """Every value that a later delivery of a record changed: ``column_name``, ``old_value``, ``new_value``.

    Each delivery is compared with the one before it; '' counts as NULL, and rows equal in key and
    ``ts`` are one delivery.  Digests tell which records changed at all, so only those few carry
    their payload through the comparison.
    """
    values = F.array(*[blank_to_null(F.col(c).cast("string")) for c in payload_cols])
    texts = rows.select(*key, ts, values.alias("values"))
    changed = (texts.select(*key, F.sha2(F.to_json("values"), 256).alias("digest")).groupBy(*key)
                    .agg(F.min("digest").alias("least"), F.max("digest").alias("greatest"))
                    .where("least != greatest").select(*key))
    deliveries = texts.join(changed, key, "left_semi").dropDuplicates([*key, ts])
    before = F.lag("values").over(Window.partitionBy(*key).orderBy(ts))
    names = F.array(*[F.lit(c.lower()) for c in payload_cols])
    compared = F.arrays_zip(names.alias("column_name"), F.col("before").alias("old_value"),
                            F.col("values").alias("new_value"))
    differing = F.filter(compared, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return (deliveries.withColumn("before", before).where(F.col("before").isNotNull())
                      .select(*key, ts, F.inline(differing).alias("column_name", "old_value", "new_value")))

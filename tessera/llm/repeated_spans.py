"""Removing long passages that occur earlier in the corpus.

Twenty consecutive words are an edge of a De Bruijn graph.  Consecutive edges that share
their least word group (their anchor) are compacted into one path at once, within the
document, so only about every ninth word makes a row.  Equal edges always have equal
anchors: paths whose anchor occurs once are dropped, paths that repeat as a whole are
settled by one comparison, and only where paths with one anchor differ, at the ends of
repeated passages, are single edges compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_table, saved, with_small
from tessera.session import ship_library

WINDOW_WORDS = 20
ANCHOR_WORDS = 4
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values."""
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= FACTOR
        out += hashes[i:i + n]
    return out


def document_paths(text: bytes, window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The paths of a text: each one's anchor and first edge, and the hashes of all edges."""
    words = text.split()
    if len(words) < window:
        return (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.uint64)
    group = min(ANCHOR_WORDS, window)
    groups = _rolled(hashes, group)
    nearby = np.lib.stride_tricks.sliding_window_view(groups, window - group + 1)
    anchor_at = nearby.argmin(axis=1) + np.arange(len(nearby))
    starts = np.concatenate(([0], np.flatnonzero(np.diff(anchor_at)) + 1))
    return groups[anchor_at[starts]], starts, _rolled(hashes, window)


def _read(documents: DataFrame, window: int, columns: str) -> DataFrame:
    """Run :func:`document_paths` over all texts and return what ``columns`` names.

    ``anchor`` alone; the paths, each with its number ``n`` of edges and a hash of them all;
    or the single edges in the ranges that ``wanted`` bounds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids, texts, wanted = part.column(0), part.column(1).to_pylist(), part.column(2).to_pylist()
                rows: dict[str, list[np.ndarray]] = {name: [] for name in ("row", "anchor", "start", "n", "path", "edge")}
                for row, text in enumerate(texts):
                    anchors, starts, edges = document_paths(text or b"", window)
                    if not len(starts):
                        continue
                    sizes = np.diff(starts, append=len(edges))
                    if wanted[row] is not None:
                        # Bounds of ranges: an odd number of them up to an edge puts it inside one.
                        starts = np.flatnonzero(np.searchsorted(wanted[row], np.arange(len(edges)), "right") % 2)
                        rows["edge"].append(edges[starts])
                    else:
                        rows["anchor"].append(anchors)
                        rows["n"].append(sizes)
                        rows["path"].append(np.add.reduceat(edges, starts))
                    rows["start"].append(starts)
                    rows["row"].append(np.full(len(starts), row))
                made = {name: np.concatenate([np.zeros(0, np.int64), *(x.view(np.int64) for x in rows[name])])
                        for name in (*names, "row") if name != "doc_id"}
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(made["row"])) if name == "doc_id" else pa.array(made[name]) for name in names],
                    names=names)

    ship_library(documents.sparkSession)
    names = columns.split()
    kinds = {"doc_id": documents.schema["doc_id"].dataType.simpleString()}
    if "edge" not in names:
        documents = documents.select("doc_id", "text", F.lit(None).cast("array<bigint>").alias("wanted"))
    return documents.select("doc_id", F.col("text").cast("binary"), "wanted").mapInArrow(
        run, ", ".join(f"{name} {kinds.get(name, 'bigint')}" for name in names))


def _ranges(spans: DataFrame) -> DataFrame:
    """One row per document, ``of``, with the ``bounds`` of its spans: start, end, start, end...

    Spans that touch or overlap become one range first, which leaves few of them.
    """
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n")
    apart = spans.withColumn("end", end).withColumn(
        "new", F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int"))
    so_far = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (apart.withColumn("range", F.sum("new").over(so_far)).groupBy("doc_id", "range")
              .agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return saved(ranges.groupBy(F.col("doc_id").alias("of")).agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("start", "end"))), lambda r: F.array(r["start"], r["end"]))).alias("bounds")))


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The windows that occur earlier: ``doc_id``, the first one's ``start`` and how many follow on, ``n``.

    Earlier means in a document with a smaller id, or further up in the same one.
    """
    anchors = (_read(documents, window, "anchor").groupBy("anchor").agg(F.count("*").alias("times"))
               .where("times > 1").select("anchor"))
    paths = saved(_read(documents, window, "anchor doc_id start n path").join(anchors, "anchor"))
    place = F.struct("doc_id", "start")
    firsts = saved(paths.groupBy("anchor", "path").agg(
        F.min(place).alias("first"), F.first("n").alias("n"), F.count("*").alias("times")))
    again = (paths.join(firsts.where("times > 1").drop("n"), ["anchor", "path"])
             .where(~place.eqNullSafe(F.col("first"))).select("doc_id", "start", "n"))
    branching = firsts.groupBy("anchor").agg(F.count("*").alias("ways")).where("ways > 1").select("anchor")
    wanted = _ranges(firsts.join(branching, "anchor").select("first.*", "n")).withColumnRenamed("bounds", "wanted")
    texts = with_small(documents.select("doc_id", "text"), wanted, F.col("doc_id").eqNullSafe(F.col("of")), "inner")
    edges = saved(_read(texts, window, "edge doc_id start"))
    first_edges = edges.groupBy("edge").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    single = edges.join(first_edges, "edge").where(~place.eqNullSafe(F.col("first")))
    return again.union(single.select("doc_id", "start", F.lit(1).cast("long")))


def drop_repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Take out every word that a repeated window covers: one row per input row.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by
    one space.  What repeats is judged on the given texts, not on what is left of them.  A
    null text has no words; rows with a null id come first and lose none; rows that share an
    id are taken as one document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, bounds in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or b"").split()
                change = np.zeros(len(words) + 1, np.int64)
                if bounds:
                    np.add.at(change, np.minimum(bounds[::2], len(words)), 1)
                    np.add.at(change, np.minimum(np.add(bounds[1::2], window - 1), len(words)), -1)
                stays = np.cumsum(change[:-1]) == 0
                left = [words[i] for i in np.flatnonzero(stays)] if bounds else words
                kept.append(b" ".join(left))
                counts.append((len(words), len(words) - len(left)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1)),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    spans = _ranges(repeated_spans(documents, window))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (with_small(documents.select("doc_id", F.col("text").cast("binary").alias("text")), spans,
                       F.col("doc_id") == F.col("of"))
            .select("doc_id", "text", "bounds")
            .mapInArrow(run, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string"))


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated passages from all documents; the kept words come as a digest."""
    cleaned = drop_repeated_spans(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

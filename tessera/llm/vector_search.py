"""Exact search for the vectors with the largest inner products.

Vectors are sorted by length and cut into buckets.  For a query that already has k products,
a bucket can only add one if the angle is small enough: the k-th product, divided by the
query's length and the bucket's greatest, is the cosine it takes.  Over 1, the bucket is
skipped.  Where it is high, few vectors have coordinates near enough to the query's largest
ones; where it is low, the vectors that are too short are left out.  What remains is
multiplied out, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_table
from tessera.session import ship_library

BUCKET_ROWS = 1024
QUERY_ROWS = 256
#: From this cosine on, coordinates prune better than length.
HIGH_COSINE = 0.8
FOCUS = 4
SLACK = 1e-9


def scaled(vectors: DataFrame, vector: str, scale: float) -> DataFrame:
    """``vec_id``, the whole numbers floor(``scale`` * x) as ``values``, and their ``length``.

    Left out are null vectors, those with a component that is null, not finite or, scaled,
    beyond a long, and those without an id, which no result could name.
    """
    doubles = F.col(vector).cast("array<double>")
    fits = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x * F.lit(float(scale))) < F.lit(2.0 ** 63)))
    values = F.transform(doubles, lambda x: F.floor(x * F.lit(float(scale))))
    usable = F.when(F.coalesce(fits, F.lit(False)), values)
    return (vectors.select("vec_id", usable.alias("values")).where("values is not null and vec_id is not null")
            .withColumn("length", F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x))))


def _buckets(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack vectors of one dimension and similar length into rows of up to so many, longest first."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = batch.column(0).to_numpy(), batch.column(1)
            sizes, lengths = np.diff(values.offsets.to_numpy()), batch.column(2).to_numpy()
            flat, cuts = values.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sizes)))
            edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(ids)]
            parts = [(i, min(i + rows, b)) for a, b in zip(edges, edges[1:]) for i in range(a, b, rows)]
            yield pa.RecordBatch.from_pydict({
                "dimension": pa.array([int(sizes[a]) for a, _ in parts], pa.int32()),
                "longest": pa.array([float(lengths[a]) for a, _ in parts], pa.float64()),
                "ids": pa.array([ids[a:b].tobytes() for a, b in parts], pa.binary()),
                "data": pa.array([flat[cuts[a]:cuts[b]].tobytes() for a, b in parts], pa.binary())})

    order = [F.size("values"), F.desc("length"), F.col("vec_id")]
    ordered = vectors.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select(F.col("vec_id").cast("long"), "values", "length").mapInArrow(
        pack, "dimension int, longest double, ids binary, data binary")


class Best:
    """The k best products of each query so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.lengths = np.sqrt((queries.astype(float) ** 2).sum(1))
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        kept = (ids != self.ids[query]) & (scores.astype(float) >= self.least[query])
        try:
            new = scores[kept].astype(np.int64)
        except OverflowError:
            raise OverflowError(f"a product of vector {self.ids[query]} doesn't fit a long") from None
        ids = np.concatenate((self.found[query][0], ids[kept]))
        scores = np.concatenate((self.found[query][1], new))
        best = np.lexsort((ids, ~scores))[:self.k]
        self.found[query] = ids[best], scores[best]
        if len(best) == self.k:
            self.least[query] = scores[best[-1]]

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in one bucket, its vectors sorted by length, longest first."""
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        longest = lengths[0]
        largest = self.lengths.max() * longest
        # Python's own numbers, as objects, never overflow.
        exact = float if largest < 2.0 ** 52 else np.int64 if largest < 2.0 ** 62 else object
        directions = vectors / np.maximum(lengths, 1)[:, None]
        queries, vectors = self.queries.astype(exact), vectors.astype(exact)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(self.least <= 0, -1.0, self.least / (self.lengths * longest)) - SLACK
            shortest = np.where(self.least <= 0, 0.0, self.least / self.lengths) * (1 - SLACK)
        by_length = np.flatnonzero(cosine < HIGH_COSINE)
        if len(by_length):
            enough = np.searchsorted(-lengths, -shortest[by_length].min(), side="right")
            products = queries[by_length] @ vectors[:enough].T
            for query, scores in zip(by_length, products):
                self.add(query, ids[:enough], scores)
        for query in np.flatnonzero((cosine >= HIGH_COSINE) & (cosine <= 1)):
            own = self.queries[query] / self.lengths[query]
            near = np.ones(len(ids), bool)
            for axis in np.argsort(-np.abs(own))[:FOCUS]:
                angle, spread = np.arccos(np.clip(own[axis], -1, 1)), np.arccos(cosine[query])
                near &= directions[:, axis] >= np.cos(min(np.pi, angle + spread)) - SLACK
                near &= directions[:, axis] <= np.cos(max(0.0, angle - spread)) + SLACK
            self.add(query, ids[near], vectors[near] @ queries[query])


def largest_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest inner products of each query with vectors of its dimension.

    Both sides come from :func:`scaled`.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores go by the smaller ``vec_id``, and a vector with the query's
    own id is passed over.  Queries and vectors meet in blocks, spread over slices of the
    vectors, so neither side has to fit one machine.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(best: Best | None) -> Iterator[pa.RecordBatch]:
            if best is not None:
                sizes = [len(ids) for ids, _ in best.found]
                yield pa.RecordBatch.from_pydict({
                    "query_id": pa.array(np.repeat(best.ids, sizes)),
                    "vec_id": pa.array(np.concatenate([ids for ids, _ in best.found])),
                    "score": pa.array(np.concatenate([scores for _, scores in best.found]))})

        best, current = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["query_ids"] != current:
                    yield from results(best)
                    current = row["query_ids"]
                    best = Best(np.frombuffer(current, np.int64),
                                np.frombuffer(row["queries"], np.int64).reshape(-1, row["dimension"]), k)
                best.search(np.frombuffer(row["ids"], np.int64),
                            np.frombuffer(row["data"], np.int64).reshape(-1, row["dimension"]))
        yield from results(best)

    spark = vectors.sparkSession
    ship_library(spark)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = _buckets(queries.where(F.size("values") > 0), QUERY_ROWS).select(
        "dimension", F.col("ids").alias("query_ids"), F.col("data").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    buckets = _buckets(vectors.where(F.size("values") > 0), BUCKET_ROWS).withColumn(
        "slice", F.pmod(F.xxhash64("ids"), F.lit(slices)).cast("int"))
    # Queries come once for each slice, which size estimates don't see: without the hint all of them are broadcast.
    met = (buckets.join(asked.hint("merge"), ["slice", "dimension"])
           .sortWithinPartitions("slice", "dimension", "query_ids", F.desc("longest")))
    found = met.select("dimension", "query_ids", "queries", "ids", "data").mapInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, in steps of 1/1024."""
    vectors = scaled(read_table(spark, folder, "embeddings"), "embedding", 1024)
    return largest_products(vectors.where("vec_id % 100 = 0"), vectors, 10)

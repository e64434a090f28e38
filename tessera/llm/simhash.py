"""Near-duplicate texts by SimHash.

A text's fingerprint has 64 bits, each decided by a majority of its word shingles' hashes.
Texts are linked if their fingerprints differ in at most two bits.  Such fingerprints share
at least six of their eight bytes in place, so an index of bytes by position finds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, saved
from tessera.llm.components import connected_components
from tessera.session import ship_library

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Longer postings are linked through their one-bit neighbours instead of pair by pair.
PAIRED_POSTING = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, A-Z counting as a-z; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    rows = zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
    hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, rows), repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(bits)).tobytes(), "big", signed=True)


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a long, of every row; a null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x or b"", shingle_words) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    ship_library(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _bytes(*positions: int) -> int:
    """A mask over these bytes of a fingerprint, as a signed long."""
    value = sum(0xFF << (8 * p) for p in positions)
    return value - (1 << 64) if value >> 63 else value


#: Two differing bytes touch at most two of the four byte pairs, so one of these sets stays whole.
BYTE_SETS = [_bytes(*a, *b) for a, b in combinations(((0, 1), (2, 3), (4, 5), (6, 7)), 2)]
ONE_BIT = [1 << i if i < 63 else -(1 << 63) for i in range(64)]


def shared_bytes(a: Column, b: Column) -> Column:
    """How many of their eight bytes two fingerprints share in place."""
    return sum((a.bitwiseXOR(b).bitwiseAND(F.lit(_bytes(p))) == 0).cast("int") for p in range(8))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint``s at most two bits apart.

    Postings hold the fingerprints that share four bytes in place.  In a short posting the
    shared bytes of each pair are tallied: pairs that share six are kept and then checked
    bit by bit.  In a long one, as thousands of near copies make, every fingerprint is filed
    under itself and its neighbours of one bit over the bytes that may still differ: those
    that meet are at most two bits apart, and all that are two apart meet.  So no link is
    lost, and the work stays in proportion to the fingerprints.
    """
    entries = (prints.select("fingerprint", F.explode(F.array(*map(F.lit, BYTE_SETS))).alias("mask"))
               .withColumn("bytes", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    sizes = entries.groupBy("mask", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(entries.join(sizes, ["mask", "bytes"]))
    short = shared.where(F.col("n") <= PAIRED_POSTING).groupBy("mask", "bytes").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("posting"))
    pairs = (short.select("posting", F.posexplode("posting").alias("at", "a"))
             .select("a", F.explode(F.slice("posting", F.col("at") + 2, PAIRED_POSTING)).alias("b"))
             .where(shared_bytes(F.col("a"), F.col("b")) >= 6)
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    free = F.filter(F.array(F.lit(0).cast("long"), *map(F.lit, ONE_BIT)),
                    lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    stars = (shared.where(F.col("n") > PAIRED_POSTING)
             .select("fingerprint", F.explode(free).alias("bit"))
             .groupBy(F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("between"))
             .agg(F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1)
             .select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a != b"))
    return pairs.union(stars).distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among all documents that links reach, a document's
    own if it has none.  Texts without words, null ones included, have fingerprint zero and
    are linked like any others.
    """
    prints = saved(with_fingerprints(documents, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(distinct))
    rooted = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = rooted.join(names, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one document of each group, the one with the smallest id; columns unchanged.

    Ids should be unique: rows that share one stay or go together.
    """
    groups = near_duplicate_groups(documents, shingle_words)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped"))
    return documents.join(others, documents["doc_id"] == others["dropped"], "left_anti")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by near-duplicate text; see :func:`near_duplicate_groups`."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))

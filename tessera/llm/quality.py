"""Quality rules whose cutoffs come with a guarantee for good documents.

Each rule rejects documents with too high a share of symbols, repeated words or repeated
lines.  The cutoffs are chosen per language on labelled documents: they are tightened step by
step, as long as an exact binomial test shows that all rules together reject few good
documents.  As testing ends with the first step that fails, the level needs no correction for
the number of steps, only for that of languages.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import WORD, read_table, saved, with_small, words_of

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: The shares that rules look at, and the cutoffs tried for each.
RULES = ("symbols", "repeats", "lines")
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)
#: At most this share of a language's good documents may be rejected, over all rules,
#: and all such statements hold together with this confidence.
MAX_FALSE_REJECTION = 0.03
CONFIDENCE = 0.95
#: In languages with so many good labels, one in ``SPARED`` isn't tested on but helps to order the steps.
PLENTY, SPARED = 1000, 4


def _repeated_words(windows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many words lie in a window whose hash comes twice."""
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    empty = F.array().cast("array<struct<hash:bigint,at:int>>")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    by_hash = windows.withColumn("by_hash", F.when(repeats, F.sort_array(placed)).otherwise(empty))
    same = lambda x, j: F.coalesce(F.get("by_hash", j)["hash"] == x["hash"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter("by_hash", lambda x, i: same(x, i - 1) | same(x, i + 1)),
                                      lambda x: x["at"]))
    covered = F.transform("starts", lambda at, i: F.least(
        F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    return (by_hash.withColumn("starts", starts)
            .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x))
            .drop("by_hash", "starts", "windows"))


def measure(documents: DataFrame) -> DataFrame:
    """What the rules need to know of each text, one row per input row; null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    read = documents.select(
        "doc_id", "lang", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("lines"))
    ends = F.sequence(F.lit(WINDOW_WORDS), F.greatest(F.size("words"), F.lit(WINDOW_WORDS)))
    hashes = F.transform(ends, lambda end: F.xxhash64(*[F.get("words", end - k) for k in range(WINDOW_WORDS, 0, -1)]))
    return _repeated_words(read.select(
        "doc_id", "lang", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), hashes.alias("windows")))


def shares() -> dict[str, Column]:
    """Each rule's share of a measured document, 0 where there is nothing to divide by."""
    parts = {"symbols": ("n_symbols", "word_chars"), "repeats": ("n_repeat_words", "n_words"),
             "lines": ("n_dup_lines", "n_lines")}
    return {rule: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
            for rule, (part, whole) in parts.items()}


def log_binomial_tail(k: int, n: int, rate: float) -> float:
    """The logarithm of the chance of at most ``k`` hits in ``n`` draws at this rate."""
    hit, miss = math.log(rate), math.log1p(-rate)
    return float(np.logaddexp.reduce([math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * hit + (n - i) * miss
                                      for i in range(k + 1)]))


def tightening_steps(over: np.ndarray, poor: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Ever stricter cutoffs for all rules, as places in ``CUTOFFS``; the place after its end is off.

    ``over`` has, for each group of documents, how many cutoffs its shares exceed.  The next
    cutoff is the one over which poor documents are most frequent among those not rejected
    yet; its rule gets there by way of all laxer ones.
    """
    at = [len(CUTOFFS)] * len(RULES)
    while True:
        left = (over <= at).all(axis=1)
        ways = []
        for rule in range(len(RULES)):
            for cutoff in range(at[rule]):
                new = left & (over[:, rule] > cutoff)
                if hits := int(poor[new].sum()):
                    ways.append((hits / (hits + int(other[new].sum())), cutoff, hits, rule))
        if not ways:
            return
        _, cutoff, _, rule = max(ways)
        while at[rule] > cutoff:
            at[rule] -= 1
            yield tuple(at)


def proven_cutoffs(over: np.ndarray, good: np.ndarray, spare: np.ndarray, poor: np.ndarray, other: np.ndarray,
                   level: float) -> tuple[float | None, ...]:
    """One language's cutoff for each rule, None where it stays off.

    The arrays count the documents of each group in ``over``.  Steps are tested in turn on
    ``good`` until one fails; their order comes from other documents only, so each test may
    use the whole ``level``.  What rejects less than a proven step is proven too: of all
    that, the cutoffs are taken that reject the most poor documents beyond the good ones they
    reject, the laxest of equals.
    """
    total, proven = int(good.sum()), (len(CUTOFFS),) * len(RULES)
    for step in tightening_steps(over, poor, other + spare):
        out = int(good[(over > step).any(axis=1)].sum())
        if out >= MAX_FALSE_REJECTION * total or log_binomial_tail(out, total, MAX_FALSE_REJECTION) > level:
            break
        proven = step
    gain = poor - good - spare
    best = max(product(*[range(at, len(CUTOFFS) + 1) for at in proven]),
               key=lambda step: (int(gain[(over > step).any(axis=1)].sum()), sum(step)))
    return tuple(CUTOFFS[at] if at < len(CUTOFFS) else None for at in best)


def choose_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """The cutoffs per language: ``of`` and a column for each rule, null where it stays off.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good; null ones don't count.  Only counts
    come to the driver, and only for languages with enough good documents for any proof.
    """
    labelled = labels.where("quality is not null").select("doc_id", "quality")
    exceeded = [sum((share > c).cast("int") for c in CUTOFFS).alias(rule) for rule, share in shares().items()]
    is_good, is_spare = F.col("quality") == 1, F.pmod(F.xxhash64("doc_id"), F.lit(SPARED)) == 0
    counts = (measured.select("doc_id", F.col("lang").alias("of"), *exceeded).join(labelled, "doc_id", "left")
              .groupBy("of", *RULES).agg(
                  F.count_if(is_good & ~is_spare).alias("good"), F.count_if(is_good & is_spare).alias("spare"),
                  F.count_if(~is_good).alias("poor"), F.count_if(F.col("quality").isNull()).alias("other")))
    least = math.log(1 - CONFIDENCE) / math.log1p(-MAX_FALSE_REJECTION)
    of_language = F.sum(F.col("good") + F.col("spare")).over(Window.partitionBy("of"))
    groups = defaultdict(list)
    for row in counts.withColumn("labelled", of_language).where(F.col("labelled") >= least).drop("labelled").collect():
        groups[row["of"]].append(row[1:])
    chosen = []
    for language, rows in groups.items():
        table = np.array(rows, np.int64)
        over, (good, spare, poor, other) = table[:, :len(RULES)], table[:, len(RULES):].T
        if good.sum() + spare.sum() < PLENTY:
            good, spare = good + spare, 0 * spare
        chosen.append((language, *proven_cutoffs(over, good, spare, poor, other, math.log((1 - CONFIDENCE) / len(groups)))))
    kind = measured.schema["lang"].dataType.simpleString()
    return measured.sparkSession.createDataFrame(chosen, f"of {kind}, " + ", ".join(f"{rule} double" for rule in RULES))


def base_failed() -> Column:
    """Whether a measured document is too short or too repetitive, whatever labels say."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure every document and decide whether it is ``kept``: one row per input row.

    ``base_failed`` marks documents with fewer than 20 words or over 30% repeated words,
    which no label can save.  Null languages form a group of their own.
    """
    measured = saved(measure(documents))
    cutoffs = choose_cutoffs(measured.where(~base_failed()), labels)
    judged = with_small(measured, cutoffs, F.col("lang").eqNullSafe(F.col("of")))
    over = [F.coalesce(share > F.col(rule), F.lit(False))
            for rule, share in shares().items()]
    kept = ~base_failed()
    for x in over:
        kept = kept & ~x
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed().alias("base_failed"), kept.alias("kept"), "text_hash")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, columns unchanged."""
    rejected = saved(judge(documents, labels).where("not kept")
                     .select(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash")).distinct())
    return with_small(documents, rejected, documents["doc_id"].eqNullSafe(rejected["of"])
                      & (F.xxhash64(documents["text"]) == rejected["hash"]), "left_anti")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents with cutoffs from ``labels``."""
    return judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).drop("text_hash")

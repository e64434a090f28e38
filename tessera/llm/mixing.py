"""Mixing sources to target weights: how often each document is taken into a training mix.

Every document draws a fixed ticket from its id.  A source that should give a share of
its words takes the documents with the lowest tickets, up to a threshold that is found
from histograms of words by ticket range, without sorting documents.  Larger shares have
higher thresholds, so a larger mix always contains the smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import count_words, read_table, saved, with_small

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
TICKET_BITS = 60
BUCKET_BITS = 12


def ticket(doc_id):
    """A document's place in the draw: a number of 60 bits that depends on its id only."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - TICKET_BITS)


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``, in words.

    Sources in code point order, null last, weigh ``weights`` in turn and share the words
    of all documents.  A target stops at ``max_passes`` times its source; the rest goes to
    the others by weight.  With sources ordered by cap per weight, the level reached by
    the uncapped ones is the highest of the levels that hold after each cap.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    caps = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_passes))))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (caps.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def draw_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per source: ``of``, how many whole ``passes`` it gives, and the ``threshold``
    below which a document's ticket takes it once more.

    ``sized`` has ``source``, ``size`` and ``ticket``.  Each round sums the words by source
    and ticket range, and looks closer only into the range in which the budget ends, until
    that range holds a single ticket.  It is taken if that leaves the source nearer to its
    target.
    """
    plan = saved(targets.select(
        F.col("source").alias("of"),
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("passes"),
        "source_size", "target"))
    ends = plan.select(F.col("of").alias("at"), F.lit(0).cast("long").alias("low"),
                       (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"))
    by_range = Window.partitionBy("at").orderBy("range")
    found = []
    for bits in range(TICKET_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        inside = (F.col("source").eqNullSafe(F.col("at"))
                  & (F.shiftright("ticket", bits + BUCKET_BITS) == F.shiftright("low", bits + BUCKET_BITS)))
        sums = (with_small(sized, ends, inside, "inner")
                .groupBy("at", F.shiftright("ticket", bits).alias("range"))
                .agg(F.sum("size").cast("double").alias("words"), F.min("ticket").alias("low"),
                     F.max("ticket").alias("high"), F.first("budget").alias("budget"))
                .withColumn("up_to", F.sum("words").over(by_range))
                .where(F.col("up_to") > F.col("budget")))
        ends = saved(sums.groupBy("at").agg(F.min_by(F.struct(
            "low", "high", "words", (F.col("budget") - F.col("up_to") + F.col("words")).alias("budget")),
            "range").alias("end")).select("at", "end.*"))
        found.append(ends.where("low = high").select(
            "at", (F.col("low") + (F.col("words") < 2 * F.col("budget")).cast("long")).alias("threshold")))
        ends = ends.where("low < high")
        if ends.isEmpty():
            break
    thresholds = reduce(DataFrame.unionByName, found)
    return saved(plan.join(thresholds, F.col("of").eqNullSafe(F.col("at")), "left")
                 .select("of", "source_size", "target", "passes",
                         F.coalesce("threshold", F.lit(0)).cast("long").alias("threshold")))


def _sized(documents: DataFrame) -> DataFrame:
    return saved(documents.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                                  ticket(F.col("doc_id")).alias("ticket")))


def _times_taken():
    return (F.col("passes") + (F.col("ticket") < F.col("threshold")).cast("long")).cast("long")


def mix_sizes(documents: DataFrame, weights: Sequence[float] = WEIGHTS,
              max_passes: int = MAX_PASSES) -> DataFrame:
    """What the mix takes of every document: one row per input row.

    ``size`` is the document's words (0 for a null text), ``source_size`` and ``target``
    are its source's, ``times`` is how often the document is taken and ``taken`` the words
    that gives.  Null sources form one source, the last.  Rows that share an id share a
    ticket and are taken together.  An empty table gives an empty result.
    """
    sized = _sized(documents)
    plan = draw_thresholds(sized, source_targets(sized, weights, max_passes))
    return (with_small(sized, plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("times", _times_taken())
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("times")).alias("taken"), "source", "times"))


def mix_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS,
                  max_passes: int = MAX_PASSES) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_sizes` takes it, columns unchanged."""
    sized = _sized(documents)
    plan = draw_thresholds(sized, source_targets(sized, weights, max_passes))
    rows = documents.select(F.struct("*").alias("document"), F.col("source"), ticket(F.col("doc_id")).alias("ticket"))
    return (with_small(rows, plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("times", _times_taken()).where("times > 0")
            .select("document", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))))
            .select("document.*"))


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the default weights; see :func:`mix_sizes`."""
    return mix_sizes(read_table(spark, folder, "documents"))

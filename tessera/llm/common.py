"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir, shuffles_released

#: Words are runs of anything but space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: A side of a join is broadcast only while it has no more rows than this, and no more bytes as JSON.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(frame: DataFrame) -> DataFrame:
    """Write the rows once to the cluster's shared checkpoint folder and go on from there.

    Later steps reread them instead of computing them again, also after an executor is lost.
    What was shuffled to make them is of no more use then, and is removed from the executors' disks.
    """
    shared_dir(frame.sparkSession)
    with shuffles_released(frame.sparkSession):
        return frame.select("*").checkpoint()


def with_small(large: DataFrame, small: DataFrame, condition: Column, how: str = "left") -> DataFrame:
    """Join a side that is usually small: broadcast while it is, an ordinary join beyond that.

    ``small`` is measured first, with all that its lists and texts hold, so it should be cheap
    to read (see :func:`saved`).
    """
    size = small.agg(F.count("*").alias("rows"), F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()
    few = size["rows"] <= BROADCAST_ROWS and (size["bytes"] or 0) <= BROADCAST_BYTES
    return large.join(F.broadcast(small) if few else small, condition, how)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def count_words(text: Column) -> Column:
    """How many words a text has, as a long; 0 for a null text."""
    pieces = F.split(F.coalesce(text, F.lit("")), SPACE)
    empty = (F.element_at(pieces, 1) == "").cast("long")
    last = ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("long")
    return F.size(pieces).cast("long") - empty - last

"""From raw documents to token ids: the stages of the training corpus, in order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import byte_bpe, line_dedup, mixing, quality, simhash
from tessera.llm.common import read_table
from tessera.session import shared_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that quality rules reject, with cutoffs learnt from ``labels``."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that come earlier in the corpus."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicate texts."""
    return simhash.drop_near_duplicates(docs, shingle_words=3)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its share of the mix asks for."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every document into token ids."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_vocabulary())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", first_lines),
    ("near duplicates", near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its rows for the next one to read."""
    docs = read_table(spark, folder, "documents")
    work = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs

"""Byte-level BPE: texts to token ids and back.

A text is first cut into pieces (a word with the space before it, a run of digits, of
symbols or of white space, an English contraction), then each piece is merged on its own
by the vocabulary's ranks.  Pieces are found with array operations on the code points of
a whole text; merged pieces are cached, as most of them come again and again.

The vocabulary is a ``.tiktoken`` rank file: a base64 token and its rank on each line.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table
from tessera.session import ship_library

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

SYMBOL, LETTER, NUMBER, SPACE = 0, 1, 2, 3
#: The code points with Unicode's White_Space property.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: After an apostrophe that begins a piece: endings that stay with it.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

CACHED_PIECES = 1 << 18
#: Documents turned into tokens before they are handed back to Spark.
ROWS_AT_ONCE = 500


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or symbol."""
    first = (unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1))
    classes = np.fromiter(({"L": LETTER, "N": NUMBER}.get(x, SYMBOL) for x in first), np.uint8, sys.maxunicode + 1)
    classes[list(WHITE_SPACE)] = SPACE
    return classes


def piece_starts(text: str) -> np.ndarray:
    """Where each piece of a text begins, in code points.

    Each character either sets the state of the cut (a run of its class is open) or leaves
    it as it is (a single space, which joins the run after it).  Such transitions compose
    associatively to "the last one that set it", so a running maximum over their positions
    gives the state before every character at once.
    """
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kinds = code_point_classes()[points]
    at = np.arange(n)
    space = kinds == SPACE
    next_is_text = np.append(~space[1:], False)
    joins = space & (points == 0x20) & next_is_text
    setters = np.maximum.accumulate(np.where(joins, -1, at))
    before = np.concatenate(([-1], setters[:-1]))
    state = np.where(before >= 0, kinds[before], SPACE)
    after_join = np.concatenate(([False], joins[:-1]))
    # A run of white space leaves its last character to what follows, or on its own.
    starts = np.where(space, (state != SPACE) | next_is_text, (state != kinds) & ~after_join)
    starts[0] = True
    starts[1:] |= space[1:] & ~space[:-1]
    for i in np.flatnonzero((points == 0x27) & starts & ~joins):
        ending = next((e for e in ENDINGS if text.startswith(e, i + 1)), "")
        if ending:
            starts[i + 1] = False
            if i + 1 + len(ending) < n:
                starts[i + 1 + len(ending)] = True
    return np.flatnonzero(starts)


class MergedPieces(dict):
    """The ids of each piece, as packed integers; a new piece is merged when first asked for."""

    def __init__(self, merges: tiktoken.Encoding):
        self.merge = merges.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("i", self.merge(piece)).tobytes()
        return ids


class ByteBpe:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = np.zeros(max(self.tokens, default=0) + 1, np.int64)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)
        # Pieces come ready cut, so the library gets each as a whole and only merges pairs.
        self.merged = MergedPieces(tiktoken.Encoding("pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}))

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        cuts = piece_starts(text).tolist()
        pieces = map(text.__getitem__, map(slice, cuts, [*cuts[1:], None]))
        if len(self.merged) > CACHED_PIECES:
            self.merged.clear()
        return np.frombuffer(b"".join(map(self.merged.__getitem__, pieces)), np.int32)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in the text's UTF-8 bytes."""
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def tokenizer(rank_file: bytes) -> ByteBpe:
    """The tokenizer of a rank file's content, built once in each process."""
    return ByteBpe(rank_file)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*arrays, np.zeros(0, np.int32)]), kind))


def encode_documents(documents: DataFrame, rank_file: bytes, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per document: its id column, ``ids`` and ``ends``.

    ``ends`` has, for each token, the byte of the UTF-8 text at which it ends.  A null text
    counts as empty and gives no tokens; texts of any length are encoded whole, and strings
    that look like special tokens are ordinary text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(shared.value)
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
                ids = [bpe.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), _lists(ids, pa.int32()), _lists([bpe.offsets(x) for x in ids], pa.int64())],
                    names=[id_column, "ids", "ends"])

    ship_library(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)
    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        encode, f"`{id_column}` {kind}, ids array<int>, ends array<bigint>")


def decode_documents(encoded: DataFrame, rank_file: bytes, id_column: str = "doc_id") -> DataFrame:
    """Turn ``ids`` back into bytes: adds ``decoded`` and checks its length against ``ends``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(shared.value)
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
                ids = part.column(1)
                cuts, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
                texts = [bpe.decode(flat[a:b]) for a, b in zip(cuts, cuts[1:])]
                for text, end in zip(texts, part.column(2).to_pylist()):
                    if len(text) != (end or 0):
                        raise ValueError(f"tokens end at byte {end}, their text at {len(text)}")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pa.array(texts, pa.binary())], names=[id_column, "ids", "decoded"])

    ship_library(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)
    kind = encoded.schema[id_column].dataType.simpleString()
    last = F.try_element_at("ends", F.lit(-1)).alias("end")
    return encoded.select(id_column, "ids", last).mapInArrow(
        decode, f"`{id_column}` {kind}, ids array<int>, decoded binary")


def token_digests(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode and decode every document; the ids and the decoded bytes come as digests."""
    decoded = decode_documents(encode_documents(documents, rank_file), rank_file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A rank file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the multilingual vocabulary and decode them again."""
    return token_digests(read_table(spark, folder, "documents"), read_vocabulary())

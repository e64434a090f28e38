"""Null-pattern building blocks.

A row's null pattern is the set of its null measures.  Rows are grouped on a
compact bitmask (two longs cover up to 126 measures) so that the text form of a
pattern -- a compact JSON array of names -- and its SHA-256 id are built once per
distinct pattern instead of once per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS_PER_WORD = 63


def _balanced(op, cols: list[Column]) -> Column:
    """Combine columns pairwise so the expression tree stays shallow."""
    while len(cols) > 1:
        cols = [op(cols[i], cols[i + 1]) if i + 1 < len(cols) else cols[i]
                for i in range(0, len(cols), 2)]
    return cols[0]


def any_of(cols: list[Column]) -> Column:
    return _balanced(lambda a, b: a | b, cols)


def all_of(cols: list[Column]) -> Column:
    return _balanced(lambda a, b: a & b, cols)


def sum_of(cols: list[Column]) -> Column:
    return _balanced(lambda a, b: a + b, cols)


def words_needed(n: int) -> int:
    return (n + BITS_PER_WORD - 1) // BITS_PER_WORD


def null_mask_words(columns: list[str]) -> list[Column]:
    """Bitmask words: bit i of word w is set when ``columns[w*63 + i]`` is NULL."""
    words = []
    for w in range(words_needed(len(columns))):
        chunk = columns[w * BITS_PER_WORD:(w + 1) * BITS_PER_WORD]
        terms = [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                 for i, c in enumerate(chunk)]
        words.append(sum_of(terms).alias(f"_mask{w}"))
    return words


def mask_bit(position: int, prefix: str = "_mask") -> Column:
    word, bit = divmod(position, BITS_PER_WORD)
    return (F.col(f"{prefix}{word}").bitwiseAND(F.lit(1 << bit))) != 0


def mask_null_count(n_columns: int, prefix: str = "_mask") -> Column:
    return sum_of([F.bit_count(F.col(f"{prefix}{w}")) for w in range(words_needed(n_columns))]) \
        .cast("int")


def mask_names(names: list[str], prefix: str = "_mask", order: list[int] | None = None) -> Column:
    """Array of the names whose bit is set.

    ``names[i]`` belongs to bit i; the array follows ``order`` (bit positions)
    when given, else bit order.
    """
    positions = order if order is not None else range(len(names))
    return F.array_compact(F.array(*[F.when(mask_bit(i, prefix), F.lit(names[i])) for i in positions]))


def pattern_text(names_array: Column) -> Column:
    """Compact JSON text of a name array, e.g. ["R_2","N_2"]; [] when empty."""
    return F.to_json(names_array)


def pattern_id(text: Column) -> Column:
    return F.sha2(text, 256)

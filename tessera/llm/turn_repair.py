"""Mending conversations with the fewest edits, so that speakers take turns.

A conversation is sound if it is empty, or has an optional system turn and then pairs of a user
and an assistant turn.  Turns can be kept, given another role or deleted, and empty ones inserted.
The cheapest edits come from costs computed from the end backwards (Viterbi), for each place in
the pattern that the turns before may have led to.

Long conversations are cut into pieces that are computed at the same time.  All but the last
start from guessed costs.  Each piece then gets the costs found behind it, and is computed again
until they differ from its earlier ones by no more than a constant; from there on nothing changes.
That is repeated until all pieces agree.  With all costs known, the edits are read off from the
first turn on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.llm.common import WORD, saved
from tessera.session import ship_library

#: Costs of the edits, and of a truncated turn that stays.
DELETE, INSERT, REROLE, TRUNCATED_STAYS = 4, 3, 3, 3

#: Places in the pattern: before all turns, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The place that a turn leads to that is written or renamed to fit.
NEXT = (USER, USER, ASSISTANT, USER)
#: Where a kept turn leads, by its role; no other turn can be kept.
KEPT = {(START, SYSTEM): SYSTEM, (START, USER): USER, (SYSTEM, USER): USER, (ASSISTANT, USER): USER,
        (USER, ASSISTANT): ASSISTANT}
ROLES = ("", "system", "user", "assistant")
#: What is wrong with a turn.  It is told with its role in one number: role + 4 * fault.
FAULTS = (None, "truncated", "duplicate", "blank")
DUPLICATE, BLANK = 2, 3

#: Costs after the last turn for each place, with the empty turns that still have to follow.
AT_END = bytes([0, 2 * INSERT, INSERT, 0])
GUESS = bytes(4)
PIECE_TURNS = 1 << 16
BATCH_BYTES = 4 << 20
#: So much of a text orders turns that have the same number and role.
HEAD = 64


def _choices(place: int, after: bytes, code: int) -> Iterator[tuple[str, int, int]]:
    """Ways to deal with a turn, in the order of their letters: letter, cost with all later edits, next place."""
    role, fault = code % 4, code // 4
    stays = TRUNCATED_STAYS if FAULTS[fault] == "truncated" else 0
    yield "D", DELETE + after[place], place
    if fault < DUPLICATE:
        if (place, role) in KEPT:
            yield "K", stays + after[KEPT[place, role]], KEPT[place, role]
        yield "R", REROLE + stays + after[NEXT[place]], NEXT[place]


@cache
def _costs(after: bytes, code: int) -> tuple[int, ...]:
    """The cost from before a turn to the end, for each place."""
    costs = [min(cost for _, cost, _ in _choices(place, after, code)) for place in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[place]]) for place, cost in enumerate(costs)]
    return tuple(costs)


@cache
def costs_before(after: bytes, code: int) -> bytes:
    """One step backwards: costs for each place above the least of them."""
    costs = _costs(after, code)
    return bytes(cost - min(costs) for cost in costs)


@cache
def cheapest_edits(place: int, after: bytes, code: int) -> tuple[str, int, int]:
    """One step forwards: the first of the cheapest edits by their letters, what they cost, and the next place."""
    costs = _costs(after, code)
    edits, spent = "", 0
    while True:
        ways = [*_choices(place, after, code), ("I", INSERT + costs[NEXT[place]], NEXT[place])]
        letter, cost, to = min(way for way in ways if way[1] == costs[place])
        edits += letter
        if letter == "I":
            spent += INSERT
            place = to
        else:
            return edits, spent + cost - after[to], to


def _initial(role: Column) -> Column:
    start = F.substr(role, F.lit(1), F.lit(1))
    return F.when(start == "s", SYSTEM).when(start == "u", USER).when(start == "a", ASSISTANT).otherwise(0)


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with all that orders them; null roles and texts become one space."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", role.alias("role"), F.substr(text, F.lit(1), F.lit(HEAD)).alias("head"),
                        F.unhex(F.md5(F.concat_ws("\n", role, text))).alias("digest"), text.alias("text"))


ORDER = ["turn", "role", "head", "digest"]


def coded_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with the number ``n`` of equal ones and the ``code`` of the first of them."""
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(~F.col("text").rlike(WORD), BLANK).when(~end.isin(".", "!", "?"), 1).otherwise(0)
    equal = saved(_ordered(turns).withColumn("code", _initial(F.col("role")) + 4 * fault)
                  .groupBy("conv_id", *ORDER, "code").agg(F.count("*").alias("n")))
    # A turn's first appearance goes in as a row of its own, so that no join has to bring equal texts together.
    first = (equal.groupBy("conv_id", "digest").agg(F.min(F.struct("turn", "role", "head", "code")).alias("earliest"))
             .select("conv_id", "digest", "earliest.*", F.lit(0).cast("long").alias("n"), F.lit(True).alias("first")))
    both = equal.withColumn("first", F.lit(False)).unionByName(first)
    again = ~F.col("first") & (F.col("code") < 4 * BLANK)
    return (both.groupBy("conv_id", *ORDER, "code").agg(F.sum("n").alias("n"), F.max("first").alias("first"))
            .withColumn("code", F.when(again, F.col("code") % 4 + 4 * DUPLICATE).otherwise(F.col("code"))))


def _pieces(coded: DataFrame, piece_turns: int) -> DataFrame:
    """Each conversation's codes in order, in one or more rows: ``conv_id``, ``part`` and ``codes``."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, partition, code, n in _rows(batches):
            again = code if code >= 4 * BLANK else code % 4 + 4 * DUPLICATE
            yield conversation, partition, bytes([code])
            for done in range(1, n, piece_turns):
                yield conversation, partition, bytes([again]) * min(piece_turns, n - done)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        count = 0
        for (conversation, partition), parts in groupby(runs(batches), lambda run: run[:2]):
            codes = bytearray()
            for _, _, more in parts:
                codes += more
                while len(codes) > piece_turns:
                    yield conversation, (partition << 32) + count, bytes(codes[:piece_turns])
                    count += 1
                    del codes[:piece_turns]
            yield conversation, (partition << 32) + count, bytes(codes)
            count += 1

    in_order = coded.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    return _map_rows(in_order.select("conv_id", F.spark_partition_id().cast("long"), "code", "n"), pack,
                     f"conv_id {_kind(coded, 'conv_id')}, part bigint, codes binary")


def _kind(frame: DataFrame, column: str) -> str:
    return frame.schema[column].dataType.simpleString()


def _map_rows(frame: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    """Let ``run`` turn the batches of each partition into the rows of another table."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), arrow.types)],
                                          schema=arrow)

    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        for row in run(given):
            made.append(row)
            size += sum(len(value) if isinstance(value, (str, bytes)) else 8 for value in row)
            if size > BATCH_BYTES:
                yield batch(made)
                made, size = [], 0
        if made:
            yield batch(made)

    ship_library(frame.sparkSession)
    return frame.mapInArrow(batches, schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _after_each(codes: bytes, after: bytes) -> list[tuple[bytes, int]]:
    """Every code of a piece with the costs after its turn, in order."""
    found = []
    for code in reversed(codes):
        found.append((after, code))
        after = costs_before(after, code)
    return found[::-1]


def with_costs(pieces: DataFrame) -> DataFrame:
    """Add ``after`` to each piece: the costs behind its last turn, for each place, up to a constant.

    All pieces start at once, those that aren't a conversation's last one from a guess.  Each hands
    on the costs before its first turn.  Where these are not what the piece before has started
    from, it starts again, but only goes on until the new costs meet the old ones.  It ends when
    all pieces agree.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, part, codes, after, before, wanted in _rows(batches):
            if wanted != after:
                new, old = wanted, after
                for code in reversed(codes):
                    new, old = costs_before(new, code), None if old is None else costs_before(old, code)
                    if new == old:
                        break
                else:
                    before = new
            yield conversation, part, codes, wanted, before

    def with_wanted(state: DataFrame) -> DataFrame:
        handed_on = F.lead("before").over(Window.partitionBy("conv_id").orderBy("part"))
        return state.withColumn("wanted", F.coalesce(handed_on, F.lit(AT_END)))

    schema = f"conv_id {_kind(pieces, 'conv_id')}, part bigint, codes binary, after binary, before binary"
    state = with_wanted(pieces.select("*", F.lit(None).cast("binary").alias("after"), F.lit(GUESS).alias("before")))
    while True:
        state = with_wanted(saved(_map_rows(state, run, schema)))
        if state.where("wanted != after").isEmpty():
            return state.select("conv_id", "part", "codes", "after")


def repaired_turns(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Every edit, in order, that makes sound conversations of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns the given ``turn``, its role as ``was`` and its ``fault``, the ``edit`` (keep K, rerole
    R, delete D, insert I), and ``role`` and ``text`` as they are afterwards, null if deleted.  For
    an inserted turn, the given ones are null.  Rows of a conversation lie in one partition, in order.

    A fault is the first of: ``blank`` for a text without words, ``duplicate`` for a role and text
    that came earlier, ``truncated`` for one that doesn't end in ``.``, ``!`` or ``?``.  Blank and
    duplicate turns are always deleted.  Of several cheapest ways, the one whose edits' letters come
    first in the alphabet is taken.

    Turns are ordered by number, null ones first, then by role and text; null roles and texts count
    as one space, and rows that are equal in all this as repeated turns.  Roles go by their first
    letter.  Other columns are ignored.  A conversation is computed in pieces of up to ``piece_turns``.
    """
    pieces = with_costs(_pieces(coded_turns(turns), piece_turns))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, rows in groupby(_rows(batches), lambda row: row[0]):
            planned, place = [], START
            coming = (item for piece in planned for item in _after_each(*piece))
            for _, part, codes, after, turn, role, text in rows:
                if part is not None:
                    planned.append((codes, after))
                    continue
                later, code = next(coming)
                letters, _, to = cheapest_edits(place, later, code)
                for _ in letters[:-1]:
                    place = NEXT[place]
                    yield conversation, None, None, None, "I", ROLES[place], ""
                new = {"D": None, "K": role, "R": ROLES[to]}[letters[-1]]
                yield conversation, turn, role, FAULTS[code // 4], letters[-1], new, None if new is None else text
                place = to
            while place not in (START, ASSISTANT):
                place = NEXT[place]
                yield conversation, None, None, None, "I", ROLES[place], ""

    both = pieces.unionByName(_ordered(turns), allowMissingColumns=True)
    streams = both.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("part"), *ORDER)
    number = _kind(turns, "turn")
    return _map_rows(streams.select("conv_id", "part", "codes", "after", "turn", "role", "text"), edit,
                     f"conv_id {_kind(turns, 'conv_id')}, turn {number}, was string, fault string, edit string, "
                     "role string, text string")


def repair_summary(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired_turns`: what was wrong with it and what mending it took.

    ``gaps`` counts turn numbers that are missing between the least and the greatest, ``illegal``
    neighbours that may not follow each other.  ``audit`` has the edits' letters in order, and
    ``repaired_sha256`` covers role, colon and text of every turn that is left, joined by line breaks.

    A digest can only be computed in order, so each conversation is read by one task, row by row.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, rows in groupby(_rows(batches), lambda row: row[0]):
            faults, audit, digest = dict.fromkeys(FAULTS, 0), [], hashlib.sha256()
            least = last = before = None
            numbers = illegal = cost = left = 0
            for _, turn, was, fault, edit, role, text in rows:
                audit.append(edit)
                cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit]
                if edit != "I":
                    faults[fault] += 1
                    illegal += before is not None and before[:1] + was[:1] not in ("su", "ua", "au")
                    before = was
                    if turn is not None and turn != last:
                        least, last, numbers = turn if least is None else least, turn, numbers + 1
                if role is not None:
                    cost += TRUNCATED_STAYS * (fault == "truncated")
                    digest.update(f"{chr(10) * (left > 0)}{role}:{text}".encode())
                    left += 1
            gaps = 0 if least is None else last - least + 1 - numbers
            yield (conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
                   "".join(audit), digest.hexdigest())

    counts = ", ".join(f"{c} bigint" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return _map_rows(repaired, summarise,
                     f"conv_id {_kind(repaired, 'conv_id')}, {counts}, audit string, repaired_sha256 string")

"""Mended conversations against a search through all edits, on made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tessera.llm import turn_repair

TURNS = "conv_id long, turn int, role string, text string, part string, codes long, edit int"


def by_search(rows):
    """The summary of one conversation, its edits found by trying them in the order of cost and letters."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        end = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        earlier = any(row[1:] == (role, text) for row in rows[:i])
        faults.append("blank" if not end else "duplicate" if earlier else "truncated" if end not in ".!?" else "")
    waiting, seen = [(0, "", 0, "", "")], set()
    while waiting:
        cost, audit, at, roles, left = heapq.heappop(waiting)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        place = roles[-1:] if roles else "start"
        if (at, place) in seen:
            continue
        seen.add((at, place))
        new = {"u": "assistant"}.get(place, "user")
        fits = []
        if at < len(rows):
            _, role, text = rows[at]
            stays = 3 * (faults[at] == "truncated")
            heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, roles, left))
            if faults[at] in ("", "truncated"):
                fits = [(stays, "K", 1, role, text), (3 + stays, "R", 1, new, text)]
        for more, letter, step, role, text in [*fits, (3, "I", 0, new, "")]:
            if re.fullmatch("s?(ua)*u?", roles + (role[:1] or "?")):
                heapq.heappush(waiting, (cost + more, audit + letter, at + step, roles + role[:1], f"{left}\n{role}:{text}"))
    numbers = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit,
            hashlib.sha256(left[1:].encode()).hexdigest())


def chats(rng, count, longest):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "And then", "  ", "", None, "Why?", "One.\n", "Two", "Three.", "é?"]
    return {c: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < .5 else f"{rng.random()}.")
                for _ in range(rng.randint(1, longest))] for c in range(count)}


@pytest.mark.parametrize("piece_turns", [1, 3, 1 << 16])
def test_same_as_search(spark, piece_turns):
    made = chats(random.Random(piece_turns), 120, 14) | {-1: [(1, "user", "Hi.")] * 9 + [(2, "tool", f"{i}") for i in range(12)]}
    rows = [(c, *row, "x", 1, 1) for c, given in made.items() for row in given]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    found = turn_repair.repair_summary(turn_repair.repaired_turns(turns, piece_turns)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {c: by_search(given) for c, given in made.items()}


def test_texts_come_through(spark):
    long = "word " * 200_000 + "end."
    turns = spark.createDataFrame([(1, 5, "assistant", long, "x", 1, 1), (None, 1, "user", "Hi.", "x", 1, 1)], TURNS)
    found = {(r.conv_id, r.edit, r.role, r.text) for r in turn_repair.repaired_turns(turns).collect()}
    assert found == {(1, "I", "user", ""), (1, "K", "assistant", long), (None, "K", "user", "Hi."), (None, "I", "assistant", "")}


def test_no_turns(spark):
    assert turn_repair.repair_summary(turn_repair.repaired_turns(spark.createDataFrame([], TURNS))).isEmpty()

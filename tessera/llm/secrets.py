"""Finding credentials in texts, with a trigram index ahead of the regular expressions.

From every rule's expression follow trigrams that any match must hold.  The index lists, for
each of these trigrams, the documents that have it; intersecting its postings leaves the few
documents in which a rule can match at all, and only those are searched.  A rule whose
expression demands no trigram is searched for in all documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, saved, with_small

MAX_CHOICES = 64
#: Matches of a text are placed in blocks of so many.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches count if group ``value`` has ``least`` characters or more.

    ``needs`` is an expression that finds something in every text with a match that counts;
    it spares texts the full search where no trigram does.
    """

    kind: str
    pattern: str
    least: int = 1
    value: int = 0
    needs: str = ""


RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key(?-i))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24, needs=r"[0-9a-f]{24}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def required_texts(pattern: str) -> list[tuple[str, ...]]:
    """What a match must hold, lower-case: any one of the choices, with all strings of that choice.

    Understands what the rules use: literals, groups with alternatives, classes and repeats.
    Classes and repeats only separate the literals around them, so the result may demand
    less than the expression does, never more.
    """
    source = re.sub(r"\(\?-?i\)", "", pattern)
    at = 0

    def alternatives() -> list[tuple[str, ...]]:
        nonlocal at
        choices, current = [], [("",)]
        while at < len(source) and source[at] != ")":
            if source[at] == "|":
                at += 1
                choices, current = choices + current, [("",)]
                continue
            if source[at] == "(":
                at += 1
                part = alternatives()
                at += 1
            elif source[at] == "[":
                at = source.index("]", at + 2) + 1
                part = [("", "")]
            elif source[at] == "\\":
                code = re.compile(r"x[0-9a-fA-F]{2}|.").match(source, at + 1)[0]
                at += 1 + len(code)
                part = [(chr(int(code[1:], 16)) if len(code) > 1 else code,)] if not code.isalpha() else [("", "")]
            else:
                part = [(source[at].lower(),)]
                at += 1
            if repeat := re.compile(r"[*+?]|\{\d+,?\d*\}").match(source, at):
                at = repeat.end()
                part = [("", "")]
            if len(current) * len(part) > MAX_CHOICES:
                part = [("", "")]
            current = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(current, part)]
        return choices + current

    return [tuple(x for x in choice if x) for choice in alternatives()]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The trigrams of each choice of :func:`required_texts`; empty if some choice has none."""
    choices = {frozenset(x[i:i + 3] for x in choice for i in range(len(x) - 2)) for choice in required_texts(pattern)}
    return [] if frozenset() in choices else sorted(choices, key=sorted)


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and the ``kinds`` that may occur in it, by intersecting trigram postings."""
    queries = [(rule.kind, grams) for rule in rules for grams in trigram_query(rule.pattern)]
    wanted = sorted({gram for _, grams in queries for gram in grams})
    lower = documents.select("doc_id", F.lower("text").alias("text"))
    postings = lower.select("doc_id", F.explode(F.array(*[
        F.when(F.contains("text", F.lit(gram)), F.lit(gram)) for gram in wanted])).alias("gram")).where("gram is not null")
    present = postings.groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))
    holds = [F.when(F.size(F.array_intersect("grams", F.array(*map(F.lit, sorted(grams))))) == len(grams), F.lit(kind))
             for kind, grams in queries]
    return (present.select("doc_id", F.array_distinct(F.array_compact(F.array(*holds))).alias("kinds"))
            .where(F.size("kinds") > 0))


def rule_spans(text: Column, rule: Rule) -> Column:
    """Leftmost matches of a rule that don't overlap, as structs of ``start`` and ``end``.

    Code points, end exclusive.  The texts between the matches give their places.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value))
    between = F.split(text, rule.pattern, -1)
    lengths = F.arrays_zip(*[F.transform(x, F.length) for x in (F.slice(between, 1, F.size(whole)), whole, values)])
    return _once(lengths, lambda found: _once(_blocks(found), lambda blocks: F.flatten(
        F.zip_with(_block_starts(blocks), blocks, lambda start, block: _places(start, block, rule.least)))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once, however often it is mentioned."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(found: Column) -> Column:
    """The matches in blocks.  Appending to a list copies it, so long lists are built block by block."""
    first = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(BLOCK))
    return F.transform(first, lambda i: F.slice(found, i, BLOCK))


def _block_starts(blocks: Column) -> Column:
    """Where the text of each block begins."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(blocks, start, lambda state, block: F.struct(
        F.aggregate(block, state["at"], lambda at, match: at + match["0"] + match["1"]).alias("at"),
        F.concat(state["starts"], F.array(state["at"])).alias("starts")), lambda state: state["starts"])


def _places(start: Column, block: Column, least: int) -> Column:
    """Start and end of the matches of a block that are long enough."""
    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["0"]
        end = begin + match["1"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(match["2"] >= least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(block, F.struct(start.alias("at"), none.alias("spans")), step, lambda state: state["spans"])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per input row: ``doc_id`` and ``secrets``, structs of ``start``, ``rule``, ``kind``, ``end``.

    Ordered by start, then by the rules' order.  A null text has none.
    """
    maybe = saved(candidates(documents, rules))
    rows = with_small(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                      maybe.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")))
    none = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")
    found = []
    for i, rule in enumerate(rules):
        listed = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
        possible = listed if trigram_query(rule.pattern) else F.col("text").rlike(rule.needs or rule.pattern)
        found.append(F.when(possible, F.transform(rule_spans(F.col("text"), rule), lambda s: F.struct(
            s["start"].alias("start"), F.lit(i).alias("rule"), F.lit(rule.kind).alias("kind"), s["end"].alias("end"))))
            .otherwise(none))
    return rows.select("doc_id", F.sort_array(F.concat(*found)).alias("secrets"))


def _written(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_of(rule: int) -> Column:
    """How many secrets of a document are of this rule, by its place in the list."""
    return F.size(F.filter("secrets", lambda s: s["rule"] == rule)).cast("long")


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Search all documents; counts and a digest cover the first three kinds, ``spans`` every kind."""
    found = find_secrets(read_table(spark, folder, "documents"))
    basic = F.filter("secrets", lambda s: s["rule"] < 3)
    counts = [_count_of(i).alias(f"n_{RULES[i].kind}") for i in range(3)]
    return found.select("doc_id", *counts, F.sha2(_written(basic), 256).alias("base_sha256"),
                        _written(F.col("secrets")).alias("spans"))

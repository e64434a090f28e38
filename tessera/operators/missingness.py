"""Missingness analysis: null counts, null patterns and their link to failures.

A row's null pattern is the set of its null measures, written as a compact JSON
array of upper-case names (``R_X`` before ``N_X``, attributes in registry order)
and identified by the SHA-256 of that text.  Rows are first reduced to
(bitmask, count) groups -- partial aggregation absorbs even a pattern that holds
almost every row -- and names, text and ids are built once per pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import registry as R
from ..functions import nulls as N
from ..functions.parse import pct

NULL_MODEL = "<NULL_MODEL>"


class PatternSpace:
    """Bit layout of the measures whose nulls make up a pattern."""

    def __init__(self, attributes=R.ALL_ATTRIBUTES):
        self.attributes = tuple(attributes)
        self.names = R.pattern_measures(self.attributes)               # R_1, N_1, R_2, ...
        self.columns = [n.lower() for n in self.names]                  # r_1, n_1, ...
        self.words = N.words_needed(len(self.names))
        self.mask_cols = [f"_mask{w}" for w in range(self.words)]

    def with_mask(self, df: DataFrame, *keep) -> DataFrame:
        return df.select(*keep, *N.null_mask_words(self.columns))

    def names_in_registry_order(self) -> Column:
        return N.mask_names(self.names)

    def names_sorted(self) -> Column:
        order = sorted(range(len(self.names)), key=lambda i: self.names[i].encode("utf-8"))
        return N.mask_names(self.names, order=order)

    def null_count(self) -> Column:
        return N.mask_null_count(len(self.names))

    def bit(self, name: str) -> Column:
        return N.mask_bit(self.names.index(name))


def pattern_counts(df: DataFrame, space: PatternSpace, *group_cols) -> DataFrame:
    """(group..., mask words, rows): one row per distinct null pattern and group."""
    masked = space.with_mask(df, *group_cols)
    return masked.groupBy(*group_cols, *space.mask_cols).agg(F.count(F.lit(1)).alias("rows"))


def with_pattern(counts: DataFrame, space: PatternSpace) -> DataFrame:
    """Add pattern text (registry order), id and null count to a pattern table."""
    text = N.pattern_text(space.names_in_registry_order())
    return counts.select("*", text.alias("pattern"), N.pattern_id(text).alias("pattern_id"),
                         space.null_count().alias("null_count"))


# ---------------------------------------------------------------- null counts

def null_counts(df: DataFrame, columns: list[str], names: list[str] | None = None) -> DataFrame:
    """Null rows and % per column with any null; count descending, then name."""
    names = names or [c.upper() for c in columns]
    agg = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                                 for i, n in enumerate(names)]))
    out = agg.select("_total", stacked).where(F.col("null_rows") > 0)
    return (out.select("column_name", "null_rows", pct("null_rows", "_total").alias("null_pct"))
               .orderBy(F.desc("null_rows"), "column_name"))


def null_counts_from_patterns(patterns: DataFrame, space: PatternSpace) -> DataFrame:
    """(column_name, null_rows) for columns with any null, from a pattern table."""
    return (patterns.agg(*[F.sum(F.when(space.bit(n), F.col("rows")).otherwise(0)).alias(f"_n{i}")
                           for i, n in enumerate(space.names)])
                    .select(F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"),
                                                        F.col(f"_n{i}").alias("null_rows"))
                                               for i, n in enumerate(space.names)])))
                    .where(F.col("null_rows") > 0))


def null_patterns(df: DataFrame, space: PatternSpace, k: int = 10000) -> DataFrame:
    """Rows per exact null set, names listed in null-count order (most nulls first,
    then name), ranked by null count, rows and text; with the total pattern count."""
    counts = pattern_counts(df, space)
    col_rank = null_counts_from_patterns(counts, space).select(
        "column_name", F.row_number().over(Window.orderBy(F.desc("null_rows"), "column_name")).alias("r"))
    # at most one row per measure: a proven bound for the broadcast
    rank_map = F.broadcast(col_rank.agg(F.map_from_entries(F.collect_list(F.struct("column_name", "r")))
                                        .alias("_rank")))
    named = counts.crossJoin(rank_map).select("*", space.names_in_registry_order().alias("_names"))
    ordered = F.transform(F.array_sort(F.transform(F.col("_names"), lambda n: F.struct(
        F.element_at(F.col("_rank"), n).alias("r"), n.alias("n")))), lambda e: e["n"])
    total = F.sum("rows").over(Window.partitionBy())
    pat = named.select("rows", N.pattern_text(ordered).alias("pattern"), F.size("_names").alias("null_count"))
    ranked = pat.select(
        F.row_number().over(Window.orderBy(F.desc("null_count"), F.desc("rows"), "pattern")).cast("int").alias("rank"),
        N.pattern_id(F.col("pattern")).alias("pattern_id"), "pattern", F.col("null_count").cast("int"),
        "rows", pct(F.col("rows"), total).alias("pct"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("total_patterns"))
    return ranked.where(F.col("rank") <= k)


def null_count_distribution(df: DataFrame, space: PatternSpace) -> DataFrame:
    counts = with_pattern(pattern_counts(df, space), space)
    per = counts.groupBy("null_count").agg(F.count(F.lit(1)).alias("patterns"), F.sum("rows").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per.select(F.col("null_count").cast("int"), "patterns", "rows", pct(F.col("rows"), total).alias("pct"))


def patterns_by_cohort(df: DataFrame, space: PatternSpace, cohort: str = "model_code", k: int | None = 10) -> DataFrame:
    """Top patterns per cohort with share of cohort, cohort's share of the pattern
    (both taken before the cut) and cumulative share by rank."""
    cohorts = df.withColumn("model", F.coalesce(F.col(cohort), F.lit(NULL_MODEL)))
    counts = with_pattern(pattern_counts(cohorts, space, "model"), space)
    by_model = Window.partitionBy("model")
    ranked_w = Window.partitionBy("model").orderBy(F.desc("rows"), "pattern_id")
    scored = counts.select(
        "model", "pattern_id", "null_count", "rows",
        F.sum("rows").over(by_model).alias("_model_rows"),
        F.sum("rows").over(Window.partitionBy("pattern_id")).alias("_pattern_rows"),
        F.row_number().over(ranked_w).cast("int").alias("rank"),
        F.sum("rows").over(ranked_w.rowsBetween(Window.unboundedPreceding, 0)).alias("_running"))
    out = scored.select("model", "rank", "pattern_id", F.col("null_count").cast("int"), "rows",
                        pct("rows", "_model_rows").alias("pct_of_model"),
                        pct("rows", "_pattern_rows").alias("model_share_of_pattern"),
                        pct("_running", "_model_rows").alias("cumulative_pct"))
    return out if k is None else out.where(F.col("rank") <= k)


def dominant_patterns(by_cohort: DataFrame, threshold: float = 80.0) -> DataFrame:
    return by_cohort.where((F.col("rank") == 1) & (F.col("pct_of_model") >= threshold)
                           & (F.col("model_share_of_pattern") >= threshold))


def cohort_availability(df: DataFrame, attributes=R.ALL_ATTRIBUTES, cohort_value: str = R.TARGET_COHORT,
                        cohort: str = "model_code") -> DataFrame:
    rows = df.where(F.col(cohort) == cohort_value)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for a in attributes:
        r, n = F.col(f"r_{a}"), F.col(f"n_{a}")
        aggs += [F.count_if(r.isNull()).alias(f"_rn{a}"), F.count_if(n.isNull()).alias(f"_nn{a}"),
                 F.count_if(r.isNull() == n.isNull()).alias(f"_ag{a}")]
    agg = rows.agg(*aggs)
    items = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"_rn{a}").alias("r_null"),
                               F.col(f"_nn{a}").alias("n_null"), F.col(f"_ag{a}").alias("agree_rows"))
                      for a in attributes])
    out = agg.select("_rows", F.inline(items))
    return out.select(F.col("attribute").cast("int"), "r_null", (F.col("_rows") - F.col("r_null")).alias("r_present"),
                      pct("r_null", "_rows").alias("r_null_pct"), "n_null",
                      (F.col("_rows") - F.col("n_null")).alias("n_present"), pct("n_null", "_rows").alias("n_null_pct"),
                      "agree_rows", (F.col("agree_rows") == F.col("_rows")).alias("always_agree"))


def structurally_unavailable(df: DataFrame, columns: list[str], cohort_value: str = R.TARGET_COHORT,
                             cohort: str = "model_code") -> DataFrame:
    """Columns NULL in every row of a non-empty cohort but present in another model."""
    in_c = F.col(cohort) == cohort_value
    other = F.col(cohort).isNotNull() & (F.col(cohort) != cohort_value)
    aggs = [F.count_if(in_c).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_if(in_c & F.col(c).isNotNull()).alias(f"_p{i}"),
                 F.count_if(other & F.col(c).isNotNull()).alias(f"_o{i}")]
    agg = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(c.upper()).alias("column_name"), F.col(f"_p{i}").alias("_present"),
                               F.col(f"_o{i}").alias("other_present_rows")) for i, c in enumerate(columns)])
    out = agg.select(F.col("_rows").alias("cohort_rows"), F.inline(items))
    return (out.where((F.col("cohort_rows") > 0) & (F.col("_present") == 0) & (F.col("other_present_rows") > 0))
               .select("column_name", "cohort_rows", "other_present_rows"))


def ranked_patterns(counts: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Rank patterns by rows (ties by id) with pct of the partition and running pct."""
    part = partition or []
    w_all = Window.partitionBy(*part)
    w = Window.partitionBy(*part).orderBy(F.desc("rows"), "pattern_id")
    return counts.select(
        *part, F.row_number().over(w).cast("int").alias("rank"), "pattern_id", F.col("null_count").cast("int"),
        "rows", pct(F.col("rows"), F.sum("rows").over(w_all)).alias("pct"),
        pct(F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.sum("rows").over(w_all))
        .alias("cumulative_pct"),
        F.count(F.lit(1)).over(w_all).alias("_patterns"))


def pattern_coverage(df: DataFrame, space: PatternSpace, cohort_value: str = R.TARGET_COHORT, k: int = 100,
                     threshold: float = 90.0, cohort: str = "model_code") -> DataFrame:
    counts = with_pattern(pattern_counts(df.where(F.col(cohort) == cohort_value), space), space)
    ranked = ranked_patterns(counts)
    needed = F.least(F.count_if(F.col("cumulative_pct") < threshold).over(Window.partitionBy()) + 1,
                     F.col("_patterns")).cast("int")
    return (ranked.select("rank", "pattern_id", "rows", "pct", "cumulative_pct", needed.alias("patterns_needed"))
                  .where(F.col("rank") <= k))


def patterns_by_period(df: DataFrame, space: PatternSpace, period: Column, k: int = 10) -> DataFrame:
    counts = with_pattern(pattern_counts(df.withColumn("year", period), space, "year"), space)
    return ranked_patterns(counts, ["year"]).where(F.col("rank") <= k) \
        .select("year", "rank", "pattern_id", "null_count", "rows", "pct")


def pair_mismatch_summary(df: DataFrame, space: PatternSpace) -> DataFrame:
    """Per attribute: patterns (and their rows) holding exactly one of R_X and N_X."""
    counts = pattern_counts(df, space)
    mismatched = F.array_compact(F.array(*[
        F.when(space.bit(f"R_{a}") != space.bit(f"N_{a}"), F.lit(a)) for a in space.attributes]))
    return (counts.select("rows", F.explode(mismatched).alias("attribute"))
                  .groupBy(F.col("attribute").cast("int").alias("attribute"))
                  .agg(F.count(F.lit(1)).alias("patterns"), F.sum("rows").alias("rows")))


def null_concentration(df: DataFrame, space: PatternSpace, period: Column, counts=range(60, 67)) -> DataFrame:
    counts = list(counts)
    masked = space.with_mask(df.withColumn("year", period), "year").select("year", space.null_count().alias("nc"))
    agg = masked.groupBy("year").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(F.col("nc").isin(*counts)).alias("chosen_rows"),
                                     F.count_if(F.col("nc") == len(space.names)).alias("all_null_rows"))
    return agg.select(F.col("year").cast("int"), "rows", "chosen_rows", pct("chosen_rows", "rows").alias("chosen_pct"),
                      "all_null_rows", pct("all_null_rows", "rows").alias("all_null_pct"))


def absent_attributes(df: DataFrame, period: Column, periods=(2018, 2019), attributes=R.ALL_ATTRIBUTES) -> DataFrame:
    """Attributes whose two columns are NULL in every row of a period (or the period is empty)."""
    aggs = []
    for a in attributes:
        present = F.col(f"r_{a}").isNotNull() | F.col(f"n_{a}").isNotNull()
        for p in periods:
            aggs.append(F.count_if((period == p) & present).alias(f"_{a}_{p}"))
    agg = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(a).alias("attribute"),
                               *[(F.col(f"_{a}_{p}") == 0).alias(f"absent_{p}") for p in periods])
                      for a in attributes])
    out = agg.select(F.inline(items))
    first, second = (f"absent_{p}" for p in periods[:2])
    category = (F.when(F.col(first) & F.col(second), F.lit("ALL_YEARS"))
                 .when(F.col(first), F.lit(f"ONLY_{periods[0]}"))
                 .when(F.col(second), F.lit(f"ONLY_{periods[1]}"))
                 .otherwise(F.lit("NONE")))
    return out.select(F.col("attribute").cast("int"), *[f"absent_{p}" for p in periods], category.alias("category"))


def pattern_overlap(df: DataFrame, space: PatternSpace, period: Column, a: int = 2018, b: int = 2019) -> DataFrame:
    """Null sets (names sorted ascending) occurring in both periods, with each period's share."""
    counts = pattern_counts(df.withColumn("year", period), space, "year").where(F.col("year").isin(a, b))
    sets = counts.select("year", "rows", N.pattern_text(space.names_sorted()).alias("null_set"))
    per = sets.groupBy("null_set").agg(
        F.sum(F.when(F.col("year") == a, F.col("rows"))).alias(f"rows_{a}"),
        F.sum(F.when(F.col("year") == b, F.col("rows"))).alias(f"rows_{b}"))
    totals = counts.agg(F.sum(F.when(F.col("year") == a, F.col("rows"))).alias("_ta"),
                        F.sum(F.when(F.col("year") == b, F.col("rows"))).alias("_tb"))
    both = per.where(F.col(f"rows_{a}").isNotNull() & F.col(f"rows_{b}").isNotNull()).crossJoin(totals)
    return both.select("null_set", f"rows_{a}", pct(f"rows_{a}", "_ta").alias(f"pct_{a}"),
                       f"rows_{b}", pct(f"rows_{b}", "_tb").alias(f"pct_{b}"))


def leading_pattern_drift(first: DataFrame, second: DataFrame, a: int = 2018, b: int = 2019) -> DataFrame:
    one = first.where(F.col("rank") == 1).select("model", F.col("pattern_id").alias(f"pattern_id_{a}"),
                                                   F.col("pct_of_model").alias(f"pct_{a}"))
    two = second.where(F.col("rank") == 1).select("model", F.col("pattern_id").alias(f"pattern_id_{b}"),
                                                    F.col("pct_of_model").alias(f"pct_{b}"))
    joined = one.join(two, "model", "full")
    same = F.coalesce(F.col(f"pattern_id_{a}") == F.col(f"pattern_id_{b}"), F.lit(False))
    return joined.select("model", f"pattern_id_{a}", f"pct_{a}", f"pattern_id_{b}", f"pct_{b}", same.alias("same_pattern"))


def pattern_sharing(by_cohort_uncut: DataFrame, target: str = R.TARGET_COHORT) -> DataFrame:
    lead = by_cohort_uncut.where((F.col("model") == target) & (F.col("rank") == 1)).select("pattern_id")
    return by_cohort_uncut.join(lead, "pattern_id", "left_semi").select(
        "model", "pattern_id", "rows", "model_share_of_pattern")


def unavailable_attributes(df: DataFrame, period: Column, attributes=R.ALL_ATTRIBUTES) -> DataFrame:
    """Per period: attributes whose two columns are NULL in every row, ascending, joined by ','."""
    aggs = [F.count_if(F.col(f"r_{a}").isNotNull() | F.col(f"n_{a}").isNotNull()).alias(f"_{a}") for a in attributes]
    agg = df.withColumn("year", period).groupBy("year").agg(*aggs)
    listed = F.array_compact(F.array(*[F.when(F.col(f"_{a}") == 0, F.lit(a)) for a in sorted(attributes)]))
    return agg.select("year", F.array_join(F.transform(listed, lambda x: x.cast("string")), ",").alias("unavailable"))


def schema_stability(df: DataFrame, space: PatternSpace, period: Column, cohort_value: str = R.TARGET_COHORT,
                     cohort: str = "model_code") -> DataFrame:
    rows = df.where(F.col(cohort) == cohort_value)
    unavailable = unavailable_attributes(rows, period, space.attributes)
    top = patterns_by_period(rows, space, period, k=10)
    lead = top.where(F.col("rank") == 1).select("year", F.col("pattern_id").alias("leading_pattern_id"),
                                                F.col("pct").alias("leading_pct"))
    totals = rows.withColumn("year", period).groupBy("year").agg(F.count(F.lit(1)).alias("_rows"))
    top_rows = top.groupBy("year").agg(F.sum("rows").alias("_top"))
    tail = totals.join(top_rows, "year", "left").select(
        "year", pct(F.col("_rows") - F.coalesce(F.col("_top"), F.lit(0)), F.col("_rows")).alias("tail_pct"))
    out = unavailable.join(lead, "year", "left").join(tail, "year", "left")
    w = Window.partitionBy()
    stable = ((F.size(F.collect_set("unavailable").over(w)) == 1)
              & (F.size(F.collect_set("leading_pattern_id").over(w)) == 1)
              & (F.count(F.lit(1)).over(w) == F.count("leading_pattern_id").over(w)))
    return out.select(F.col("year").cast("int"), "unavailable", "leading_pattern_id", "leading_pct", "tail_pct",
                      stable.alias("stable"))


# ------------------------------------------------------------------ failure risk

def event_within_horizon(obs: DataFrame, events: DataFrame, year: int, days: int = 30,
                         cohort_value: str = R.TARGET_COHORT) -> DataFrame:
    """Exploratory label: 1 when the same entity has any event in (d, d + days].

    Eligible rows: cohort rows of ``year`` no later than the cohort's last event
    date within that year minus ``days``.  The entity-equality join with a range
    residual decides existence; the event side is small and adaptive execution
    broadcasts it when its measured size allows.
    """
    dated = events.where((F.col("model_code") == cohort_value) & F.col("failure_date").isNotNull())
    bound = dated.where(F.year("failure_date") == year).agg(F.max("failure_date").alias("_last"))
    ev = dated.where(F.col("disk_id").isNotNull()) \
               .select(F.col("disk_id").alias("_e_disk"), F.col("model_code").alias("_e_model"),
                       F.col("failure_date").alias("_e_date")).distinct()
    rows = obs.where((F.col("model_code") == cohort_value) & F.col("disk_id").isNotNull()
                     & (F.year("observation_date") == year))
    eligible = rows.crossJoin(F.broadcast(bound)).where(
        F.col("observation_date") <= F.date_sub(F.col("_last"), days)).drop("_last")
    cond = ((F.col("disk_id") == F.col("_e_disk")) & (F.col("model_code") == F.col("_e_model"))
            & (F.col("_e_date") > F.col("observation_date"))
            & (F.col("_e_date") <= F.date_add(F.col("observation_date"), days)))
    positive = eligible.join(ev, cond, "left_semi").withColumn("label", F.lit(1))
    negative = eligible.join(ev, cond, "left_anti").withColumn("label", F.lit(0))
    return positive.unionByName(negative)


def pattern_risk(labelled: DataFrame, space: PatternSpace, k: int = 100, threshold: float = 2.0) -> DataFrame:
    masked = space.with_mask(labelled, "label")
    per = masked.groupBy(*space.mask_cols).agg(F.count(F.lit(1)).alias("rows"),
                                                 F.count_if(F.col("label") == 0).alias("negatives"),
                                                 F.count_if(F.col("label") == 1).alias("positives"))
    per = with_pattern(per, space)
    w = Window.partitionBy()
    total, total_pos = F.sum("rows").over(w), F.sum("positives").over(w)
    rate = F.try_divide(F.col("positives") * 100.0, F.col("rows"))
    base = F.try_divide(total_pos * 100.0, total)
    out = per.select("pattern_id", "rows", "negatives", "positives", F.round(rate, 6).alias("rate_pct"),
                     F.round(base, 6).alias("baseline_pct"), F.round(rate - base, 6).alias("gap_pts"),
                     pct(F.col("rows"), total).alias("share_pct"))
    out = out.withColumn("flagged", F.abs("gap_pts") >= threshold)
    ranked = out.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("rows"), "pattern_id")))
    return ranked.where(F.col("_r") <= k).drop("_r")


def missingness_risk(labelled: DataFrame, columns: list[str], names: list[str] | None = None) -> DataFrame:
    names = names or [c.upper() for c in columns]
    pos = F.col("label") == 1
    aggs = []
    for i, c in enumerate(columns):
        isnull = F.col(c).isNull()
        aggs += [F.count_if(isnull).alias(f"_nr{i}"), F.count_if(isnull & pos).alias(f"_np{i}"),
                 F.count_if(~isnull).alias(f"_pr{i}"), F.count_if(~isnull & pos).alias(f"_pp{i}")]
    agg = labelled.agg(*aggs)
    items = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_nr{i}").alias("null_rows"),
                               F.col(f"_np{i}").alias("null_positives"), F.col(f"_pr{i}").alias("present_rows"),
                               F.col(f"_pp{i}").alias("present_positives")) for i, n in enumerate(names)])
    out = agg.select(F.inline(items)).where((F.col("null_rows") > 0) & (F.col("present_rows") > 0))
    rn = F.try_divide(F.col("null_positives") * 100.0, F.col("null_rows"))
    rp = F.try_divide(F.col("present_positives") * 100.0, F.col("present_rows"))
    return (out.select("column_name", "null_rows", "null_positives", F.round(rn, 6).alias("rate_when_null_pct"),
                       "present_rows", "present_positives", F.round(rp, 6).alias("rate_when_present_pct"),
                       F.round(rn - rp, 6).alias("gap_pts"))
               .orderBy(F.desc(F.abs("gap_pts")), "column_name"))


def risk_stability(by_year: dict[int, DataFrame], k: int = 15) -> DataFrame:
    out = None
    for year, risk in by_year.items():
        w = Window.orderBy(F.desc("rows"), "pattern_id")
        ranked = risk.withColumn("_lead", F.row_number().over(w))
        lead = ranked.where(F.col("_lead") == 1).select(
            F.lit(year).alias("year"), F.lit("LEADING").alias("kind"), F.lit(1).alias("rank"),
            "pattern_id", "rows", "rate_pct", "baseline_pct", "gap_pts")
        rare = ranked.where(F.col("_lead") > 1).withColumn(
            "rank", F.row_number().over(Window.orderBy(F.desc(F.abs("gap_pts")), "pattern_id")))
        rare = rare.where(F.col("rank") <= k).select(
            F.lit(year).alias("year"), F.lit("RARE").alias("kind"), "rank",
            "pattern_id", "rows", "rate_pct", "baseline_pct", "gap_pts")
        one = lead.unionByName(rare)
        out = one if out is None else out.unionByName(one)
    return out.select(F.col("year").cast("int"), "kind", F.col("rank").cast("int"), "pattern_id", "rows",
                      "rate_pct", "baseline_pct", "gap_pts")

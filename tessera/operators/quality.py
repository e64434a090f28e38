"""Data-quality checks.  Each returns its violations (empty or zero means pass).

Row-level checks return the offending rows; table-level checks return counts.
Many checks over one table are evaluated in a single aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import registry as R
from ..functions.nulls import all_of, any_of
from . import features as FT

ERROR, WARNING, INFO = "ERROR", "WARNING", "INFO"
MC1_SPEC = FT.spec_for(R.MC1_ATTRIBUTES)


# ------------------------------------------------------------ row-level checks

def not_null(df: DataFrame, cols: list[str], key: str, relation: str) -> DataFrame:
    """One row per (record, column) where a required column is NULL."""
    stacked = F.explode(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return (df.select(F.lit(relation).alias("relation"), F.col(key).alias("silver_record_id"),
                      stacked.alias("column_name"))
              .where(F.col("column_name").isNotNull()))


def unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keys occurring more than once, with their number of rows."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("duplicate_count"))
              .where(F.col("duplicate_count") > 1))


def accepted_values(df: DataFrame, col: str, values: list, check_name: str) -> DataFrame:
    """Non-null values outside the domain, with row counts (NULLs are left to not_null)."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
    return (bad.groupBy(F.col(col).cast("string").alias("bad_value"))
               .agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(check_name).alias("check_name"), "bad_value", "rows"))


def relationships(child: DataFrame, fk: list[str], parent: DataFrame, pk: list[str],
                  allow_null: bool = True) -> DataFrame:
    """Child rows whose key has no parent row (NULL keys count as orphans unless allowed)."""
    parent_keys = parent.select(*[F.col(p).alias(f) for p, f in zip(pk, fk)]).distinct()
    present = child.where(all_of([F.col(f).isNotNull() for f in fk])) if allow_null else child
    return present.join(parent_keys, fk, "left_anti")


def date_consistency(df: DataFrame, col: str, lo=None, hi=None, equals: str | None = None) -> Column:
    """Predicate of rows whose non-null date is outside [lo, hi] or differs from ``equals``."""
    d = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (d < F.lit(lo))
    if hi is not None:
        bad = bad | (d > F.lit(hi))
    if equals is not None:
        bad = bad | (d != F.col(equals)) | (F.year(d) != F.year(F.col(equals)))
    return d.isNotNull() & bad


def continuous_dates(dim: DataFrame, col: str = "full_date") -> DataFrame:
    """Calendar rows whose predecessor is not exactly one day earlier.

    The calendar is one row per day of the data's span, so one ordered window is fine.
    """
    from pyspark.sql import Window
    w = Window.orderBy(col)
    prev = F.lag(col).over(w)
    return dim.select(col, prev.alias("previous")).where(
        F.col("previous").isNotNull() & (F.datediff(F.col(col), F.col("previous")) != 1))


def dimension_covers(source: DataFrame, key_cols: list[str], dim: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Distinct non-null source keys absent from the dimension."""
    keys = source.select(*key_cols).where(all_of([F.col(c).isNotNull() for c in key_cols])).distinct()
    dim_keys = dim.select(*[F.col(d).alias(k) for d, k in zip(dim_cols, key_cols)])
    return keys.join(dim_keys, key_cols, "left_anti")


def row_digest(cols: list[str]) -> Column:
    """SHA-256 of a row's values (JSON of the named fields), for multiset comparison."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def multiset_difference(left: DataFrame, right: DataFrame, missing_tag: str, unexpected_tag: str,
                        keep: list[str] | None = None) -> DataFrame:
    """Rows k times more often on one side appear k times, tagged by side.

    Rows are compared by the digest of all their values.  Both sides are tagged
    +1 / -1 and summed per (kept columns, digest) in one aggregation -- a single
    shuffle with map-side combining -- and non-zero sums are expanded back into
    that many rows.
    """
    cols = left.columns
    keep = keep or cols
    a = left.select(*keep, row_digest(cols).alias("_digest"), F.lit(1).alias("_side"))
    b = right.select(*cols).select(*keep, row_digest(cols).alias("_digest"), F.lit(-1).alias("_side"))
    net = a.unionByName(b).groupBy(*keep, "_digest").agg(F.sum("_side").alias("_net")).where(F.col("_net") != 0)
    tag = F.when(F.col("_net") > 0, F.lit(missing_tag)).otherwise(F.lit(unexpected_tag))
    return (net.select(*keep, tag.alias("tag"), F.explode(F.sequence(F.lit(1), F.abs("_net"))).alias("_copy"))
               .drop("_copy"))


def paired_missingness(df: DataFrame, attributes, key: str = "silver_record_id") -> DataFrame:
    """One row per (row, attribute) where exactly one of r_X and n_X is NULL."""
    entries = [F.when(F.col(f"r_{a}").isNull() != F.col(f"n_{a}").isNull(),
                      F.struct(F.lit(a).alias("attribute"),
                               F.when(F.col(f"r_{a}").isNull(), F.lit("R")).otherwise(F.lit("N"))
                               .alias("null_side")))
               for a in attributes]
    bad = df.where(any_of([F.col(f"r_{a}").isNull() != F.col(f"n_{a}").isNull() for a in attributes]))
    return (bad.select(key, F.explode(F.array_compact(F.array(*entries))).alias("e"))
               .select(key, F.col("e.attribute").cast("int").alias("attribute"), "e.null_side"))


# ----------------------------------------------------------- table-level checks

def grain(df: DataFrame, key: str, entity: str, date: str) -> DataFrame:
    """Rows, distinct keys, distinct entity-days and entities; passes when all agree."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_distinct(key).alias("distinct_keys"),
                 F.count_distinct(entity, date).alias("distinct_entity_days"),
                 F.count_distinct(entity).alias("distinct_entities"))
    return agg.withColumn("passed", (F.col("total_rows") > 0)
                          & (F.col("total_rows") == F.col("distinct_keys"))
                          & (F.col("total_rows") == F.col("distinct_entity_days")))


def key_value_agreement(fact: DataFrame, date_key: str, date_col: str, calendar: DataFrame,
                        entity_key: str, entities: DataFrame, name: str) -> DataFrame:
    """Orphan date keys, dates disagreeing with the calendar, and orphan entity keys."""
    cal = calendar.select(F.col("date_key").alias("_ck"), F.col("full_date").alias("_cd"), F.lit(1).alias("_cal"))
    ents = entities.select(F.col(entity_key).alias("_ek"), F.lit(1).alias("_ent")).distinct()
    joined = (fact.select(date_key, date_col, entity_key)
                  .join(cal, F.col(date_key) == F.col("_ck"), "left")
                  .join(ents, F.col(entity_key) == F.col("_ek"), "left"))
    return joined.agg(
        F.count_if(F.col("_cal").isNull()).alias("orphan_keys"),
        F.count_if(F.col("_cal").isNotNull() & ~F.col(date_col).eqNullSafe(F.col("_cd"))).alias("mismatched_dates"),
        F.count_if(F.col("_ent").isNull()).alias("orphan_entities"),
    ).select(F.lit(name).alias("fact"), "*")


def row_count_matches(target: DataFrame, source: DataFrame, name: str) -> DataFrame:
    t = target.agg(F.count(F.lit(1)).alias("target_rows"))
    s = source.agg(F.count(F.lit(1)).alias("source_rows"))
    return (t.crossJoin(s).select(F.lit(name).alias("comparison"), "target_rows", "source_rows",
                                  (F.col("target_rows") == F.col("source_rows")).alias("matches")))


# ------------------------------------------------- feature-table invariants

def _ordered_values(map_col: str, names: list[str]) -> Column:
    """The map's values in the order of ``names``, whatever the map's own; null if its keys aren't exactly these."""
    wanted, keys = F.array(*map(F.lit, names)), F.map_keys(map_col)
    same = (F.size(keys) == len(names)) & (F.size(F.array_except(wanted, keys)) == 0)
    return (F.when(keys == wanted, F.map_values(map_col))
            .when(same, F.transform(wanted, lambda name: F.try_element_at(map_col, name))))


def aligned_features(table: DataFrame, spec: FT.FeatureSpec = MC1_SPEC) -> DataFrame:
    """Per row the window statistics as arrays with one entry for each feature and window, in one order."""
    names, w = FT.feature_names(spec), len(spec.windows)
    ordered = table.select("*", *[_ordered_values(m, names[m]).alias(f"_{m}") for m in FT.MAPS[1:]])

    def half(column: str, second: bool) -> Column:
        return F.filter(column, lambda _, i: (i % (2 * w) >= w) == F.lit(second))

    return ordered.select(
        "*", F.col("_WINDOW_MEANS").alias("_means"), F.col("_MEAN_SHIFTS").alias("_shift"),
        half("_WINDOW_COUNTS", False).alias("_cur"), half("_WINDOW_COUNTS", True).alias("_prev"),
        half("_VALID_FLAGS", False).alias("_mvalid"), half("_VALID_FLAGS", True).alias("_svalid"),
        F.array(*[F.lit(n) for _ in spec.measures for n in spec.windows]).alias("_days"))


def _some(columns: list[str], bad) -> Column:
    """Whether ``bad`` holds for some entry of the arrays; a missing array counts as bad."""
    return F.coalesce(F.exists(F.arrays_zip(*columns), lambda e: bad(*[e[c] for c in columns])), F.lit(True))


def feature_invariant_predicates() -> dict[str, Column]:
    """Row predicates (on ``aligned_features`` output) of the three invariant families."""
    def outside(cur: Column, prev: Column, days: Column) -> Column:
        return cur.isNull() | prev.isNull() | (cur < 0) | (cur > days) | (prev < 0) | (prev > days)

    def wrong(value: Column, valid: Column, expected: Column) -> Column:
        return (value.isNotNull() != expected) | ~valid.eqNullSafe(expected.cast("int"))

    def some(count: Column) -> Column:
        return F.coalesce(count > 0, F.lit(False))

    return {"COUNT_RANGE": _some(["_cur", "_prev", "_days"], outside),
            "MEAN_PRESENCE": _some(["_means", "_mvalid", "_cur"], lambda mean, valid, cur: wrong(mean, valid, some(cur))),
            "SHIFT_PRESENCE": _some(["_shift", "_svalid", "_cur", "_prev"], lambda shift, valid, cur, prev: wrong(
                shift, valid, some(cur) & some(prev)))}


def label_invariant_predicates(horizon: int = FT.HORIZON) -> dict[str, Column]:
    expected = FT.label_columns(F.col("OBSERVATION_DATE"), F.col("FIRST_FAILURE_DATE"),
                                F.col("LAST_SEEN_DATE"), horizon)
    return {name: ~F.col(name).eqNullSafe(expr) for name, expr in expected.items()}


def paired_count_predicates(spec: FT.FeatureSpec = MC1_SPEC) -> dict[str, Column]:
    """Per window, on ``aligned_features`` output: some attribute's raw and normalised current counts differ.

    ``spec`` lists the raw features first, then the normalised ones of the same attributes.
    """
    w, length = len(spec.windows), len(spec.measures) * len(spec.windows) // 2
    raw, normalised = F.slice("_cur", 1, length), F.slice("_cur", length + 1, length)

    def differ(at: int) -> Column:
        def of_window(counts: Column) -> Column:
            return F.filter(counts, lambda _, i: i % w == at)
        return ~F.coalesce(of_window(raw) == of_window(normalised), F.lit(False))

    return {f"PAIRED_COUNT_{n}D": differ(i) for i, n in enumerate(spec.windows)}


def measure_presence_predicates(prefixes=("R_", "N_")) -> dict[str, Column]:
    """Feature rows whose day values of one representation are all NULL."""
    out = {}
    for p in prefixes:
        vals = F.map_filter(F.col("MEASURE_VALUES"), lambda k, v: k.startswith(p))
        out[p] = ~F.exists(F.map_values(vals), lambda v: v.isNotNull())
    return out


def count_checks(df: DataFrame, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Evaluate many row predicates in one pass -> (check_name, severity, violations)."""
    agg = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, (_, _, pred) in enumerate(checks)]).first()
    spark = df.sparkSession
    rows = [(name, sev, int(agg[f"c{i}"] or 0)) for i, (name, sev, _) in enumerate(checks)]
    return spark.createDataFrame(rows, "check_name string, severity string, violations bigint")


def feature_invariants(table: DataFrame) -> DataFrame:
    preds = feature_invariant_predicates()
    return count_checks(aligned_features(table), [(k, ERROR, v) for k, v in preds.items()])


def label_invariants(table: DataFrame, horizon: int = FT.HORIZON) -> DataFrame:
    return count_checks(table, [(k, ERROR, v) for k, v in label_invariant_predicates(horizon).items()])


def paired_window_counts(table: DataFrame) -> DataFrame:
    return count_checks(aligned_features(table), [(k, WARNING, v) for k, v in paired_count_predicates().items()])


def variant_parity(full: DataFrame, variants: dict[str, DataFrame]) -> DataFrame:
    """Row-count difference and multiset differences of identity and label columns."""
    cols = FT.IDENTITY + FT.LABELS
    out = None
    for name, v in variants.items():
        a, b = full.select(*cols), v.select(*cols)
        one = (a.agg(F.count(F.lit(1)).alias("_n_full"))
                .crossJoin(b.agg(F.count(F.lit(1)).alias("_n_var")))
                .crossJoin(a.exceptAll(b).agg(F.count(F.lit(1)).alias("missing_rows")))
                .crossJoin(b.exceptAll(a).agg(F.count(F.lit(1)).alias("unexpected_rows")))
                .select(F.lit(name).alias("variant"),
                        (F.col("_n_var") - F.col("_n_full")).alias("row_count_diff"),
                        "missing_rows", "unexpected_rows"))
        out = one if out is None else out.unionByName(one)
    return out


def validation_checks(table: DataFrame) -> list[tuple[str, str, Column]]:
    """Blocking (ERROR) and warning row predicates of a feature table, plus label totals."""
    checks = [
        ("KEY_NOT_NULL", ERROR, any_of([F.col(c).isNull() for c in ("SMART_DAILY_KEY", "SSD_KEY",
                                                                    "OBSERVATION_DATE")])),
        ("DISK_ID_NOT_NULL", ERROR, F.col("DISK_ID").isNull()),
        ("LAST_SEEN_NOT_NULL", ERROR, F.col("LAST_SEEN_DATE").isNull()),
        ("COHORT_ONLY", ERROR, ~F.col("MODEL_CODE").eqNullSafe(F.lit(R.TARGET_COHORT))),
        ("LABEL_DOMAIN", ERROR, ~F.col("LABEL_STATUS").isin(*FT.LABEL_STATES) | F.col("LABEL_STATUS").isNull()),
    ]
    pres = measure_presence_predicates()
    checks += [("FEATURES_R_PRESENT", ERROR, pres["R_"]), ("FEATURES_N_PRESENT", ERROR, pres["N_"])]
    checks += [(k, ERROR, v) for k, v in feature_invariant_predicates().items()]
    checks += [(k, ERROR, v) for k, v in label_invariant_predicates().items()]
    checks += [(k, WARNING, v) for k, v in paired_count_predicates().items()]
    checks += [(f"LABEL_{s}", INFO, F.col("LABEL_STATUS") == s) for s in FT.LABEL_STATES]
    return checks


def run_checks(table: DataFrame) -> DataFrame:
    """All feature-table checks in one aggregation pass, plus grain checks.

    Output: (check_name, severity, violations).  ERROR rows with violations block
    publication; WARNING rows never do; INFO rows carry label totals.
    """
    aligned = aligned_features(table)
    results = count_checks(aligned, validation_checks(table))
    g = table.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct("SMART_DAILY_KEY").alias("keys"),
                  F.count_distinct("SSD_KEY", "OBSERVATION_DATE").alias("entity_days")).first()
    spark = table.sparkSession
    extra = spark.createDataFrame(
        [("NON_EMPTY", ERROR, 0 if g["rows"] else 1),
         ("KEY_UNIQUE", ERROR, int(g["rows"] - g["keys"])),
         ("ENTITY_DAY_UNIQUE", ERROR, int(g["rows"] - g["entity_days"]))],
        "check_name string, severity string, violations bigint")
    return extra.unionByName(results)


def blocking_failures(results: DataFrame) -> DataFrame:
    return results.where((F.col("severity") == ERROR) & (F.col("violations") > 0))

"""Declarative tests of the telemetry layers and star schema, as queries.

Each check returns its violations; an empty result (or zero counts) is a pass.
``telemetry_model_tests`` runs the whole suite and decides whether the layers
may be published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegerType, LongType, MapType

from .. import registry as R
from ..operators import clean as C
from ..operators import features as FT
from ..operators import quality as Q
from .features_job import build_features
from .telemetry import GOLD_LAYER, Layers, TYPED_LAYER, clean_tables, cohort_table, store_for

NUMERIC = (DecimalType, DoubleType, FloatType, IntegerType, LongType)
EVENT_RANGE = (dt.date(2018, 1, 1), dt.date(2019, 12, 31))


def check_required_fields(spark: SparkSession, folder: str, layers: Layers | None = None) -> DataFrame:
    L = layers or Layers(spark, folder)
    return (Q.not_null(L.typed, ["disk_id", "observation_date", "model_code"], "silver_record_id", "telemetry")
            .unionByName(Q.not_null(L.labels, ["disk_id", "model_code", "failure_at"], "silver_record_id",
                                    "failure_label")))


def check_date_consistency(spark: SparkSession, folder: str, layers: Layers | None = None) -> DataFrame:
    L = layers or Layers(spark, folder)
    tele = L.typed.where(Q.date_consistency(L.typed, "observation_date", equals="source_date")).select(
        F.lit("telemetry").alias("relation"), "silver_record_id", F.lit("DATE_MISMATCH").alias("rule"),
        F.col("observation_date").alias("value_date"))
    labels = L.labels.where(Q.date_consistency(L.labels, "failure_date", *EVENT_RANGE)).select(
        F.lit("failure_label").alias("relation"), "silver_record_id", F.lit("OUT_OF_RANGE").alias("rule"),
        F.col("failure_date").alias("value_date"))
    return tele.unionByName(labels)


def check_dimension_covers(spark: SparkSession, folder: str, layers: Layers | None = None) -> DataFrame:
    L = layers or Layers(spark, folder)
    pairs = L.clean.select("disk_id", "model_code").unionByName(L.labels.select("disk_id", "model_code"))
    ents = Q.dimension_covers(pairs, ["disk_id", "model_code"], L.dim_ssd, ["disk_id", "model_code"]).select(
        F.lit("ENTITY").alias("kind"), F.concat_ws("|", F.col("disk_id").cast("string"), "model_code").alias("missing_key"))
    dates = L.clean.select(F.col("observation_date").alias("d")).unionByName(L.labels.select(F.col("failure_date").alias("d")))
    days = Q.dimension_covers(dates, ["d"], L.dim_date, ["full_date"]).select(
        F.lit("DATE").alias("kind"), F.date_format("d", "yyyy-MM-dd").alias("missing_key"))
    return ents.unionByName(days)


def check_row_count_matches(spark: SparkSession, folder: str, layers: Layers | None = None) -> DataFrame:
    L = layers or Layers(spark, folder)
    keys = F.col("disk_id").isNotNull() & F.col("model_code").isNotNull()
    return (Q.row_count_matches(L.fct_daily_all, L.clean.where(keys & F.col("observation_date").isNotNull()),
                                "fct_smart_daily_all")
            .unionByName(Q.row_count_matches(L.fct_daily_mc1, L.mc1.where(keys & F.col("observation_date").isNotNull()),
                                             "fct_smart_daily_mc1"))
            .unionByName(Q.row_count_matches(L.fct_event_all, L.labels.where(keys & F.col("failure_date").isNotNull()),
                                             "fct_failure_event_all")))


def check_accepted_values(spark: SparkSession, folder: str, layers: Layers | None = None) -> DataFrame:
    L = layers or Layers(spark, folder)
    return (Q.accepted_values(L.mc1, "model_code", [R.TARGET_COHORT], "mc1_model")
            .unionByName(Q.accepted_values(L.audit, "source_year", [2018, 2019], "audit_year"))
            .unionByName(Q.accepted_values(L.audit, "audit_reason", [R.ALL_NULL_REASON], "audit_reason"))
            .unionByName(Q.accepted_values(L.fct_event_all, "failure_count", [1], "event_count")))


def check_fact_in_cohort(spark: SparkSession, folder: str, layers: Layers | None = None) -> DataFrame:
    L = layers or Layers(spark, folder)
    dim = L.dim_ssd.select("ssd_key", "model_code")
    daily = L.fct_daily_mc1.select("ssd_key", F.col("silver_record_id").alias("row_key")).withColumn("fact", F.lit("daily"))
    event = L.fct_event_mc1.select("ssd_key", F.col("failure_event_key").alias("row_key")).withColumn("fact", F.lit("event"))
    rows = daily.unionByName(event).join(dim, "ssd_key", "inner")
    return rows.where(F.upper("model_code") != R.TARGET_COHORT).select("fact", "row_key", "model_code")


def check_fact_key_unique(spark: SparkSession, folder: str, layers: Layers | None = None) -> DataFrame:
    return Q.unique((layers or Layers(spark, folder)).fct_daily_all, ["smart_daily_key"])


def check_paired_missingness(spark: SparkSession, folder: str, layers: Layers | None = None) -> DataFrame:
    return Q.paired_missingness((layers or Layers(spark, folder)).clean, R.RETAINED_ATTRIBUTES)


def check_measure_presence(spark: SparkSession, folder: str, layers: Layers | None = None) -> DataFrame:
    L = layers or Layers(spark, folder)
    m = list(R.RETAINED_MEASURES)
    clean = L.clean.where(C.all_measures_null(m)).select(F.lit("clean").alias("rule"), F.col("silver_record_id").alias("row_key"))
    audit = L.audit.where(C.has_any_measure(m)).select(F.lit("audit").alias("rule"), F.col("silver_record_id").alias("row_key"))
    pres = Q.measure_presence_predicates()
    rules = F.array(F.when(pres["R_"], F.lit("features_r")), F.when(pres["N_"], F.lit("features_n")))
    feats = (build_features(spark, folder, layers=L).select(F.explode(rules).alias("rule"), F.col("SMART_DAILY_KEY").alias("row_key"))
             .where("rule is not null"))
    return clean.unionByName(audit).unionByName(feats)


def check_partition_reconciles(spark: SparkSession, folder: str, layers: Layers | None = None) -> DataFrame:
    L = layers or Layers(spark, folder)
    cols = C.CLEAN_HEAD + list(R.RETAINED_MEASURES)
    source = L.typed.select(*cols)
    outputs = L.clean.select(*cols).unionByName(L.audit.select(*cols))
    diff = Q.multiset_difference(source, outputs, "MISSING_FROM_OUTPUTS", "UNEXPECTED_IN_OUTPUTS",
                                 ["silver_record_id", "source_date"])
    return diff.select("tag", "silver_record_id", F.year("source_date").cast("int").alias("source_year"))


def check_union_reconciles(spark: SparkSession, folder: str, layers: Layers | None = None) -> DataFrame:
    L = layers or Layers(spark, folder)
    out = None
    parts_clean, parts_mc1 = [], []
    for year in (2018, 2019):
        clean_y, _ = clean_tables(C.period_filter(L.typed, year))
        parts_clean.append(clean_y)
        parts_mc1.append(cohort_table(clean_y))
    for name, merged, parts in (("clean", L.clean, parts_clean), ("mc1", L.mc1, parts_mc1)):
        diff = Q.multiset_difference(C.union_periods(*parts), merged, "MISSING_FROM_MERGE", "UNEXPECTED_IN_MERGE",
                                     ["silver_record_id"])
        one = diff.select(F.lit(name).alias("table_name"), "tag", "silver_record_id")
        out = one if out is None else out.unionByName(one)
    return out


# ------------------------------------------------------------- schema contract

def expected_schemas() -> dict[str, list[str]]:
    obt = list(FT.FEATURE_COLUMNS)
    return {
        "smart_clean_all_models": C.CLEAN_HEAD + ["measures"],
        "smart_mc1_cohort": C.CLEAN_HEAD + list(R.MC1_MEASURES),
        "mc1_obt_rn": obt, "mc1_obt_raw_variant": obt, "mc1_obt_normalized_variant": obt,
    }


def schema_contract(table_name: str, df: DataFrame, expected: list[str], measure_names: set[str]) -> list[tuple]:
    """Problems of one written table's schema, found without scanning its data."""
    problems = []
    actual = [f.name for f in df.schema.fields]
    lower_actual = [a.lower() for a in actual]
    lower_expected = [e.lower() for e in expected]
    for e in expected:
        if e.lower() not in lower_actual:
            problems.append((table_name, "MISSING", e))
    for a in actual:
        if a.lower() not in lower_expected:
            problems.append((table_name, "UNEXPECTED", a))
    for f in df.schema.fields:
        dtype = f.dataType.valueType if isinstance(f.dataType, MapType) else f.dataType
        if (f.name.lower() in measure_names or f.name == "measures") and not isinstance(dtype, NUMERIC):
            problems.append((table_name, "NOT_NUMERIC", f.name))
    if not problems and lower_actual != lower_expected:
        problems.append((table_name, "ORDER", None))
    return problems


def check_schema_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the layers, then check the written schemas against their contracts."""
    from .features_job import run_feature_job, FULL_TABLE, RAW_VARIANT, NORMALISED_VARIANT
    L = Layers(spark, folder)
    store = store_for(spark, "schema_check")
    written = {
        "smart_clean_all_models": store.overwrite(L.clean.select(*C.CLEAN_HEAD, C.pack_measures(L.clean, R.RETAINED_MEASURES)),
                                                  TYPED_LAYER, "smart_clean_all_models"),
        "smart_mc1_cohort": store.overwrite(L.mc1, TYPED_LAYER, "smart_mc1_cohort"),
    }
    job = run_feature_job(spark, folder, store=store, layers=L)
    for name, stage in (("mc1_obt_rn", FULL_TABLE), ("mc1_obt_raw_variant", RAW_VARIANT),
                        ("mc1_obt_normalized_variant", NORMALISED_VARIANT)):
        written[name] = spark.read.parquet(job.stages[stage])
    measures = {m.lower() for m in R.ALL_MEASURES}
    rows = []
    for name, cols in expected_schemas().items():
        rows += schema_contract(name, written[name], cols, measures)
    return spark.createDataFrame(rows, "table_name string, problem string, column_name string")


# ------------------------------------------------------------------ the suite

SUITE = [
    ("required_fields", check_required_fields), ("date_consistency", check_date_consistency),
    ("dimension_covers", check_dimension_covers), ("accepted_values", check_accepted_values),
    ("fact_in_cohort", check_fact_in_cohort), ("fact_key_unique", check_fact_key_unique),
    ("paired_missingness", check_paired_missingness), ("partition_reconciles", check_partition_reconciles),
    ("union_reconciles", check_union_reconciles),
]
# Tests whose violations reflect known dirt in the raw data and only warn; the
# rest block publication.
WARNING_TESTS = {"required_fields", "date_consistency", "fact_key_unique", "paired_missingness"}


def telemetry_model_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the declarative suite; one row per test with its violations and whether
    it blocks publication of the telemetry layers."""
    rows = []
    layers = Layers(spark, folder)
    for name, check in SUITE:
        n = check(spark, folder, layers).count()
        severity = Q.WARNING if name in WARNING_TESTS else Q.ERROR
        rows.append((name, severity, n, n == 0))
    counts = check_row_count_matches(spark, folder, layers).collect()
    for r in counts:
        rows.append((f"row_count_{r['comparison']}", Q.ERROR, 0 if r["matches"] else 1, bool(r["matches"])))
    grain = Q.grain(layers.fct_daily_mc1, "smart_daily_key", "ssd_key", "observation_date").first()
    rows.append(("fact_grain_mc1", Q.WARNING, int(grain["total_rows"] - grain["distinct_keys"]), bool(grain["passed"])))
    df = spark.createDataFrame(rows, "test_name string, severity string, violations bigint, passed boolean")
    blocked = any(sev == Q.ERROR and not ok for _, sev, _, ok in rows)
    return df.withColumn("publish", F.lit(not blocked))

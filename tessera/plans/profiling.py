"""Profiling and missingness queries over typed telemetry and failure labels.

Each query reads the raw input tables, derives the typed rows lazily (one row per
record key with its latest payload) and runs one profiling operator.  ``year``
selects rows by the year of the file's date (None = both years).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import registry as R
from ..operators import missingness as M
from ..operators import profile as P
from .telemetry import typed_labels, typed_telemetry

SPACE = M.PatternSpace(R.ALL_ATTRIBUTES)
def file_year():
    return F.year("source_date")

# Default measures of the single-measure and two-measure profiles:
# power-on hours (attribute 9) and power-cycle count (attribute 12), raw values.
HISTOGRAM_MEASURE = "r_9"
PAIR_MEASURES = ("r_9", "r_12")
# Year of the exploratory failure-risk queries.
RISK_YEAR = 2018


def _typed(spark, folder, year=None, columns=None) -> DataFrame:
    df = typed_telemetry(spark, folder, year)
    return df.select(*columns) if columns else df


def _measures_view(spark, folder, year=None, extra=()):
    return _typed(spark, folder, year, [*extra, *R.ALL_MEASURES])


# ---------------------------------------------------------------- missingness

def measure_null_counts(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Null rows and % per measure with any null (upper-case names), most nulls first."""
    df = _measures_view(spark, folder, year)
    return M.null_counts(df, SPACE.columns, SPACE.names)


def null_patterns(spark: SparkSession, folder: str, year: int | None = None, k: int = 10000) -> DataFrame:
    return M.null_patterns(_measures_view(spark, folder, year), SPACE, k)


def null_count_distribution(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return M.null_count_distribution(_measures_view(spark, folder, year), SPACE)


def null_patterns_by_model(spark: SparkSession, folder: str, year: int | None = None, k: int = 10) -> DataFrame:
    return M.patterns_by_cohort(_measures_view(spark, folder, year, ["model_code"]), SPACE, "model_code", k)


def dominant_null_patterns(spark: SparkSession, folder: str, year: int | None = None,
                           threshold: float = 80.0) -> DataFrame:
    return M.dominant_patterns(null_patterns_by_model(spark, folder, year), threshold)


def mc1_attribute_availability(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return M.cohort_availability(_measures_view(spark, folder, year, ["model_code"]))


def structurally_unavailable_attributes(spark: SparkSession, folder: str, year: int | None = None,
                                        cohort: str = R.TARGET_COHORT) -> DataFrame:
    return M.structurally_unavailable(_measures_view(spark, folder, year, ["model_code"]), SPACE.columns, cohort)


def null_pattern_coverage(spark: SparkSession, folder: str, year: int | None = None,
                          cohort: str = R.TARGET_COHORT) -> DataFrame:
    return M.pattern_coverage(_measures_view(spark, folder, year, ["model_code"]), SPACE, cohort)


def null_patterns_by_year(spark: SparkSession, folder: str) -> DataFrame:
    df = _measures_view(spark, folder, None, ["model_code", "source_date"]).where(F.col("model_code") == R.TARGET_COHORT)
    return M.patterns_by_period(df, SPACE, file_year().cast("int"))


def paired_null_mismatch_summary(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return M.pair_mismatch_summary(_measures_view(spark, folder, year), SPACE)


def null_concentration_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.null_concentration(_measures_view(spark, folder, None, ["source_date"]), SPACE, file_year())


def absent_attributes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.absent_attributes(_measures_view(spark, folder, None, ["source_date"]), file_year())


def null_pattern_overlap_years(spark: SparkSession, folder: str) -> DataFrame:
    return M.pattern_overlap(_measures_view(spark, folder, None, ["source_date"]), SPACE, file_year())


def leading_pattern_drift(spark: SparkSession, folder: str) -> DataFrame:
    return M.leading_pattern_drift(null_patterns_by_model(spark, folder, 2018),
                                   null_patterns_by_model(spark, folder, 2019))


def leading_pattern_sharing(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    uncut = M.patterns_by_cohort(_measures_view(spark, folder, year, ["model_code"]), SPACE, "model_code", None)
    return M.pattern_sharing(uncut)


def mc1_schema_stability(spark: SparkSession, folder: str) -> DataFrame:
    df = _measures_view(spark, folder, None, ["model_code", "source_date"])
    return M.schema_stability(df, SPACE, file_year().cast("int"))


def _labelled(spark, folder, year, days=30):
    obs = _typed(spark, folder, None, ["silver_record_id", "disk_id", "observation_date", "model_code",
                                       *R.ALL_MEASURES])
    return M.event_within_horizon(obs, typed_labels(spark, folder), year, days)


def failure_within_30d_exploratory(spark: SparkSession, folder: str, year: int = RISK_YEAR,
                                   days: int = 30) -> DataFrame:
    return _labelled(spark, folder, year, days).select("silver_record_id", "disk_id", "observation_date",
                                                       F.col("label").cast("int"))


def null_pattern_failure_risk(spark: SparkSession, folder: str, year: int = RISK_YEAR) -> DataFrame:
    return M.pattern_risk(_labelled(spark, folder, year), SPACE)


def missingness_failure_risk(spark: SparkSession, folder: str, year: int = RISK_YEAR) -> DataFrame:
    return M.missingness_risk(_labelled(spark, folder, year), SPACE.columns, SPACE.names)


def pattern_risk_stability(spark: SparkSession, folder: str) -> DataFrame:
    return M.risk_stability({y: null_pattern_failure_risk(spark, folder, y) for y in (2018, 2019)})


# ------------------------------------------------------------------ profiles

def measure_numeric_summary(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    df = _typed(spark, folder, year, R.RETAINED_MEASURES)
    return P.describe_numeric(df, R.RETAINED_MEASURES, [m.upper() for m in R.RETAINED_MEASURES])


def measure_histogram(spark: SparkSession, folder: str, year: int | None = None,
                      measure: str = HISTOGRAM_MEASURE, bins: int = 40) -> DataFrame:
    return P.histogram(_typed(spark, folder, year, [measure]), measure, bins)


def measure_pair_statistics(spark: SparkSession, folder: str, year: int | None = None,
                            a: str = PAIR_MEASURES[0], b: str = PAIR_MEASURES[1]) -> DataFrame:
    return P.pair_statistics(_typed(spark, folder, year, [a, b]), a, b)


def measure_pair_sample(spark: SparkSession, folder: str, year: int | None = None,
                        a: str = PAIR_MEASURES[0], b: str = PAIR_MEASURES[1], pct_keep: float = 5.0,
                        seed: int = 42, limit: int = 10000) -> DataFrame:
    df = _typed(spark, folder, year, ["silver_record_id", a, b])
    return P.sample_pairs(df, a, b, "silver_record_id", pct_keep, seed, limit)


def failure_label_frequency(spark: SparkSession, folder: str, column: str = "model_code") -> DataFrame:
    labels = typed_labels(spark, folder)
    if column == "model_code":
        cat = F.col("model_code")
    else:
        cat = F.date_format(F.date_trunc("hour", F.col("failure_at")), "yyyy-MM-dd HH:00:00")
    return P.frequency(labels, cat)


def failure_model_hour_cooccurrence(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    labels = typed_labels(spark, folder)
    hour = F.date_trunc("hour", F.col("failure_at")).cast("timestamp_ntz")
    return P.cooccurrence(labels, F.col("model_code"), hour, ("model_code", "failure_hour"), k)


def top_disks_by_rows(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    df = _typed(spark, folder, year, ["disk_id", "model_code", "observation_date"])
    return P.top_entities(df, "disk_id", "model_code", "observation_date", 50)


def top_failed_disks(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_entities(typed_labels(spark, folder), "disk_id", "model_code", "failure_at", 100,
                          ("label_count", "distinct_models", "first_failure", "last_failure"))


def cohort_distribution(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    df = _typed(spark, folder, year, ["disk_id", "model_code", "observation_date"])
    return P.cohort_distribution(df, "model_code", "disk_id", "observation_date", R.TARGET_COHORT)


def failure_timeline(spark: SparkSession, folder: str) -> DataFrame:
    labels = typed_labels(spark, folder).where(F.col("failure_date").isNotNull())
    return labels.groupBy("failure_date").agg(F.count(F.lit(1)).alias("label_count")).orderBy("failure_date")


def failure_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    labels = typed_labels(spark, folder).where((F.col("model_code") == R.TARGET_COHORT)
                                               & F.col("failure_date").isNotNull())
    return (labels.groupBy(F.year("failure_date").cast("int").alias("failure_year"))
                  .agg(F.count(F.lit(1)).alias("label_count"), F.count_distinct("disk_id").alias("failed_disks"),
                       F.min("failure_date").alias("first_date"), F.max("failure_date").alias("last_date")))


def disk_model_conflicts(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    df = _typed(spark, folder, year, ["disk_id", "model_code", "observation_date"])
    return P.key_conflicts(df, "disk_id", "model_code", "observation_date")


def cross_year_disk_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    df = _typed(spark, folder, None, ["disk_id", "model_code", "source_date"])
    return P.cross_period_conflicts(df, "disk_id", "model_code", file_year())


GRAIN = ["disk_id", "observation_date", "model_code"]


def telemetry_grain_collisions(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    df = _typed(spark, folder, year, [*GRAIN, "source_file"])
    return P.grain_collisions(df, GRAIN)


def telemetry_exact_duplicates(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    df = _typed(spark, folder, year, [*GRAIN, "source_file", *R.ALL_MEASURES])
    return P.exact_duplicates(df, GRAIN, R.ALL_MEASURES)


def duplicate_summary(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    df = _typed(spark, folder, year, [*GRAIN, "source_file", *R.ALL_MEASURES])
    return P.duplicate_summary(df, "disk_id", "model_code", "observation_date", GRAIN, R.ALL_MEASURES)

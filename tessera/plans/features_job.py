"""Feature-table job for the target cohort: build, stage, validate, publish, audit.

The job checks its inputs (grain, orphan keys, date agreement), plans the
feature table, asserts the column contract, writes a run-scoped stage, re-reads
it, runs every check in one pass, projects the single-representation variants
from the written stage and checks their parity.  Only a full run whose blocking
checks all pass is published (the published pointer moves to the run's files);
bounded and sampled runs are validated but never published.  Every run that is
not validate-only appends one audit row.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import registry as R
from ..operators import features as FT
from ..operators import quality as Q
from ..sources.tables import TableStore, remove_path
from .telemetry import GOLD_LAYER, Layers, store_for

MC1_SPEC = FT.spec_for(R.MC1_ATTRIBUTES)
FULL_TABLE = "mc1_obt_rn"
RAW_VARIANT = "mc1_obt_r"
NORMALISED_VARIANT = "mc1_obt_n"
AUDIT_TABLE = "mc1_obt_run_audit"

SUCCEEDED, FAILED_VALIDATION, FAILED_EXECUTION = "SUCCEEDED", "FAILED_VALIDATION", "FAILED_EXECUTION"

AUDIT_METRICS = [
    "INPUT_ROWS", "INPUT_DISTINCT_KEYS", "INPUT_ENTITY_DAYS", "INPUT_ENTITIES",
    "ORPHAN_DATE_KEYS", "MISMATCHED_DATES", "ORPHAN_ENTITIES", "OUTPUT_ROWS",
    "POSITIVE_ROWS", "NEGATIVE_ROWS", "CENSORED_ROWS", "SAME_DAY_FAILURE_ROWS", "POST_FAILURE_ROWS",
    "BLOCKING_VIOLATIONS", "WARNING_VIOLATIONS",
]
AUDIT_SCHEMA = ("RUN_ID string, POPULATION_CODE string, STARTED_AT_UTC timestamp, COMPLETED_AT_UTC timestamp, "
                "RUN_STATUS string, " + ", ".join(f"{m} bigint" for m in AUDIT_METRICS) + ", ERROR_MESSAGE string")


def feature_inputs(layers: Layers) -> FT.FeatureInputs:
    ents = layers.dim_ssd.where(F.upper("model_code") == R.TARGET_COHORT)
    return FT.FeatureInputs(fact=layers.fct_daily_mc1, entities=ents,
                            events=layers.fct_event_mc1.select("ssd_key", "failure_date"))


def build_features(spark: SparkSession, folder: str, start=None, end=None, sample=None,
                   layers: Layers | None = None) -> DataFrame:
    """The feature table planned lazily from the telemetry layers."""
    return FT.feature_table(feature_inputs(layers or Layers(spark, folder)), MC1_SPEC, start, end, sample)


def expected_columns() -> list[str]:
    return list(FT.FEATURE_COLUMNS)


def assert_column_contract(df: DataFrame) -> None:
    """Exact column order and width; checked on the plan, before anything is written."""
    if df.columns != expected_columns():
        raise RuntimeError(f"feature table columns differ from the contract: {df.columns}")


class FeatureRun:
    """One run of the feature job against a table store."""

    def __init__(self, spark: SparkSession, store: TableStore, inputs: FT.FeatureInputs,
                 spec: FT.FeatureSpec = MC1_SPEC, run_id: str | None = None):
        self.spark, self.store, self.inputs, self.spec = spark, store, inputs, spec
        self.run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "_" + uuid.uuid4().hex[:8]
        self.metrics = {m: None for m in AUDIT_METRICS}
        self.results: DataFrame | None = None
        self.status = None
        self.published = False
        self.stages: dict[str, str] = {}

    # -- input checks ---------------------------------------------------------
    def check_inputs(self, calendar: DataFrame) -> dict:
        fact = self.inputs.fact
        g = Q.grain(fact, "smart_daily_key", "ssd_key", "observation_date").first()
        a = Q.key_value_agreement(fact, "observation_date_key", "observation_date", calendar,
                                  "ssd_key", self.inputs.entities, "daily").first()
        self.metrics.update(INPUT_ROWS=g["total_rows"], INPUT_DISTINCT_KEYS=g["distinct_keys"],
                            INPUT_ENTITY_DAYS=g["distinct_entity_days"], INPUT_ENTITIES=g["distinct_entities"],
                            ORPHAN_DATE_KEYS=a["orphan_keys"], MISMATCHED_DATES=a["mismatched_dates"],
                            ORPHAN_ENTITIES=a["orphan_entities"])
        wrong = {m: self.metrics[m] for m in ("ORPHAN_DATE_KEYS", "MISMATCHED_DATES", "ORPHAN_ENTITIES")
                 if self.metrics[m]}
        if wrong:
            raise ValueError(f"the daily fact doesn't agree with its dimensions: {wrong}")
        return {"grain": g.asDict(), "agreement": a.asDict()}

    # -- main -------------------------------------------------------------------
    def run(self, calendar: DataFrame, start=None, end=None, sample=None, validate_only: bool = False,
            keep_stages: bool = False) -> str:
        started = dt.datetime.now(dt.timezone.utc)
        error = None
        try:
            self.check_inputs(calendar)
            plan = FT.feature_table(self.inputs, self.spec, start, end, sample)
            assert_column_contract(plan)
            if validate_only:
                self.status = SUCCEEDED
                return self.status
            bounded = start is not None or end is not None or bool(sample)
            full_path = self.store.stage(plan, GOLD_LAYER, FULL_TABLE, self.run_id)
            self.stages[FULL_TABLE] = full_path
            staged = self.spark.read.parquet(full_path)
            results = Q.run_checks(staged)
            variants = {}
            for name, prefix in ((RAW_VARIANT, "R_"), (NORMALISED_VARIANT, "N_")):
                path = self.store.stage(FT.project_variant(staged, prefix), GOLD_LAYER, name, self.run_id)
                self.stages[name] = path
                variants[prefix[0]] = self.spark.read.parquet(path)
            parity = Q.variant_parity(staged, variants)
            parity_rows = [(f"VARIANT_PARITY_{r['variant']}", Q.ERROR,
                            abs(r["row_count_diff"]) + r["missing_rows"] + r["unexpected_rows"])
                           for r in parity.collect()]
            if not bounded:
                parity_rows.append(("ROWS_OF_INPUT", Q.ERROR, abs(staged.count() - self.metrics["INPUT_DISTINCT_KEYS"])))
            results = results.unionByName(self.spark.createDataFrame(
                parity_rows, "check_name string, severity string, violations bigint"))
            self.results = results.cache()
            self._record_results(self.results)
            blocking = self.metrics["BLOCKING_VIOLATIONS"]
            if blocking:
                self.status = FAILED_VALIDATION  # failed stages are kept for inspection
            else:
                self.status = SUCCEEDED
                if not bounded:
                    for name, path in self.stages.items():
                        self.store.publish(GOLD_LAYER, name, path)
                    self.published = True
                elif not keep_stages:
                    for path in self.stages.values():
                        remove_path(self.spark, path)
        except Exception as exc:  # recorded in the audit row, then re-raised
            self.status = FAILED_EXECUTION
            error = type(exc).__name__
            raise
        finally:
            if not validate_only:
                self.write_audit(started, error)
        return self.status

    def _record_results(self, results: DataFrame) -> None:
        rows = {r["check_name"]: (r["severity"], r["violations"]) for r in results.collect()}
        self.metrics["BLOCKING_VIOLATIONS"] = sum(v for s, v in rows.values() if s == Q.ERROR)
        self.metrics["WARNING_VIOLATIONS"] = sum(v for s, v in rows.values() if s == Q.WARNING)
        labels = {s: rows.get(f"LABEL_{s}", (None, 0))[1] for s in FT.LABEL_STATES}
        self.metrics.update(POSITIVE_ROWS=labels[FT.POSITIVE], NEGATIVE_ROWS=labels[FT.NEGATIVE],
                            CENSORED_ROWS=labels[FT.CENSORED], SAME_DAY_FAILURE_ROWS=labels[FT.SAME_DAY_FAILURE],
                            POST_FAILURE_ROWS=labels[FT.POST_FAILURE],
                            OUTPUT_ROWS=sum(labels.values()))

    def audit_row(self, started, error) -> DataFrame:
        completed = dt.datetime.now(dt.timezone.utc)
        row = ((self.run_id, R.TARGET_COHORT, started, completed, self.status)
               + tuple(None if self.metrics[m] is None else int(self.metrics[m]) for m in AUDIT_METRICS)
               + (error,))
        return self.spark.createDataFrame([row], AUDIT_SCHEMA)

    def write_audit(self, started, error) -> DataFrame:
        return self.store.append(self.audit_row(started, error), GOLD_LAYER, AUDIT_TABLE)


def run_feature_job(spark: SparkSession, folder: str, store: TableStore | None = None,
                    layers: Layers | None = None, **kwargs) -> FeatureRun:
    layers = layers or Layers(spark, folder)
    store = store or store_for(spark, "mc1_obt")
    job = FeatureRun(spark, store, feature_inputs(layers))
    job.run(layers.dim_date, **kwargs)
    return job


# ------------------------------------------------------------ named queries

def disk_day_failure_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Censoring-aware 30-day failure labels for every target-cohort disk-day."""
    return FT.day_labels(feature_inputs(Layers(spark, folder)))


def mc1_obt_rn(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table, built and validated, and published if no check blocks it.

    The rows are read back from this run's files, which are complete either way.
    """
    return spark.read.parquet(run_feature_job(spark, folder).stages[FULL_TABLE])


def mc1_obt_raw_variant(spark: SparkSession, folder: str) -> DataFrame:
    """The raw-value features of this run."""
    return spark.read.parquet(run_feature_job(spark, folder).stages[RAW_VARIANT])


def mc1_obt_normalized_variant(spark: SparkSession, folder: str) -> DataFrame:
    """The normalised-value features of this run."""
    return spark.read.parquet(run_feature_job(spark, folder).stages[NORMALISED_VARIANT])


# Date range of the bounded development run: the second quarter of 2019.
BOUNDED_START, BOUNDED_END = "2019-04-01", "2019-06-30"
# Number of entities of the development sample.
SAMPLE_ENTITIES = 10


def mc1_obt_bounded_run(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of one observation date range, validated from a stage, never published."""
    job = run_feature_job(spark, folder, start=BOUNDED_START, end=BOUNDED_END, keep_stages=True)
    return spark.read.parquet(job.stages[FULL_TABLE])


def mc1_obt_entity_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of the first n entities in key order, validated, never published."""
    job = run_feature_job(spark, folder, sample=SAMPLE_ENTITIES, keep_stages=True)
    return spark.read.parquet(job.stages[FULL_TABLE])


def mc1_obt_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Feature-table rows per observation year and label status."""
    return FT.label_balance(disk_day_failure_labels(spark, folder))


def mc1_obt_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log after one full run: one row with status and fifteen counts."""
    job = run_feature_job(spark, folder)
    return job.store.read(GOLD_LAYER, AUDIT_TABLE)


def mc1_obt_validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Every check of a staged feature table with its severity and the publish decision."""
    job = run_feature_job(spark, folder)
    blocked = job.metrics["BLOCKING_VIOLATIONS"] > 0
    return job.results.withColumn("blocks_publication", (F.col("severity") == Q.ERROR) & (F.col("violations") > 0)) \
                      .withColumn("publish", F.lit(not blocked))


def check_obt_feature_invariants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.feature_invariants(build_features(spark, folder))


def check_obt_label_invariants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.label_invariants(build_features(spark, folder))


def check_obt_paired_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.paired_window_counts(build_features(spark, folder))


def check_obt_variant_parity(spark: SparkSession, folder: str) -> DataFrame:
    stages = {name: spark.read.parquet(path) for name, path in run_feature_job(spark, folder).stages.items()}
    return Q.variant_parity(stages[FULL_TABLE], {"R": stages[RAW_VARIANT], "N": stages[NORMALISED_VARIANT]})


def check_fact_grain(spark: SparkSession, folder: str) -> DataFrame:
    fact = Layers(spark, folder).fct_daily_mc1
    return Q.grain(fact, "smart_daily_key", "ssd_key", "observation_date")


def check_fact_date_agreement(spark: SparkSession, folder: str) -> DataFrame:
    L = Layers(spark, folder)
    daily = Q.key_value_agreement(L.fct_daily_mc1, "observation_date_key", "observation_date", L.dim_date,
                                  "ssd_key", L.dim_ssd, "daily")
    event = Q.key_value_agreement(L.fct_event_mc1, "failure_date_key", "failure_date", L.dim_date,
                                  "ssd_key", L.dim_ssd, "event")
    return daily.unionByName(event)

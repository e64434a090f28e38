"""Disk telemetry pipeline: landing selection -> raw (Bronze) -> typed (Silver)
-> clean, quarantine and cohort tables -> star schema (Gold).

Two forms are offered.  The *jobs* (``load_raw_telemetry``, ``merge_typed``,
``build_star_schema``) write layered Parquet tables incrementally and are what a
scheduled pipeline runs.  The *derivations* (``typed_telemetry`` and friends)
compute the same rows lazily from the raw input tables, so that profiling and
checks can run as a single Spark plan with column pruning down to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import registry as R
from ..operators import clean as C
from ..operators import dimensions as D
from ..operators.envelope import RAW_COLUMNS, RECORD_KEY, correction_log, fold_batches, reconcile_load, to_raw_envelope
from ..operators.rates import failure_rates
from ..functions.keys import json_sha256
from ..functions.parse import blank_to_null
from ..session import run_dir
from ..sources.archives import LOADED, archive_records, archive_report
from ..sources.landing import loadable_members, select_source_files
from ..sources.tables import TableStore, read_table

LINEAGE = ["source_archive", "source_file", "source_row", "ingested_at"]
TELEMETRY_TABLE = "smart_records"
LABEL_TABLE = "failure_records"
LISTING_TABLE = "landing_listing"
ARCHIVE_TABLE = "landing_archives"


class ContractError(RuntimeError):
    """Input or output breaks its declared shape."""


# ---------------------------------------------------------------- raw inputs

def raw_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TELEMETRY_TABLE)


def raw_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LABEL_TABLE)


def check_header(df: DataFrame, header: list[str] | tuple[str, ...]) -> None:
    """The payload columns must be exactly the CSV header, in order."""
    payload = [c for c in df.columns if c not in LINEAGE]
    if payload != list(header):
        raise ContractError(f"header breaks the {len(header)}-column contract: {payload[:8]}...")


def _with_hash(raw: DataFrame, payload: list[str]) -> DataFrame:
    keys = sorted(payload, key=lambda k: k.encode("utf-8"))
    entries = []
    for k in keys:
        entries += [F.lit(k), blank_to_null(F.col(k))]
    return raw.withColumn("source_sha256", json_sha256(F.create_map(*entries)))


def current_records(raw: DataFrame, payload: list[str]) -> DataFrame:
    """Raw rows as the raw layer holds them after every batch: one row per record
    key with the latest payload (kept as columns), its hash, the file's date and
    the batch time from which the hash never changed."""
    rows = _with_hash(raw, payload).withColumn("source_date", C.source_date_of("source_file"))
    return fold_batches(rows, RECORD_KEY, "ingested_at", "source_sha256")


# ------------------------------------------------------------ lazy derivations

def typed_telemetry(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Typed telemetry (wide: one decimal column per measure), optionally one year."""
    current = current_records(raw_telemetry(spark, folder), R.CSV_COLUMNS)
    return C.period_filter(C.type_telemetry(current), year)


def typed_labels(spark: SparkSession, folder: str) -> DataFrame:
    current = current_records(raw_labels(spark, folder), list(R.LABEL_CSV_COLUMNS))
    return C.type_events(current)


def clean_tables(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return C.quarantine_all_null(typed, R.RETAINED_MEASURES)


def cohort_table(clean: DataFrame) -> DataFrame:
    return C.specialise_cohort(clean, R.TARGET_COHORT, R.MC1_MEASURES)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """The rows as read back from a Parquet copy of this run, so that later steps read only their columns."""
    store = store_for(df.sparkSession, name)
    return df.sparkSession.read.schema(df.schema).parquet(store.stage(df, TYPED_LAYER, name, "once"))


class Layers:
    """The telemetry layers derived from typed telemetry and labels.

    By default they come from the raw input tables of ``folder``; a pipeline passes its
    written typed tables instead.  The typed columns that the layers use are written once,
    since every layer and each key that it joins reads them again.
    """

    def __init__(self, spark: SparkSession, folder: str | None, typed: DataFrame | None = None,
                 labels: DataFrame | None = None):
        self.spark, self.folder = spark, folder
        typed = typed if typed is not None else typed_telemetry(spark, folder)
        measured = C.has_any_measure(R.RETAINED_MEASURES).alias(C.MEASURED)
        self.typed = written_once(typed.select(*C.CLEAN_HEAD, *R.RETAINED_MEASURES, measured), "smart_typed")
        self.labels = labels if labels is not None else typed_labels(spark, folder)
        self.clean, self.audit = clean_tables(self.typed)
        self.mc1 = cohort_table(self.clean)
        self.dim_ssd = D.entity_dimension(self.clean, self.labels)
        self.dim_date = D.date_spine(self.clean.select("observation_date"),
                                     self.labels.select("failure_date"))
        self.fct_daily_all = D.snapshot_fact(
            self.clean.select(*C.CLEAN_HEAD, C.pack_measures(self.clean, R.RETAINED_MEASURES)),
            self.dim_ssd, self.dim_date, ["measures"])
        self.fct_daily_mc1 = D.snapshot_fact(self.mc1, self.dim_ssd, self.dim_date, R.MC1_MEASURES)
        self.fct_event_all = D.event_fact(self.labels, self.dim_ssd, self.dim_date)
        self.fct_event_mc1 = D.event_fact(self.labels, self.dim_ssd, self.dim_date, R.TARGET_COHORT)


# ----------------------------------------------------------------- jobs

RAW_LAYER = "bronze"
TYPED_LAYER = "silver"
GOLD_LAYER = "gold"


def read_raw_layer(store: TableStore, name: str) -> DataFrame:
    store.roll_forward(RAW_LAYER, name)  # never type a half-applied load
    df = store.read(RAW_LAYER, name)
    return df.select(*[F.col(c).cast("date").alias(c) if c == "source_date" else F.col(c) for c in RAW_COLUMNS])


def load_raw_layer(store: TableStore, raw: DataFrame, name: str, header: list[str]) -> DataFrame:
    """Upsert raw CSV records into the raw layer, partitioned by the file's date.

    Batches (distinct ``ingested_at``) are applied in time order with the rule of
    ``fold_batches``; only partitions holding staged records are rewritten.  Fails
    when a staged record key is missing afterwards.
    """
    check_header(raw, header)
    staged = to_raw_envelope(raw.withColumn("source_date", C.source_date_of("source_file")), header)
    if store.exists(RAW_LAYER, name):
        target = read_raw_layer(store, name)
        dates = staged.select(F.col("source_date").alias("_d")).distinct()
        touched = target.join(dates, target["source_date"].eqNullSafe(dates["_d"]), "left_semi")
        rows = touched.unionByName(staged)
    else:
        rows = staged
    new_state = fold_batches(rows).select(*RAW_COLUMNS)
    store.merge_partitions(new_state, RAW_LAYER, name, "source_date")
    loaded = read_raw_layer(store, name)
    missing = reconcile_load(staged, loaded).limit(1).count()
    if missing:
        raise ContractError(f"raw load of {name} lost staged records")
    return loaded


def load_raw_telemetry(spark: SparkSession, store: TableStore, raw: DataFrame, listing: DataFrame,
                       start=None, end=None, strict: bool = False) -> DataFrame:
    """Screen landing members, then load the records of the loadable ones."""
    selection = select_source_files(listing, start, end, strict=strict)
    members = loadable_members(selection)
    screened = raw.join(members, ["source_archive", "source_file"], "left_semi")
    return load_raw_layer(store, screened, "smart_raw", R.CSV_COLUMNS)


def load_raw_labels(spark: SparkSession, store: TableStore, raw: DataFrame) -> DataFrame:
    return load_raw_layer(store, raw, "failure_raw", list(R.LABEL_CSV_COLUMNS))


def telemetry_typer(raw_layer: DataFrame) -> DataFrame:
    typed = C.type_telemetry(raw_layer, C.map_field("raw_record"))
    return typed.select(*C.SILVER_TELEMETRY_HEAD, C.pack_measures(typed, R.ALL_MEASURES),
                        *C.SILVER_LINEAGE)


def label_typer(raw_layer: DataFrame) -> DataFrame:
    return C.type_events(raw_layer, C.map_field("raw_record"))


def merge_typed(store: TableStore, raw_layer: DataFrame, name: str, typer,
                key: str = "silver_record_id", full_refresh: bool = False,
                partition_col: str | None = "source_date") -> DataFrame:
    """Incremental typing: merge raw rows newer than the table's high-water mark.

    Only raw rows with ``ingested_at`` strictly above the typed table's maximum
    ``bronze_ingested_at`` are typed; they replace rows with the same key.  A
    change of the typed schema fails the run; ``full_refresh`` rebuilds from the
    whole raw layer.  The table is partitioned by the month of ``partition_col``
    (a key's month never changes: it comes from the file name), and an increment
    rewrites only the months it touches.
    """
    store.roll_forward(TYPED_LAYER, name)
    columns = typer(raw_layer.limit(0)).columns

    def with_part(df: DataFrame) -> DataFrame:
        part = F.date_format(F.col(partition_col), "yyyy-MM") if partition_col else F.lit("all")
        return df.withColumn("_part", F.coalesce(part, F.lit("none")))

    if full_refresh or not store.exists(TYPED_LAYER, name):
        store.replace_all(with_part(typer(raw_layer)), TYPED_LAYER, name, ["_part"])
        return read_typed(store, name, columns)
    target = store.read(TYPED_LAYER, name)
    expected = typer(raw_layer.limit(0)).schema
    current = [(f.name, f.dataType) for f in target.schema if f.name != "_part"]
    if current != [(f.name, f.dataType) for f in expected]:
        raise ContractError(f"typed table {name} changed schema")
    high_water = target.agg(F.max("bronze_ingested_at")).first()[0]
    delta = with_part(typer(C.incremental_rows(raw_layer, high_water)))
    parts = delta.select(F.col("_part").alias("_p")).distinct()
    touched = target.join(parts, target["_part"] == parts["_p"], "left_semi")
    kept = touched.join(delta.select(key), key, "left_anti")
    store.merge_partitions(kept.unionByName(delta), TYPED_LAYER, name, "_part")
    return read_typed(store, name, columns)


def read_typed(store: TableStore, name: str, columns: list[str]) -> DataFrame:
    return store.read(TYPED_LAYER, name).select(*columns)


def store_for(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, run_dir(spark, purpose))


# ------------------------------------------------------------ named queries

def telemetry_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Which landing members a telemetry load takes, skips or rejects (no date range)."""
    return select_source_files(read_table(spark, folder, LISTING_TABLE))


def telemetry_bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw telemetry layer after loading every delivered batch."""
    store = store_for(spark, "telemetry_bronze")
    return load_raw_telemetry(spark, store, raw_telemetry(spark, folder),
                              read_table(spark, folder, LISTING_TABLE))


def failure_bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw failure-label layer after loading every delivered batch."""
    store = store_for(spark, "failure_bronze")
    return load_raw_labels(spark, store, raw_labels(spark, folder))


def telemetry_silver_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed telemetry: raw load, then incremental typing into the typed table."""
    store = store_for(spark, "telemetry_silver")
    raw = load_raw_telemetry(spark, store, raw_telemetry(spark, folder), read_table(spark, folder, LISTING_TABLE))
    return merge_typed(store, raw, "smart_typed", telemetry_typer)


def failure_silver_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed failure labels: raw load, then incremental typing."""
    store = store_for(spark, "failure_silver")
    raw = load_raw_labels(spark, store, raw_labels(spark, folder))
    return merge_typed(store, raw, "failure_typed", label_typer, partition_col=None)


def smart_clean_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Typed telemetry with the always-empty attributes dropped and measured rows only."""
    clean = Layers(spark, folder).clean
    return clean.select(*C.CLEAN_HEAD, C.pack_measures(clean, R.RETAINED_MEASURES))


def smart_quarantine_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Typed telemetry rows with every retained measure NULL, with year and reason."""
    audit = Layers(spark, folder).audit
    return audit.select(*C.CLEAN_HEAD, C.pack_measures(audit, R.RETAINED_MEASURES),
                        "source_year", "audit_reason")


def smart_mc1_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Clean telemetry of the target cohort with the attributes it reports."""
    return Layers(spark, folder).mc1


def dim_ssd(spark: SparkSession, folder: str) -> DataFrame:
    """Disk entity dimension (written in full)."""
    df = Layers(spark, folder).dim_ssd
    return store_for(spark, "dim_ssd").overwrite(df, GOLD_LAYER, "dim_ssd")


def dim_date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free calendar over every observation and failure date (written in full)."""
    df = Layers(spark, folder).dim_date
    return store_for(spark, "dim_date").overwrite(df, GOLD_LAYER, "dim_date")


def _written_fact(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = store_for(spark, name).overwrite(df, GOLD_LAYER, name, ["observation_date"])
    return out.withColumn("observation_date", F.col("observation_date").cast("date")).select(*df.columns)


def fct_smart_daily_all(spark: SparkSession, folder: str) -> DataFrame:
    """Daily snapshot fact, all models, 68 measures as a map; partitioned by date."""
    return _written_fact(spark, Layers(spark, folder).fct_daily_all, "fct_smart_daily_all")


def fct_smart_daily_mc1(spark: SparkSession, folder: str) -> DataFrame:
    """Daily snapshot fact of the target cohort, 44 measures; partitioned by date."""
    return _written_fact(spark, Layers(spark, folder).fct_daily_mc1, "fct_smart_daily_mc1")


def fct_failure_event_all(spark: SparkSession, folder: str) -> DataFrame:
    """Failure event fact, one additive row per label."""
    return Layers(spark, folder).fct_event_all


def fct_failure_event_mc1(spark: SparkSession, folder: str) -> DataFrame:
    """Failure event fact of the target cohort."""
    return Layers(spark, folder).fct_event_mc1


def fleet_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare disk models by failure rate per month and year."""
    layers = Layers(spark, folder)
    return failure_rates(layers.fct_daily_all, layers.fct_event_all, layers.dim_ssd)


# ------------------------------------------------------------ archives and corrections

def load_archives(store: TableStore, archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load the members that keep the CSV format from ZIP archives into the raw layer, whole files only.

    Returns the raw table and the written report, which also accounts for what was left out.
    """
    report = store.overwrite(archive_report(archives, R.CSV_COLUMNS), RAW_LAYER, "archive_report")
    loadable = report.where(F.col("status") == LOADED).select("archive", "member")
    now = dt.datetime.now(dt.timezone.utc)
    records = archive_records(archives, loadable, R.CSV_COLUMNS).withColumn("ingested_at", F.lit(now))
    return load_raw_layer(store, records, "smart_raw", R.CSV_COLUMNS), report


def telemetry_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every file in the newly delivered archives."""
    return archive_report(read_table(spark, folder, ARCHIVE_TABLE), R.CSV_COLUMNS)


def telemetry_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after loading the newly delivered archives."""
    return load_archives(store_for(spark, "archives"), read_table(spark, folder, ARCHIVE_TABLE))[0]


def telemetry_correction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every telemetry value that a re-delivered file changed."""
    return correction_log(raw_telemetry(spark, folder), R.CSV_COLUMNS)

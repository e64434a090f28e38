"""Entity-day features: calendar-window statistics, trends and censoring-aware labels.

Windows are calendar windows (days, not rows) over one entity's rows.  For a
window of N days the current frame is days d-N+1..d and the previous frame is
d-2N+1..d-N.  Every frame statistic is a difference of running sums and counts, one
pass per entity, whereas a sliding frame would be re-aggregated for every row.  Sums of
decimals are exact, so the differences are exact too.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from ..session import ship_library

WINDOWS = (7, 14, 30)
HORIZON = 30

POST_FAILURE = "POST_FAILURE"
SAME_DAY_FAILURE = "SAME_DAY_FAILURE"
POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
CENSORED = "CENSORED"
LABEL_STATES = (POST_FAILURE, SAME_DAY_FAILURE, POSITIVE, NEGATIVE, CENSORED)

IDENTITY = ["SMART_DAILY_KEY", "SSD_KEY", "DISK_ID", "MODEL_CODE", "OBSERVATION_DATE_KEY", "OBSERVATION_DATE"]
LABELS = ["FIRST_FAILURE_DATE", "LAST_SEEN_DATE", "DAYS_TO_FAILURE", "LABEL_STATUS", "TARGET_30D"]
MAPS = ["MEASURE_VALUES", "WINDOW_MEANS", "WINDOW_COUNTS", "MEAN_SHIFTS", "VALID_FLAGS"]
FEATURE_COLUMNS = IDENTITY + MAPS + LABELS


@dataclass(frozen=True)
class FeatureSpec:
    """What to compute: feature name -> source column, windows and label horizon."""
    measures: tuple[tuple[str, str], ...]  # (feature name, source column), e.g. ("R_1", "r_1")
    windows: tuple[int, ...] = WINDOWS
    horizon: int = HORIZON
    entity: str = "SSD_KEY"
    date: str = "OBSERVATION_DATE"

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.measures]

    @property
    def offsets(self) -> list[int]:
        return sorted({0} | {n for n in self.windows} | {2 * n for n in self.windows})

    def lookback_days(self) -> int:
        return 2 * max(self.windows) - 1


def spec_for(attributes, windows=WINDOWS, horizon=HORIZON) -> FeatureSpec:
    """Raw features of every attribute first, then normalised ones."""
    measures = [(f"R_{a}", f"r_{a}") for a in attributes] + [(f"N_{a}", f"n_{a}") for a in attributes]
    return FeatureSpec(tuple(measures), tuple(windows), horizon)


def feature_names(spec: FeatureSpec) -> dict[str, list[str]]:
    """Map entry names per output map, in table order."""
    ws = spec.windows
    out = {"MEASURE_VALUES": [], "WINDOW_MEANS": [], "WINDOW_COUNTS": [], "MEAN_SHIFTS": [], "VALID_FLAGS": []}
    for x in spec.names:
        out["MEASURE_VALUES"].append(x)
        out["WINDOW_MEANS"] += [f"{x}_MEAN_{n}D" for n in ws]
        out["WINDOW_COUNTS"] += [f"{x}_COUNT_{n}D" for n in ws] + [f"{x}_PREV_COUNT_{n}D" for n in ws]
        out["MEAN_SHIFTS"] += [f"{x}_MEAN_SHIFT_{n}D" for n in ws]
        out["VALID_FLAGS"] += [f"{x}_MEAN_VALID_{n}D" for n in ws] + [f"{x}_MEAN_SHIFT_VALID_{n}D" for n in ws]
    return out


def flat_feature_columns(spec: FeatureSpec) -> list[str]:
    """The wide layout: per feature X its value and 18 window columns, R features first."""
    cols = []
    ws = spec.windows
    for x in spec.names:
        cols.append(x)
        cols += [f"{x}_MEAN_{n}D" for n in ws]
        cols += [f"{x}_COUNT_{n}D" for n in ws] + [f"{x}_PREV_COUNT_{n}D" for n in ws]
        cols += [f"{x}_MEAN_VALID_{n}D" for n in ws]
        cols += [f"{x}_MEAN_SHIFT_{n}D" for n in ws] + [f"{x}_MEAN_SHIFT_VALID_{n}D" for n in ws]
    return IDENTITY + cols + LABELS


# --------------------------------------------------------------------- inputs

def reduce_grain(fact: DataFrame, entity: str = "ssd_key", date: str = "observation_date",
                 tie: str = "silver_record_id") -> DataFrame:
    """One row per (entity, day): the row with the smallest ``tie`` value.

    Expects ``fact`` hash-partitioned by ``entity`` (see ``entity_partitioned``);
    the window then needs no further shuffle.
    """
    w = Window.partitionBy(entity, date).orderBy(F.col(tie).asc_nulls_last())
    return fact.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def entity_partitioned(fact: DataFrame, entity: str = "ssd_key") -> DataFrame:
    """Hash-partition rows by entity once; grain reduction, joins by entity and
    the entity windows all reuse this partitioning."""
    return fact.repartition(entity)


def first_event(events: DataFrame, entity: str = "ssd_key", date: str = "failure_date") -> DataFrame:
    """Earliest event date and event count per entity."""
    return events.groupBy(entity).agg(F.min(date).alias("FIRST_FAILURE_DATE"),
                                      F.count(F.lit(1)).alias("EVENT_COUNT"))


def last_seen(obs: DataFrame, entity: str = "ssd_key", date: str = "observation_date") -> DataFrame:
    """Latest observation date per entity."""
    return obs.groupBy(entity).agg(F.max(date).alias("LAST_SEEN_DATE"))


def scope_dates(df: DataFrame, start, end, spec: FeatureSpec, date: str = "observation_date"):
    """(context, in_range predicate) for a bounded run over [start, end].

    Windows look back at most 2*max(window)-1 days, so the context starts that
    many days before ``start``; rows after ``end`` are never needed because the
    labels' last-seen date is taken from the unscoped input.
    """
    start = dt.date.fromisoformat(str(start)) if start is not None else None
    end = dt.date.fromisoformat(str(end)) if end is not None else None
    cond = F.lit(True)
    ctx = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date) >= F.lit(start))
        ctx = ctx & (F.col(date) >= F.lit(start - dt.timedelta(days=spec.lookback_days())))
    if end is not None:
        cond = cond & (F.col(date) <= F.lit(end))
        ctx = ctx & (F.col(date) <= F.lit(end))
    return df.where(ctx), cond


# ------------------------------------------------------------------- windows

def _running(col: str, offset: int, w) -> tuple[Column, Column]:
    frame = w.rangeBetween(Window.unboundedPreceding, -offset)
    return (F.coalesce(F.sum(F.col(col)).over(frame), F.lit(0)),
            F.count(F.col(col)).over(frame))


def rolling_features(df: DataFrame, spec: FeatureSpec, entity: str = "SSD_KEY",
                     date: str = "OBSERVATION_DATE", with_last_seen: bool = True) -> DataFrame:
    """Add running sums/counts per feature and offset (one window operator), then
    derive means, counts, shifts and flags as map columns."""
    day = F.unix_date(F.col(date))
    w = Window.partitionBy(entity).orderBy(day)
    running = []
    for x, src in spec.measures:
        for o in spec.offsets:
            s, c = _running(src, o, w)
            running += [s.alias(f"_s_{x}_{o}"), c.alias(f"_c_{x}_{o}")]
    if with_last_seen:
        running.append(F.max(F.col(date)).over(Window.partitionBy(entity)).alias("LAST_SEEN_DATE"))
    stats = df.select("*", *running)

    values, means, counts, shifts, flags = [], [], [], [], []
    for x, src in spec.measures:
        values += [F.lit(x), F.col(src)]
        cur_mean, cur_cnt, prev_cnt, shift = {}, {}, {}, {}
        for n in spec.windows:
            s_cur = F.col(f"_s_{x}_0") - F.col(f"_s_{x}_{n}")
            c_cur = F.col(f"_c_{x}_0") - F.col(f"_c_{x}_{n}")
            s_prev = F.col(f"_s_{x}_{n}") - F.col(f"_s_{x}_{2 * n}")
            c_prev = F.col(f"_c_{x}_{n}") - F.col(f"_c_{x}_{2 * n}")
            mean = F.when(c_cur > 0, s_cur.cast("double") / c_cur)
            prev_mean = F.when(c_prev > 0, s_prev.cast("double") / c_prev)
            cur_mean[n], cur_cnt[n], prev_cnt[n] = mean, c_cur, c_prev
            shift[n] = F.when((c_cur > 0) & (c_prev > 0), mean - prev_mean)
        for n in spec.windows:
            means += [F.lit(f"{x}_MEAN_{n}D"), cur_mean[n]]
            shifts += [F.lit(f"{x}_MEAN_SHIFT_{n}D"), shift[n]]
        for n in spec.windows:
            counts += [F.lit(f"{x}_COUNT_{n}D"), cur_cnt[n].cast("bigint")]
        for n in spec.windows:
            counts += [F.lit(f"{x}_PREV_COUNT_{n}D"), prev_cnt[n].cast("bigint")]
        for n in spec.windows:
            flags += [F.lit(f"{x}_MEAN_VALID_{n}D"), (cur_cnt[n] > 0).cast("int")]
        for n in spec.windows:
            flags += [F.lit(f"{x}_MEAN_SHIFT_VALID_{n}D"), ((cur_cnt[n] > 0) & (prev_cnt[n] > 0)).cast("int")]
    keep = [c for c in df.columns if c not in {src for _, src in spec.measures}]
    if with_last_seen:
        keep.append("LAST_SEEN_DATE")
    return stats.select(*keep,
                        F.create_map(*values).alias("MEASURE_VALUES"),
                        F.create_map(*means).alias("WINDOW_MEANS"),
                        F.create_map(*counts).alias("WINDOW_COUNTS"),
                        F.create_map(*shifts).alias("MEAN_SHIFTS"),
                        F.create_map(*flags).alias("VALID_FLAGS"))


def rolling_features_long(df: DataFrame, spec: FeatureSpec, entity: str = "SSD_KEY",
                          date: str = "OBSERVATION_DATE", with_last_seen: bool = True) -> DataFrame:
    """Same output as ``rolling_features``, for long lists of features.

    One shuffle brings an entity's days together, at most one row each.  All its features are
    then summed at once as the columns of a matrix, so neither the number of rows nor the plan
    grows with the features.
    """
    sources = {src for _, src in spec.measures}
    carry = [c for c in df.columns if c not in sources]
    values = F.array(*[F.col(src).cast("decimal(38,6)") for _, src in spec.measures])
    rows = df.select(F.col(entity).alias("entity"), F.unix_date(date).alias("day"), F.struct(*carry).alias("row"),
                     values.alias("values"))
    result = StructType([
        rows.schema["row"], rows.schema["values"], StructField("last_day", IntegerType()),
        StructField("means", ArrayType(DoubleType())), StructField("counts", ArrayType(LongType())),
        StructField("shifts", ArrayType(DoubleType())), StructField("flags", ArrayType(IntegerType()))])
    ship_library(df.sparkSession)
    windows = spec.windows
    stats = rows.groupBy("entity").applyInArrow(lambda table: window_statistics(table, windows), result)
    names = feature_names(spec)
    last = [F.date_from_unix_date("last_day").alias("LAST_SEEN_DATE")] if with_last_seen else []
    columns = dict(zip(MAPS, ("values", "means", "counts", "shifts", "flags")))
    return stats.select("row.*", *last, *[F.map_from_arrays(F.array(*map(F.lit, names[m])), c).alias(m)
                                          for m, c in columns.items()])


def window_statistics(table: pa.Table, windows: tuple[int, ...]) -> pa.Table:
    """Window means, counts, shifts and flags of one entity's rows, each row's in the order of ``feature_names``.

    ``values`` holds decimals with six places, which are summed as whole numbers and so exactly.
    """
    table = table.take(pa.array(np.argsort(table["day"].to_numpy(), kind="stable"))).combine_chunks()
    day, rows = table["day"].to_numpy(), table.num_rows
    flat = pa.concat_arrays(table["values"].chunks).flatten()
    present = flat.is_valid().to_numpy(zero_copy_only=False).reshape(rows, -1)
    words = np.frombuffer(flat.buffers()[1], np.int64)[2 * flat.offset:2 * (flat.offset + len(flat))]
    low, high = (np.where(present, words[i::2].reshape(rows, -1), 0) for i in (0, 1))
    if (high == low >> 63).all() and np.abs(low.astype(float)).sum(0).max() < 2.0 ** 53:
        units = low
    else:  # Python's own numbers, as objects, never overflow
        units = high.astype(object) * 2 ** 64 + low.view(np.uint64).astype(object)
    before = np.zeros((1, present.shape[1]), np.int64)
    sums = np.concatenate((before.astype(units.dtype), np.cumsum(units, 0)))
    counts = np.concatenate((before, np.cumsum(present, 0)))

    def frame(n: int, back: int) -> tuple[np.ndarray, np.ndarray]:
        """Mean and count of the n days that end so many days back."""
        until, since = (np.searchsorted(day, day - x, side="right") for x in (back, back + n))
        count = counts[until] - counts[since]
        return ((sums[until] - sums[since]) / 10 ** 6).astype(float) / np.maximum(count, 1), count

    def lists(parts: list[np.ndarray], kind: pa.DataType, missing: list[np.ndarray] | None = None) -> pa.Array:
        data = np.stack(parts, 2).reshape(-1).astype(kind.to_pandas_dtype())
        mask = None if missing is None else np.stack(missing, 2).reshape(-1)
        ends = np.arange(rows + 1, dtype=np.int32) * (len(data) // rows)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(data, kind, mask=mask))

    now, past = [frame(n, 0) for n in windows], [frame(n, n) for n in windows]
    valid = [count > 0 for _, count in now]
    both = [v & (count > 0) for v, (_, count) in zip(valid, past)]
    return pa.table({
        "row": table["row"], "values": table["values"], "last_day": pa.array(np.full(rows, day[-1], np.int32)),
        "means": lists([mean for mean, _ in now], pa.float64(), [~v for v in valid]),
        "counts": lists([count for _, count in now + past], pa.int64()),
        "shifts": lists([a - b for (a, _), (b, _) in zip(now, past)], pa.float64(), [~b for b in both]),
        "flags": lists(valid + both, pa.int32())})


# -------------------------------------------------------------------- labels

def label_columns(obs_date: Column, first_failure: Column, last_seen_date: Column,
                  horizon: int = HORIZON) -> dict[str, Column]:
    """Days to the first failure, what they say about the horizon, and the training target.

    Without a failure in sight a day counts as negative only if the disk still reported at
    the horizon's end; otherwise the outcome is unknown.
    """
    days = F.datediff(first_failure, obs_date).cast("int")
    by_days = (F.when(days > horizon, None).when(days > 0, POSITIVE).when(days == 0, SAME_DAY_FAILURE)
               .when(days < 0, POST_FAILURE))
    outlived = F.datediff(last_seen_date, obs_date) >= horizon
    status = F.coalesce(by_days, F.when(outlived, NEGATIVE), F.lit(CENSORED))
    target = F.when(status.isin(POSITIVE, NEGATIVE), (status == POSITIVE).cast("int"))
    return {"DAYS_TO_FAILURE": days, "LABEL_STATUS": status, "TARGET_30D": target}


def horizon_labels(df: DataFrame, horizon: int = HORIZON, date: str = "OBSERVATION_DATE") -> DataFrame:
    labels = label_columns(F.col(date), F.col("FIRST_FAILURE_DATE"), F.col("LAST_SEEN_DATE"), horizon)
    return df.select("*", *[c.alias(n) for n, c in labels.items()])


# --------------------------------------------------------------- assembly

@dataclass
class FeatureInputs:
    """Daily fact (one cohort), its entity dimension and its events."""
    fact: DataFrame      # ssd_key, smart_daily_key, observation_date_key, observation_date, silver_record_id, measures
    entities: DataFrame  # ssd_key, disk_id, model_code
    events: DataFrame    # ssd_key, failure_date


def labelled_base(inputs: FeatureInputs, start=None, end=None, sample: int | None = None,
                  spec: FeatureSpec | None = None) -> tuple[DataFrame, Column, bool]:
    """Reduced, entity-partitioned fact rows with identity and first-failure columns.

    Returns (rows, in-range predicate, bounded) where rows cover the window context.
    """
    fact = entity_partitioned(inputs.fact)
    reduced = reduce_grain(fact)
    events = inputs.events
    cond, bounded = F.lit(True), start is not None or end is not None
    last = None
    if bounded or sample:
        last = last_seen(reduced)  # from the unscoped input, never a clipped context
    if bounded:
        reduced, cond = scope_dates(reduced, start, end, spec)
    if sample:
        in_range = reduced.where(cond).select("ssd_key").distinct()
        chosen = F.broadcast(in_range.orderBy("ssd_key").limit(int(sample)))  # n rows: a proven bound
        reduced = reduced.join(chosen, "ssd_key", "left_semi")
        events = events.join(chosen, "ssd_key", "left_semi")
        last = last.join(chosen, "ssd_key", "left_semi")
    rows = (reduced.join(inputs.entities.select("ssd_key", "disk_id", "model_code"), "ssd_key", "inner")
                   .join(first_event(events), "ssd_key", "left"))
    if last is not None:
        rows = rows.join(last, "ssd_key", "left")
    rows = rows.withColumn("EVENT_COUNT", F.coalesce(F.col("EVENT_COUNT"), F.lit(0)).cast("bigint"))
    renamed = rows.select(
        F.col("smart_daily_key").alias("SMART_DAILY_KEY"), F.col("ssd_key").alias("SSD_KEY"),
        F.col("disk_id").alias("DISK_ID"), F.col("model_code").alias("MODEL_CODE"),
        F.col("observation_date_key").alias("OBSERVATION_DATE_KEY"),
        F.col("observation_date").alias("OBSERVATION_DATE"),
        *[c for c in rows.columns if c not in {"smart_daily_key", "ssd_key", "disk_id", "model_code",
                                               "observation_date_key", "observation_date"}])
    cond = F.lit(True) if not bounded else _rename_cond(start, end)
    return renamed, cond, last is not None


def _rename_cond(start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("OBSERVATION_DATE") >= F.lit(dt.date.fromisoformat(str(start))))
    if end is not None:
        cond = cond & (F.col("OBSERVATION_DATE") <= F.lit(dt.date.fromisoformat(str(end))))
    return cond


def feature_table(inputs: FeatureInputs, spec: FeatureSpec, start=None, end=None,
                  sample: int | None = None) -> DataFrame:
    """Features and labels at the fact's grain, in fixed column order."""
    base, cond, has_last = labelled_base(inputs, start, end, sample, spec)
    feats = rolling_features_long(base, spec, with_last_seen=not has_last)
    labelled = horizon_labels(feats, spec.horizon)
    return labelled.where(cond).select(*FEATURE_COLUMNS)


def day_labels(inputs: FeatureInputs, horizon: int = HORIZON) -> DataFrame:
    """Labels only: one row per reduced fact row, with the entity's event count."""
    base, _, _ = labelled_base(inputs)
    last = Window.partitionBy("SSD_KEY")
    with_last = base.withColumn("LAST_SEEN_DATE", F.max("OBSERVATION_DATE").over(last))
    out = horizon_labels(with_last, horizon)
    return out.select("SMART_DAILY_KEY", "SSD_KEY", "OBSERVATION_DATE", "FIRST_FAILURE_DATE",
                      "LAST_SEEN_DATE", "DAYS_TO_FAILURE", "LABEL_STATUS", "TARGET_30D", "EVENT_COUNT")


def project_variant(table: DataFrame, prefix: str) -> DataFrame:
    """Single-representation table: every map restricted to entries of one prefix ('R_' or 'N_')."""
    cols = []
    for c in table.columns:
        if c in MAPS:
            cols.append(F.map_filter(F.col(c), lambda k, v: k.startswith(prefix)).alias(c))
        else:
            cols.append(F.col(c))
    return table.select(*cols)


def label_balance(table: DataFrame) -> DataFrame:
    """Rows per observation year and label status."""
    return (table.groupBy(F.year("OBSERVATION_DATE").cast("int").alias("observation_year"),
                          F.col("LABEL_STATUS").alias("label_status"))
                 .agg(F.count(F.lit(1)).alias("row_count")))


def flatten_features(table: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Wide layout (one column per feature) from the map layout, for model training."""
    names = feature_names(spec)
    where = {}
    for m, keys in names.items():
        for k in keys:
            where[k] = m
    cols = []
    for c in flat_feature_columns(spec):
        if c in where:
            cols.append(F.col(where[c])[c].alias(c))
        else:
            cols.append(F.col(c))
    return table.select(*cols)

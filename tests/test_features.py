"""Hand-computed window and label cases for the feature table."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.operators import features as FT
from tessera.operators import quality as Q

D0 = dt.date(2018, 1, 1)


def day(n):
    return D0 + dt.timedelta(days=n - 1)


def _inputs(spark, rows, failures=(), entity="e1"):
    fact = spark.createDataFrame(
        [(f"k{n}", entity, int(day(n).strftime("%Y%m%d")), day(n), f"s{n}", v, v) for n, v in rows],
        "smart_daily_key string, ssd_key string, observation_date_key int, observation_date date, "
        "silver_record_id string, r_1 decimal(38,6), n_1 decimal(38,6)")
    ents = spark.createDataFrame([(entity, 1, "MC1")], "ssd_key string, disk_id bigint, model_code string")
    events = spark.createDataFrame([(entity, day(n)) for n in failures], "ssd_key string, failure_date date")
    return FT.FeatureInputs(fact, ents, events)


SPEC = FT.spec_for([1])


def test_calendar_windows_not_rows(spark):
    # days 1, 2, 8, 9, 30 with values 10, 20, NULL, 40, NULL; 7-day window
    rows = [(1, Decimal(10)), (2, Decimal(20)), (8, None), (9, Decimal(40)), (30, None)]
    out = {r["OBSERVATION_DATE"]: r for r in FT.feature_table(_inputs(spark, rows), SPEC).collect()}
    d8, d9, d30 = out[day(8)], out[day(9)], out[day(30)]
    assert d8["WINDOW_MEANS"]["R_1_MEAN_7D"] == 20.0
    assert d8["WINDOW_COUNTS"]["R_1_COUNT_7D"] == 1 and d8["WINDOW_COUNTS"]["R_1_PREV_COUNT_7D"] == 1
    assert d8["MEAN_SHIFTS"]["R_1_MEAN_SHIFT_7D"] == 10.0
    assert d9["WINDOW_MEANS"]["R_1_MEAN_7D"] == 40.0
    assert d9["WINDOW_COUNTS"]["R_1_PREV_COUNT_7D"] == 2
    assert d9["MEAN_SHIFTS"]["R_1_MEAN_SHIFT_7D"] == 25.0
    assert d30["WINDOW_MEANS"]["R_1_MEAN_7D"] is None and d30["MEAN_SHIFTS"]["R_1_MEAN_SHIFT_7D"] is None
    assert d30["WINDOW_COUNTS"]["R_1_COUNT_7D"] == 0
    assert d30["VALID_FLAGS"]["R_1_MEAN_VALID_7D"] == 0 and d30["VALID_FLAGS"]["R_1_MEAN_SHIFT_VALID_7D"] == 0


def test_long_and_wide_window_forms_agree(spark):
    rows = [(n, Decimal(n * 3 % 7)) if n % 4 else (n, None) for n in range(1, 90, 2)]
    base, _, _ = FT.labelled_base(_inputs(spark, rows), spec=SPEC)
    a = FT.rolling_features_long(base, SPEC)
    b = FT.rolling_features(base, SPEC)

    def norm(df):
        return df.select("SMART_DAILY_KEY", *[F.to_json(F.array_sort(F.map_entries(c))).alias(c) for c in FT.MAPS])
    assert norm(a).exceptAll(norm(b)).count() == 0 and norm(b).exceptAll(norm(a)).count() == 0


def test_five_label_states(spark):
    # failure on day 50, seen until day 100
    rows = [(n, Decimal(1)) for n in (19, 20, 49, 50, 51, 100)]
    out = {r["OBSERVATION_DATE"]: r for r in FT.day_labels(_inputs(spark, rows, failures=[50])).collect()}
    assert out[day(19)]["LABEL_STATUS"] == "NEGATIVE" and out[day(19)]["TARGET_30D"] == 0
    assert out[day(20)]["LABEL_STATUS"] == "POSITIVE" and out[day(20)]["DAYS_TO_FAILURE"] == 30
    assert out[day(49)]["LABEL_STATUS"] == "POSITIVE" and out[day(49)]["TARGET_30D"] == 1
    assert out[day(50)]["LABEL_STATUS"] == "SAME_DAY_FAILURE" and out[day(50)]["TARGET_30D"] is None
    assert out[day(51)]["LABEL_STATUS"] == "POST_FAILURE"
    assert out[day(51)]["EVENT_COUNT"] == 1


def test_censoring_without_failure(spark):
    rows = [(n, Decimal(1)) for n in (10, 11, 40)]
    out = {r["OBSERVATION_DATE"]: r["LABEL_STATUS"] for r in FT.day_labels(_inputs(spark, rows)).collect()}
    assert out[day(10)] == "NEGATIVE" and out[day(11)] == "CENSORED"


def test_bounded_run_equals_full_on_range(spark):
    rows = [(n, Decimal(n % 5)) for n in range(1, 200, 3)]
    inputs = _inputs(spark, rows, failures=[150])
    full = FT.feature_table(inputs, SPEC).where(F.col("OBSERVATION_DATE").between(day(60), day(120)))
    bounded = FT.feature_table(inputs, SPEC, start=day(60), end=day(120))

    def norm(df):
        return df.select(*[F.to_json(F.array_sort(F.map_entries(c))).alias(c) if c in FT.MAPS else F.col(c)
                           for c in df.columns])
    assert bounded.count() == full.count() > 0
    assert norm(full).exceptAll(norm(bounded)).count() == 0


def test_grain_reduced_to_smallest_record(spark):
    rows = [(1, Decimal(1)), (2, Decimal(2))]
    inputs = _inputs(spark, rows)
    dup = spark.createDataFrame([("k1", "e1", 20180101, day(1), "a-first", Decimal(99), Decimal(99))],
                                inputs.fact.schema)
    inputs = FT.FeatureInputs(inputs.fact.unionByName(dup), inputs.entities, inputs.events)
    out = FT.feature_table(inputs, SPEC).where(F.col("OBSERVATION_DATE") == day(1)).collect()
    assert len(out) == 1 and out[0]["MEASURE_VALUES"]["R_1"] == Decimal("99.000000")


def test_large_values_are_summed_exactly(spark):
    rows = [(n, Decimal(10 ** 20 + n)) for n in range(1, 9)]
    base, _, _ = FT.labelled_base(_inputs(spark, rows), spec=SPEC)
    a, b = ({r["SMART_DAILY_KEY"]: (r["WINDOW_MEANS"], r["MEAN_SHIFTS"]) for r in form(base, SPEC).collect()}
            for form in (FT.rolling_features_long, FT.rolling_features))
    assert a == b and len(a) == 8


def test_invariants_count_rows_with_wrong_statistics(spark):
    table = FT.feature_table(_inputs(spark, [(n, Decimal(n)) for n in range(1, 11)]), SPEC).localCheckpoint()
    checks = [(k, Q.ERROR, v) for k, v in (Q.feature_invariant_predicates() | Q.paired_count_predicates(SPEC)).items()]

    def violations(**maps):
        changed = table.withColumns(maps)
        return {r["check_name"]: r["violations"] for r in Q.count_checks(Q.aligned_features(changed, SPEC), checks).collect()}

    other_order = F.map_from_entries(F.reverse(F.map_entries("WINDOW_COUNTS")))
    assert set(violations(WINDOW_COUNTS=other_order).values()) == {0}
    assert violations(VALID_FLAGS=F.transform_values("VALID_FLAGS", lambda k, v: F.lit(0)))["MEAN_PRESENCE"] == 10
    high = F.transform_values("WINDOW_COUNTS", lambda k, v: F.when(k == "N_1_COUNT_7D", 8).otherwise(v))
    found = violations(WINDOW_COUNTS=high)
    assert found["COUNT_RANGE"] == found["PAIRED_COUNT_7D"] == 10 and found["PAIRED_COUNT_14D"] == 0
    assert violations(MEAN_SHIFTS=F.map_filter("MEAN_SHIFTS", lambda k, v: k != "R_1_MEAN_SHIFT_7D"))["SHIFT_PRESENCE"] == 10

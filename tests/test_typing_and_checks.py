"""Lenient typing, the clean/quarantine split and checks catching planted faults."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera import registry as R
from tessera.functions.parse import lenient_decimal, lenient_whole_number, strict_date, strict_timestamp_ntz
from tessera.operators import clean as C
from tessera.operators import quality as Q


def test_lenient_parsing(spark):
    rows = [(" 12.5 ", "20180230", "2019-03-02 01:46:35"), ("1.5E3", "20180105", "2019/03/02 01:46"),
            ("N/A", "2018-01-05", "2019-02-30 01:00:00"), ("000004000123", "20181231", None), ("123x", None, "")]
    df = spark.createDataFrame(rows, "v string, ds string, ft string")
    out = df.select(lenient_decimal("v").alias("d"), lenient_whole_number("v").alias("w"),
                    strict_date("ds").alias("day"), strict_timestamp_ntz("ft").alias("t")).collect()
    assert out[0]["d"] == Decimal("12.500000") and out[0]["w"] == 13 and out[0]["day"] is None
    assert out[1]["d"] == Decimal("1500.000000") and out[1]["t"] is None
    assert out[2]["d"] is None and out[2]["day"] is None and out[2]["t"] is None
    assert out[3]["w"] == 4000123
    assert out[4]["w"] is None and out[4]["d"] is None


def test_clean_and_audit_partition_typed_rows(spark, sf0001):
    from tessera.plans.telemetry import typed_telemetry
    typed = typed_telemetry(spark, sf0001)
    clean, audit = C.quarantine_all_null(typed)
    assert clean.count() + audit.count() == typed.count()
    assert audit.where(C.has_any_measure(R.RETAINED_MEASURES)).count() == 0
    assert set(r[0] for r in audit.select("audit_reason").distinct().collect()) <= {R.ALL_NULL_REASON}


def test_multiset_difference_reports_duplicated_row(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    b = a.unionByName(spark.createDataFrame([(2, "y")], "id int, v string"))
    diff = Q.multiset_difference(a, b, "MISSING", "UNEXPECTED").collect()
    assert [(r["id"], r["tag"]) for r in diff] == [(2, "UNEXPECTED")]


def test_paired_missingness_finds_half_null_pair(spark):
    df = spark.createDataFrame([("r1", None, Decimal(1)), ("r2", Decimal(1), Decimal(1))],
                               "silver_record_id string, r_1 decimal(38,6), n_1 decimal(38,6)")
    out = Q.paired_missingness(df, [1]).collect()
    assert [(r["silver_record_id"], r["attribute"], r["null_side"]) for r in out] == [("r1", 1, "R")]


def test_label_invariants_catch_wrong_status(spark):
    import datetime as dt
    df = spark.createDataFrame(
        [(dt.date(2018, 1, 1), dt.date(2018, 1, 10), dt.date(2018, 3, 1), 9, "NEGATIVE", 0)],
        "OBSERVATION_DATE date, FIRST_FAILURE_DATE date, LAST_SEEN_DATE date, DAYS_TO_FAILURE int, "
        "LABEL_STATUS string, TARGET_30D int")
    res = {r["check_name"]: r["violations"] for r in Q.label_invariants(df).collect()}
    assert res == {"DAYS_TO_FAILURE": 0, "LABEL_STATUS": 1, "TARGET_30D": 1}


def test_dimensions_read_no_measures(spark):
    from tessera.plans.telemetry import Layers
    head = "silver_record_id string, disk_id long, observation_date date, model_code string, source_archive string, " \
           "source_file string, source_row long, source_date date"
    day = dt.date(2018, 1, 5)
    rows = spark.createDataFrame([(str(i), i, day, "MC1", "a", "b", i, day) for i in range(4)], head)
    typed = rows.select("*", *[F.when(F.col("disk_id") > 1, F.lit(1)).cast("decimal(38,6)").alias(m) for m in R.RETAINED_MEASURES])
    labels = spark.createDataFrame([], "silver_record_id string, disk_id long, model_code string, failure_at timestamp_ntz, "
                                       "failure_date date")
    layers = Layers(spark, None, typed, labels)
    for dimension in (layers.dim_ssd, layers.dim_date):
        assert "n_1#" not in dimension._jdf.queryExecution().executedPlan().toString()
    assert {r.disk_id for r in layers.clean.collect()} == {r.disk_id for r in layers.dim_ssd.collect()} == {2, 3}
    assert {r.disk_id for r in layers.audit.collect()} == {0, 1}

"""Profiles, duplicates and failure rates on small rows with worked-out answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tessera.operators.rates import failure_rates


def day(month, number, year=2018):
    return dt.date(year, month, number)


@pytest.fixture(scope="module")
def numbers(spark):
    return spark.createDataFrame([(1, 0.0, 1.0), (2, 1.0, 3.0), (3, 2.0, 5.0), (4, 10.0, 21.0), (5, None, 7.0)],
                                 "id int, a double, b double").withColumn("empty", F.lit(None).cast("double"))


@pytest.fixture(scope="module")
def disks(spark):
    data = [(1, "MC1", day(1, 1), "f1", 5, None), (1, "MC1", day(1, 1), "f2", 5, None), (1, "MC1", day(1, 1), "f2", 6, None),
            (1, "MA1", day(1, 2, 2019), "f3", 5, 1), (2, "MC1", day(1, 1), "f1", 5, 1), (None, "MC1", day(1, 3), "f1", 5, 1)]
    return spark.createDataFrame(data, "disk_id int, model_code string, observation_date date, source_file string, r int, n int")


def test_failure_rates(spark):
    seen = [("a", day(1, 1)), ("a", day(1, 1)), ("a", day(1, 2)), ("a", day(2, 1)), ("b", day(1, 1)), ("c", day(1, 1))]
    failed = [("a", day(2, 3)), ("a", day(2, 3)), ("b", day(3, 1))]
    models = [("a", "MC1"), ("b", "MC1"), ("c", "MA1")]
    rates = failure_rates(spark.createDataFrame(seen, "ssd_key string, observation_date date"),
                          spark.createDataFrame(failed, "ssd_key string, failure_date date"),
                          spark.createDataFrame(models, "ssd_key string, model_code string"))
    assert {tuple(r) for r in rates.collect()} == {
        ("MC1", "2018-01", 3, 2, 0, 0.0), ("MC1", "2018-02", 1, 1, 1, 36500.0), ("MC1", "2018-03", 0, 0, 1, None),
        ("MC1", "2018", 4, 2, 2, 18250.0), ("MA1", "2018-01", 1, 1, 0, 0.0), ("MA1", "2018", 1, 1, 0, 0.0),
        ("ALL", "2018-01", 4, 3, 0, 0.0), ("ALL", "2018-02", 1, 1, 1, 36500.0), ("ALL", "2018-03", 0, 0, 1, None),
        ("ALL", "2018", 5, 3, 2, 14600.0)}

"""Null patterns and their failure risk on eight small rows with worked-out answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera import registry
from tessera.functions import nulls
from tessera.operators import missingness as m

SPACE = m.PatternSpace((1, 2))
COLUMNS = ["r_1", "n_1", "r_2", "n_2"]
NONE, PAIR, THREE, ALL = "[]", '["R_2","N_2"]', '["R_1","R_2","N_2"]', '["R_1","N_1","R_2","N_2"]'


def year():
    return F.year("observation_date")


@pytest.fixture(scope="module")
def rows(spark):
    first, second = dt.date(2018, 5, 1), dt.date(2019, 5, 1)
    data = [("MC1", first, 1, 1, None, None), ("MC1", first, 1, 1, None, None), ("MC1", first, 1, 1, 1, 1),
            ("MC1", first, None, 1, None, None), ("MC1", second, 1, 1, None, None),
            ("MA1", first, 1, 1, 1, 1), ("MA1", first, 1, 1, 1, 1), (None, second, None, None, None, None)]
    return spark.createDataFrame(data, "model_code string, observation_date date, r_1 int, n_1 int, r_2 int, n_2 int")


@pytest.fixture(scope="module")
def ids(spark):
    texts = [NONE, PAIR, THREE, ALL]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", nulls.pattern_id(F.col("t")).alias("id"))
    return {r.id: r.t for r in found.collect()}


def values(frame, *columns):
    return {tuple(r) for r in frame.select(*columns).collect()}


def test_published_pattern_id(spark):
    absent = {*registry.EMPTY_EVERYWHERE, *registry.MC1_UNREPORTED, 211}
    row = spark.range(1).select(*[F.lit(None if a in absent else 1).cast("int").alias(f"{side}_{a}")
                                  for a in registry.ALL_ATTRIBUTES for side in ("n", "r")])
    space = m.PatternSpace()
    found = m.with_pattern(m.pattern_counts(row, space), space).first()
    assert found.null_count == 60
    assert found.pattern_id == "d237e8c2e2409dd8e304d0e30a9928d96ed499ac595f6e4c132ff2232474423e"


def test_null_counts(rows):
    found = [tuple(r) for r in m.null_counts(rows, COLUMNS).collect()]
    assert found == [("N_2", 5, 62.5), ("R_2", 5, 62.5), ("R_1", 2, 25.0), ("N_1", 1, 12.5)]


def test_patterns_and_their_distribution(rows):
    assert values(m.null_patterns(rows, SPACE), "rank", "pattern", "null_count", "rows", "pct", "total_patterns") == {
        (1, '["N_2","R_2","R_1","N_1"]', 4, 1, 12.5, 4), (2, '["N_2","R_2","R_1"]', 3, 1, 12.5, 4),
        (3, '["N_2","R_2"]', 2, 3, 37.5, 4), (4, "[]", 0, 3, 37.5, 4)}
    assert m.null_patterns(rows, SPACE, k=2).count() == 2
    assert values(m.null_count_distribution(rows, SPACE), "*") == {
        (0, 1, 3, 37.5), (2, 1, 3, 37.5), (3, 1, 1, 12.5), (4, 1, 1, 12.5)}


def test_patterns_by_model(rows, ids):
    models = m.patterns_by_cohort(rows, SPACE)
    leading = {(r.model, ids[r.pattern_id], r.rows, r.pct_of_model, r.model_share_of_pattern)
               for r in models.where("rank = 1").collect()}
    assert leading == {("MC1", PAIR, 3, 60.0, 100.0), ("MA1", NONE, 2, 100.0, 66.666667), (m.NULL_MODEL, ALL, 1, 100.0, 100.0)}
    assert values(models.where("model = 'MC1'"), "rank", "cumulative_pct") == {(1, 60.0), (2, 80.0), (3, 100.0)}
    assert values(m.dominant_patterns(models), "model") == {(m.NULL_MODEL,)}
    assert values(m.pattern_sharing(models), "model", "rows") == {("MC1", 3)}


def test_availability(rows):
    assert values(m.cohort_availability(rows, (1, 2)), "*") == {
        (1, 1, 4, 20.0, 0, 5, 0.0, 4, False), (2, 4, 1, 80.0, 4, 1, 80.0, 5, True)}
    assert m.structurally_unavailable(rows, COLUMNS).count() == 0
    without = rows.where("model_code is null or model_code != 'MC1' or r_2 is null")
    assert values(m.structurally_unavailable(without, COLUMNS), "*") == {("R_2", 4, 2), ("N_2", 4, 2)}
    assert values(m.absent_attributes(rows, year(), attributes=(1, 2)), "*") == {
        (1, False, False, "NONE"), (2, False, True, "ONLY_2019")}


def test_coverage_and_periods(rows, ids):
    assert values(m.pattern_coverage(rows, SPACE), "rank", "pct", "cumulative_pct", "patterns_needed") == {
        (1, 60.0, 60.0, 3), (2, 20.0, 80.0, 3), (3, 20.0, 100.0, 3)}
    first = m.patterns_by_period(rows, SPACE, year()).where("year = 2018").orderBy("rank").collect()
    assert [(ids[r.pattern_id], r.rows, r.pct) for r in first] == [(NONE, 3, 50.0), (PAIR, 2, 33.333333), (THREE, 1, 16.666667)]
    assert values(m.null_concentration(rows, SPACE, year(), counts=(2, 3)), "*") == {
        (2018, 6, 3, 50.0, 0, 0.0), (2019, 2, 1, 50.0, 1, 50.0)}
    assert values(m.pattern_overlap(rows, SPACE, year()), "*") == {('["N_2","R_2"]', 2, 33.333333, 1, 50.0)}
    assert values(m.pair_mismatch_summary(rows, SPACE), "*") == {(1, 1, 1)}


def test_drift_and_stability(rows, ids):
    by_year = [m.patterns_by_cohort(rows.where(year() == y), SPACE) for y in (2018, 2019)]
    assert values(m.leading_pattern_drift(*by_year), "model", "pct_2018", "pct_2019", "same_pattern") == {
        ("MC1", 50.0, 100.0, True), ("MA1", 100.0, None, False), (m.NULL_MODEL, None, 100.0, False)}
    found = m.schema_stability(rows, SPACE, year()).collect()
    assert {(r.year, r.unavailable, ids[r.leading_pattern_id], r.tail_pct, r.stable) for r in found} == {
        (2018, "", PAIR, 0.0, False), (2019, "2", PAIR, 0.0, False)}


def test_event_within_horizon_has_exact_ends(spark):
    day = dt.date(2018, 1, 1)
    seen = [(disk, "MC1", day + dt.timedelta(n)) for disk, n in [(1, 28), (1, 29), (1, 30), (2, 29)]]
    events = [(1, "MC1", dt.date(2018, 3, 1)), (2, "MA1", dt.date(2018, 2, 1)), (1, "MC1", dt.date(2018, 3, 1))]
    found = m.event_within_horizon(spark.createDataFrame(seen, "disk_id long, model_code string, observation_date date"),
                                   spark.createDataFrame(events, "disk_id long, model_code string, failure_date date"), 2018)
    assert {(r.disk_id, r.observation_date.day, r.label) for r in found.collect()} == {(1, 29, 0), (1, 30, 1), (2, 30, 0)}
    assert found.count() == 3


def test_failure_risk(spark, ids):
    data = [(1, None, 1, None, None), (0, 1, 1, None, None), (1, 1, 1, None, None), (0, 1, 1, 1, 1)]
    labelled = spark.createDataFrame(data, "label int, r_1 int, n_1 int, r_2 int, n_2 int")
    risk = m.pattern_risk(labelled, SPACE)
    assert {(ids[r.pattern_id], r.rows, r.negatives, r.positives, r.rate_pct, r.baseline_pct, r.gap_pts, r.flagged)
            for r in risk.collect()} == {(PAIR, 2, 1, 1, 50.0, 50.0, 0.0, False), (THREE, 1, 0, 1, 100.0, 50.0, 50.0, True),
                                         (NONE, 1, 1, 0, 0.0, 50.0, -50.0, True)}
    assert [tuple(r) for r in m.missingness_risk(labelled, COLUMNS).collect()] == [
        ("N_2", 3, 2, 66.666667, 1, 0, 0.0, 66.666667), ("R_1", 1, 1, 100.0, 3, 1, 33.333333, 66.666667),
        ("R_2", 3, 2, 66.666667, 1, 0, 0.0, 66.666667)]
    stable = m.risk_stability({2018: risk, 2019: risk.limit(0)}).collect()
    assert {(r.year, r.kind, r["rank"], abs(r.gap_pts)) for r in stable} == {
        (2018, "LEADING", 1, 0.0), (2018, "RARE", 1, 50.0), (2018, "RARE", 2, 50.0)}

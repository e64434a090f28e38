"""Correction log, trip outcomes and travel times on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

from tessera.operators.envelope import correction_log
from tessera.plans import taxi
from tessera.sources import trips as S

RECORDS = "source_archive string, source_file string, source_row long, ingested_at timestamp, A string, b string"


def at(hour):
    return dt.datetime(2026, 1, 1, hour)


def test_corrections_lead_from_first_to_last_delivery(spark):
    rng = random.Random(2)
    rows = {(row, hour): (rng.choice(["1", "2", " 1", "", None]), rng.choice(["x", "X", None]))
            for row in range(60) for hour in range(rng.randint(1, 5))}
    given = [("a", "f", row, at(hour), *values) for (row, hour), values in rows.items()]
    log = correction_log(spark.createDataFrame(given + given[:20], RECORDS), ["A", "b"]).collect()
    state = {row: [rows[row, 0][0] or None, rows[row, 0][1]] for row in range(60)}
    for change in sorted(log, key=lambda r: r.ingested_at):
        column = ["a", "b"].index(change.column_name)
        assert state[change.source_row][column] == change.old_value != change.new_value
        state[change.source_row][column] = change.new_value
    last = {row: max(h for r, h in rows if r == row) for row in range(60)}
    assert state == {row: [rows[row, hour][0] or None, rows[row, hour][1]] for row, hour in last.items()}
    assert correction_log(spark.createDataFrame([], RECORDS), ["A", "b"]).isEmpty()


def test_swapped_values_are_two_corrections(spark):
    rows = [("a", "f", 2, at(1), None, "x"), ("a", "f", 2, at(2), "x", None), ("a", "f", 2, at(3), None, "x"), ("a", "f", 3, at(1), "q", "x")]
    log = correction_log(spark.createDataFrame(rows, RECORDS), ["A", "b"]).collect()
    assert sorted((r.ingested_at.hour, r.column_name, r.old_value, r.new_value) for r in log if r.ingested_at) == [
        (2, "a", None, "x"), (2, "b", "x", None), (3, "a", "x", None), (3, "b", None, "x")]


def test_every_trip_has_one_outcome(spark):
    noon = dt.datetime(2024, 1, 5, 12)
    later = noon + dt.timedelta(minutes=9)
    good = {"vendorid": 1, "tpep_pickup_datetime": noon, "tpep_dropoff_datetime": later, "trip_distance": 1.0,
            "fare_amount": 5.0, "total_amount": 7.0}
    cases = [({}, "1", "KEPT"), ({}, "2", "REPEATED"), ({"tip_amount": 1.0}, "2", "REPEATED"),
             ({"tpep_pickup_datetime": None, "trip_distance": -1.0}, "1", "MISSING_TIME"),
             ({"tpep_dropoff_datetime": noon - dt.timedelta(1)}, "1", "NEGATIVE_DURATION"),
             ({"trip_distance": None, "fare_amount": None}, "1", "BAD_DISTANCE"), ({"fare_amount": -0.1}, "2", "BAD_FARE"),
             ({"total_amount": None}, "1", "BAD_TOTAL"), ({"total_amount": 8.0}, "2", "KEPT")]
    schema = ", ".join([*(f"{c} {t}" for c, t in S.TRIP_FIELDS), *(f"{c} {t}" for c, t in S.LINEAGE), "expected string"])
    lineage = {"_source_year": 2024, "_source_month": 1}
    rows = [tuple((good | lineage | change | {"_source_file": file, "expected": outcome}).get(c.split()[0]) for c in schema.split(", "))
            for change, file, outcome in cases]
    raw = spark.createDataFrame(rows, schema)
    found = taxi.trip_outcomes(raw).collect()
    assert len(found) == len(cases)
    assert all(r.outcome == r.expected for r in found)
    assert taxi.clean_trips(raw).count() == 2


def test_travel_times_same_as_sorting_all_trips(spark):
    rng = random.Random(4)
    trips = [(rng.choice([1, 2, None]), rng.choice([1, 2]), rng.choice([10000, 130000]), rng.choice([3, 4, 4, 5, 90]), 1.5)
             for _ in range(300)] + [(2, 3, 10000, 7, 2.0)]
    fact = spark.createDataFrame(trips, "pickup_location_key int, dropoff_location_key int, time_key int, "
                                        "trip_duration_minutes long, total_amount double")
    zones = spark.createDataFrame([(i, f"zone {i}") for i in (1, 2, 3)], "location_key int, zone string")
    times = spark.createDataFrame([(10000, "night"), (130000, "day")], "time_key int, day_period string")
    groups = {}
    for start, end, time, minutes, _ in trips:
        if start:
            groups.setdefault((start, end, "night" if time == 10000 else "day"), []).append(minutes)
    found = {tuple(r)[:3]: tuple(r)[3:8] for r in taxi.travel_times(fact, zones, times).collect()}
    assert found == {key: (f"zone {key[0]}", f"zone {key[1]}", len(m), sorted(m)[math.ceil(len(m) * .5) - 1],
                           sorted(m)[math.ceil(len(m) * .9) - 1]) for key, m in groups.items()}

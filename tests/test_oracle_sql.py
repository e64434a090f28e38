"""Queries whose result plain SQL can state, checked against DuckDB on the same tables."""

import pytest

from tessera.plans import taxi
from tests.oracle import assert_same

CASES = [
    (taxi.trip_ledger_year_totals, taxi.TRIP_LEDGER_YEAR_TOTALS_SQL),
    (taxi.trip_load_inventory, taxi.TRIP_LOAD_INVENTORY_SQL),
    (taxi.dim_zone, taxi.DIM_ZONE_SQL),
    (taxi.dim_trip_date, taxi.DIM_TRIP_DATE_SQL),
    (taxi.dim_trip_time, taxi.DIM_TRIP_TIME_SQL),
    (taxi.trips_by_zone_and_day, taxi.TRIPS_BY_ZONE_AND_DAY_SQL),
    (taxi.check_trip_relationships, taxi.CHECK_TRIP_RELATIONSHIPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)

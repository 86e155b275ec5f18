"""Reports that read a large table once, and the rows they give at the edges."""

import datetime as dt
from decimal import Decimal

from stationlake import schemas
from stationlake.operators import audits, climate, staging
from stationlake.plans import reports

DAY, EARLY, LATE = dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_tie_conflicts_count_the_distinct_values_of_the_latest_date_in_one_aggregate(spark):
    versions = {
        "dated": [(3, LATE), (1, LATE), (3, LATE), (2, LATE), (9, EARLY), (None, LATE)],
        "undated": [(4, None), (5, None), (9, LATE)],
        "same": [(7, LATE), (7, LATE), (8, EARLY)],
        "older": [(7, LATE), (1, EARLY), (2, EARLY)],
    }
    rows = [(s, DAY, None, None if v is None else Decimal(v), d) for s, seen in versions.items() for v, d in seen]
    got = audits.tie_conflicts(spark.createDataFrame(rows, schemas.RAW_READINGS))
    assert sorted((r.station_id, r.latest_ingestion, r.distinct_values, int(r.kept_value)) for r in got.collect()) == [
        ("dated", LATE, 3, 3), ("undated", None, 2, 5),
    ]
    assert plan(got).count("Aggregate [") == 1


def test_gaps_are_filled_in_one_pass_over_the_fact(spark):
    highs = {1: 10, 2: None, 4: 16, 8: 20, 13: 5}
    rows = [("A", DAY.replace(day=d), v) for d, v in highs.items()]
    fact = spark.createDataFrame(rows, "station_id string, observation_date date, temp_max_c int")
    got = climate.gap_filled_tmax(fact)
    assert sorted((r.observation_date.day, r.tmax, r.filled) for r in got.collect()) == [
        (1, 10, False), (2, 12, True), (3, 14, True), (4, 16, False), (5, 17, True), (6, 18, True), (7, 19, True), (8, 20, False), (13, 5, False),
    ]
    assert plan(got).count("LogicalRDD") + plan(got).count("LocalRelation") == 1


def test_relationship_checks_clean_the_raw_table_once(spark, tables):
    got = reports.check_relationships(spark, tables)
    assert got.count() == 0
    assert not [f for f in got.inputFiles() if "raw_readings" in f]


def test_silver_keeps_the_latest_versions_without_an_aggregate(spark):
    versions = [(None, "TMAX", 1, EARLY), (None, "TMAX", 2, LATE), ("A", None, 3, LATE), ("A", None, 4, LATE), ("A", "TMIN", None, LATE), ("A", "TMIN", 5, EARLY)]
    rows = [(s, DAY, t, None if v is None else Decimal(v), d) for s, t, v, d in versions]
    silver = staging.silver_warehouse(spark.createDataFrame(rows, schemas.RAW_READINGS))
    assert sorted((int(r.reading_value), r.ingestion_date) for r in silver.collect()) == [(2, LATE), (4, LATE), (5, EARLY)]
    assert "Aggregate [" not in plan(silver)

"""Revision order, bounds, calendar edges and empty inputs."""

import datetime as dt

from stationlake.operators import audits, marts, staging
from tests.helpers import to_raw


def silver_rows(spark, rows):
    silver = staging.silver_warehouse(to_raw(spark, rows))
    return {(r.station_id, r.observation_date, r.datatype): r.reading_value for r in silver.collect()}


def test_null_revision_leaves_older_value(spark):
    got = silver_rows(spark, [("S", "2024-01-01", "TMAX", 50, "2024-01-02"), ("S", "2024-01-01", "TMAX", None, "2024-01-05")])
    assert list(got.values()) == [50]


def test_out_of_range_revision_removes_reading(spark):
    got = silver_rows(spark, [("S", "2024-01-01", "TMAX", 50, "2024-01-02"), ("S", "2024-01-01", "TMAX", 701, "2024-01-05")])
    assert got == {}


def test_bound_is_inclusive_and_only_for_temperatures(spark):
    got = silver_rows(
        spark,
        [
            ("S", "2024-01-01", "TMAX", 700, "2024-01-02"),
            ("S", "2024-01-01", "TMIN", -700, "2024-01-02"),
            ("S", "2024-01-01", "PRCP", 9000, "2024-01-02"),
        ],
    )
    assert sorted(got.values()) == [-700, 700, 9000]


def test_tie_goes_to_larger_value(spark):
    got = silver_rows(spark, [("S", "2024-01-01", "TMAX", 10, "2024-01-02"), ("S", "2024-01-01", "TMAX", 20, "2024-01-02")])
    assert list(got.values()) == [20]


def test_undated_version_counts_as_latest(spark):
    got = silver_rows(spark, [("S", "2024-01-01", "TMAX", 10, "2024-01-09"), ("S", "2024-01-01", "TMAX", 20, None)])
    assert list(got.values()) == [20]


def test_null_datatype_dropped_only_beyond_bound(spark):
    got = silver_rows(spark, [("S", "2024-01-01", None, 5, "2024-01-02"), ("S", "2024-01-02", None, 900, "2024-01-03")])
    assert list(got.values()) == [5]


def test_date_spine_covers_gaps_and_the_day_after(spark):
    silver = staging.silver_warehouse(
        to_raw(spark, [("S", "2024-02-28", "TMAX", 1, "2024-03-01"), ("S", "2024-03-01", "TMAX", 1, "2024-03-02")])
    )
    days = sorted(r.date_day for r in marts.dim_date(silver, padded_names=False).collect())
    assert days == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def test_empty_input_gives_empty_models_with_schemas(spark):
    silver = staging.silver_warehouse(to_raw(spark, []))
    assert marts.dim_date(silver, padded_names=True).count() == 0
    assert marts.dim_station(silver).count() == 0
    fact = marts.fact_wide(silver)
    assert fact.count() == 0
    assert fact.columns == [
        "observation_key", "station_key", "date_key", "station_id", "observation_date",
        "temp_max_c", "temp_min_c", "precipitation_mm", "snowfall_mm",
    ]


def test_revision_audit_and_null_revisions(spark):
    raw = to_raw(
        spark,
        [
            ("S", "2024-01-01", "TMAX", 10, "2024-01-02"),
            ("S", "2024-01-01", "TMAX", 12, "2024-01-03"),
            ("S", "2024-01-01", "TMAX", None, "2024-01-04"),
            ("S", "2024-01-02", "TMAX", 7, "2024-01-03"),
            ("S", "2024-01-02", "TMAX", 7, "2024-01-03"),
        ],
    )
    rev = audits.revision_audit(raw).collect()
    assert [(r.first_value, r.latest_value, r.versions) for r in rev] == [(10, 12, 2)]
    nulls = audits.null_revisions(raw).collect()
    assert [(r.null_ingestion, r.kept_value, r.kept_ingestion) for r in nulls] == [
        (dt.date(2024, 1, 4), 12, dt.date(2024, 1, 3))
    ]
    dups = audits.duplicate_raw_rows(raw).collect()
    assert [(r.value, r.copies) for r in dups] == [(7, 2)]

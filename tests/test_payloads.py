"""Payload shapes flattened by both variants."""

import datetime as dt

import pytest

from stationlake import schemas
from stationlake.operators import staging
from stationlake.sources import bronze


def objects(spark, bodies, station="HILL-31", day=dt.date(2024, 1, 1)):
    rows = [(station, day, dt.datetime(2024, 1, 2, 6, i), b) for i, b in enumerate(bodies)]
    return bronze.current_objects(spark.createDataFrame(rows, schemas.BRONZE_OBJECTS))


def test_value_keeps_its_fraction(spark):
    body = '{"results": [{"date": "2024-01-01T00:00:00", "datatype": "TMAX", "value": 5.25, "extra": 1}]}'
    lake = staging.silver_lake(objects(spark, [body])).collect()
    raw = staging.flatten_to_raw(objects(spark, [body])).collect()
    assert [float(r.value) for r in lake] == [5.25]
    assert [float(r.value) for r in raw] == [5.25]


@pytest.mark.parametrize("body", ["{}", '{"results": []}', '{"results": null}'])
def test_empty_bodies_give_no_rows(spark, body):
    assert staging.silver_lake(objects(spark, [body])).count() == 0
    assert staging.flatten_to_raw(objects(spark, [body])).count() == 0


def test_null_and_missing_fields_are_kept(spark):
    body = '{"results": [{"date": "2024-01-01T00:00:00", "datatype": "TMAX", "value": null}, {"date": "2024-01-01T00:00:00", "value": 3}]}'
    rows = staging.flatten_to_raw(objects(spark, [body])).collect()
    assert sorted((r.datatype or "", r.value is None) for r in rows) == [("", False), ("TMAX", True)]


def test_short_dates_pass_the_prefix_rule_and_fail_the_strict_one(spark):
    body = '{"results": [{"date": "2024-01-01", "datatype": "TMAX", "value": 1}]}'
    raw = staging.flatten_to_raw(objects(spark, [body])).collect()
    assert raw[0].observation_date == dt.date(2024, 1, 1)
    with pytest.raises(Exception):
        staging.silver_lake(objects(spark, [body])).collect()


def test_truncated_json_fails_the_job(spark):
    # A body cut off mid-array, made up for the test.
    body = '{"results": [{"date": "2024-01-01T00:00:00", "value": 1}'
    with pytest.raises(Exception):
        staging.flatten_to_raw(objects(spark, [body])).collect()


def test_station_comes_from_the_key(spark):
    body = '{"results": [{"date": "2024-01-01T00:00:00", "station": "GHCND:OTHER", "value": 1}]}'
    rows = staging.silver_lake(objects(spark, [body], station="007")).collect()
    assert [r.station_id for r in rows] == ["007"]


def test_latest_write_wins_and_ties_go_to_the_greater_body(spark):
    t = dt.datetime(2024, 1, 2, 6, 0)
    log = spark.createDataFrame(
        [
            ("S", dt.date(2024, 1, 1), t, '{"results": [{"value": 1}]}'),
            ("S", dt.date(2024, 1, 1), t, '{"results": [{"value": 2}]}'),
            ("S", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 6, 0), '{"results": [{"value": 9}]}'),
        ],
        schemas.BRONZE_OBJECTS,
    )
    cur = bronze.current_objects(log).collect()
    assert [r.body for r in cur] == ['{"results": [{"value": 2}]}']
    assert bronze.object_versions(log).first().versions == 3

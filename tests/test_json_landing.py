"""Payloads landed as JSON files and read back in place."""

import datetime as dt

import pytest
from stationlake.operators import staging
from stationlake.plans import runs
from stationlake.sources import bronze
from stationlake.sources import tables as src
from tests import helpers

DAY, AT = dt.date(2024, 5, 1), dt.datetime(2024, 5, 2)
RECORD = '{"date": "2024-05-01T00:00:00", "datatype": "TMAX", "station": "GHCND:other", "value": %s}'


def silver(spark, path):
    return staging.typed_records(bronze.json_records(spark, path), "ingestion_date")


def test_records_of_the_files_equal_lake_silver(spark, tables):
    got = runs.land_and_read_json(spark, tables)
    want = staging.silver_lake(bronze.current_objects(src.bronze_objects(spark, tables)))
    assert helpers.spark_rows(got.drop("ingestion_date")) == helpers.spark_rows(want)
    assert got.columns == ["station_id", "ingestion_date", "observation_date", "datatype", "value"]

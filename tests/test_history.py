"""Reading history reproduces silver as it stood on any day."""

import datetime as dt

import pytest

from stationlake.operators import history, staging
from stationlake.sources import tables as src
from tests import helpers


@pytest.mark.parametrize("day", [dt.date(2010, 6, 1), dt.date(2024, 11, 3), dt.date(2030, 1, 1)])
def test_valid_periods_of_a_day_are_silver_of_that_day(spark, day):
    raw = src.raw_readings(spark, helpers.odd_dir())
    columns = [*staging.READING_KEY, "reading_value"]
    periods = history.reading_history(raw)
    valid = periods.where((periods.valid_from <= day) & (periods.valid_to.isNull() | (periods.valid_to >= day)))
    silver = staging.silver_warehouse(raw.where(raw.ingestion_date <= day))
    assert helpers.spark_rows(valid.select(*columns)) == helpers.spark_rows(silver.select(*columns))

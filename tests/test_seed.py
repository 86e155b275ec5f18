"""The warehouse models on a week of made-up readings, with results worked out by hand."""

import datetime as dt
from decimal import Decimal
from hashlib import md5

import pytest

from stationlake import schemas
from stationlake.operators import marts, staging

# Two made-up stations over a turn of the month: a valley one that reports rain and snow, and a coastal
# one whose low of 28 February is corrected twice, the second time to its first value.
READINGS = [
    ("VALLEY-7", "2031-02-27", "TMAX", "3.5", "2031-02-28"),
    ("VALLEY-7", "2031-02-27", "SNOW", "40", "2031-02-28"),
    ("VALLEY-7", "2031-03-01", "PRCP", "11.2", "2031-03-02"),
    ("VALLEY-7", "2031-03-01", "TMIN", "-6", "2031-03-05"),
    ("COAST-2", "2031-02-28", "TMIN", "7.25", "2031-03-01"),
    ("COAST-2", "2031-02-28", "TMIN", "6.5", "2031-03-02"),
    ("COAST-2", "2031-02-28", "TMIN", "7.25", "2031-03-03"),
]


def key(*parts):
    """A surrogate key: the MD5 hash of its parts, joined by hyphens."""
    return md5("-".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def raw(spark):
    day = dt.date.fromisoformat
    rows = [(station, day(observed), kind, Decimal(value), day(loaded)) for station, observed, kind, value, loaded in READINGS]
    return spark.createDataFrame(rows, schemas.RAW_READINGS)


@pytest.fixture(scope="module")
def silver(raw):
    return staging.silver_warehouse(raw)


def test_the_last_correction_counts(silver):
    rows = {(r.station_id, r.datatype): (r.reading_value, r.ingestion_date) for r in silver.where("observation_date = '2031-02-28'").collect()}
    assert rows == {("COAST-2", "TMIN"): (Decimal("7.25"), dt.date(2031, 3, 3))}
    assert silver.count() == 5


def test_each_station_has_one_key(silver):
    assert sorted(map(tuple, marts.dim_station(silver).collect())) == sorted((key(s), s) for s in ("VALLEY-7", "COAST-2"))


def test_calendar_runs_one_day_past_the_last_reading(silver):
    days = marts.dim_date(silver, padded_names=True).orderBy("date_day").collect()
    assert [tuple(d)[1:] for d in days] == [
        (dt.date(2031, 2, 27), 2031, 2, 27, 4, "Thursday ", "February "),
        (dt.date(2031, 2, 28), 2031, 2, 28, 5, "Friday   ", "February "),
        (dt.date(2031, 3, 1), 2031, 3, 1, 6, "Saturday ", "March    "),
        (dt.date(2031, 3, 2), 2031, 3, 2, 0, "Sunday   ", "March    "),
    ]
    assert all(d[0] == key(str(d[1])) for d in days)


def test_fact_has_a_row_for_each_station_and_day(silver):
    looked_up = marts.fact_wide(silver, marts.dim_station(silver), marts.dim_date(silver, padded_names=True))
    measures = ["observation_key", "temp_max_c", "temp_min_c", "precipitation_mm", "snowfall_mm"]
    assert {tuple(r) for r in looked_up.select(*measures).collect()} == {
        (key("VALLEY-7", "2031-02-27"), Decimal("3.5"), None, None, Decimal(40)),
        (key("VALLEY-7", "2031-03-01"), None, Decimal(-6), Decimal("11.2"), None),
        (key("COAST-2", "2031-02-28"), None, Decimal("7.25"), None, None),
    }
    # without dimensions the fact derives the same keys
    assert sorted(map(tuple, looked_up.collect())) == sorted(map(tuple, marts.fact_wide(silver).collect()))

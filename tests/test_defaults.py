"""Run defaults derived from the tables, against brute force over collected rows."""

import datetime as dt

import pytest

from stationlake.plans import runs
from stationlake.sources import tables as src
from tests import helpers


def _configured_ids(spark, tables):
    return {r.station_id for r in src.station_list(spark, tables).collect() if r.enabled}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_last_fully_landed_day(spark, scale):
    tables = helpers.tables_dir(scale) if scale != "odd" else helpers.odd_dir()
    ids = _configured_ids(spark, tables)
    days = {}
    for r in src.bronze_objects(spark, tables).collect():
        if r.station_id in ids:
            days.setdefault(r.ingestion_date, set()).add(r.station_id)
    full = [d for d, s in days.items() if s == ids]
    want = max(full) if full else (max(days) if days else None)
    assert runs.last_fully_landed_day(spark, tables) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_calendar_backfill_range_is_the_widest_valid_request(spark, scale):
    tables = helpers.tables_dir(scale) if scale != "odd" else helpers.odd_dir()
    valid = [
        r for r in src.run_calendar(spark, tables).collect()
        if r.mode == "backfill" and r.start_date is not None and r.end_date is not None
        and r.start_date <= r.end_date
    ]
    best = max(valid, key=lambda r: ((r.end_date - r.start_date).days, r.triggered_at, r.run_id))
    assert runs.calendar_backfill_range(spark, tables) == (best.start_date, best.end_date)


def test_backfill_range_given_bounds_win(spark):
    tables = helpers.tables_dir()
    start, end = dt.date(2024, 12, 5), dt.date(2024, 12, 4)
    assert runs._backfill_range(spark, tables, start, end) == (start, end)


def test_backfill_range_without_any_request_is_empty(spark, tmp_path):
    tables = helpers.tables_dir()
    cal = spark.read.parquet(f"{tables}/run_calendar.parquet").where("mode = 'manual'")
    folder = tmp_path / "tables"
    cal.write.parquet(str(folder / "run_calendar.parquet"))
    start, end = runs._backfill_range(spark, str(folder), None, None)
    assert start > end

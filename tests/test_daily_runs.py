"""Daily runs worked out by hand on a made-up answer log of two stations."""

import datetime as dt

import pytest

from stationlake import schemas
from stationlake.plans import jobs, models

RUN = dt.date(2024, 3, 4)
DAYS = [RUN - dt.timedelta(days=i) for i in range(3, -1, -1)]


def body(day, **values):
    records = ", ".join(f'{{"date": "{day}T00:00:00", "datatype": "{k}", "value": {v}}}' for k, v in values.items())
    return f'{{"results": [{records}]}}'


def answers(spark, failing=()):
    """One answer per station and day: 200, or 500 for the failing (station, day) pairs."""
    at = dt.datetime(2024, 3, 5, 6)
    rows = []
    for station, high in (("A", 10), ("B", 20)):
        for i, day in enumerate(DAYS):
            ok = (station, day) not in failing
            text = body(day, TMAX=high + i, TMIN=i) if ok else "busy"
            rows.append((station, day, RUN, 1, 200 if ok else 500, text, at))
    names = ["station_id", "target_date", "requested_on", "attempt", "status", "body", "responded_at"]
    return spark.createDataFrame([dict(zip(names, r)) for r in rows], schemas.API_RESPONSES)


@pytest.fixture()
def configured(spark):
    return spark.createDataFrame([("A",), ("B",)], "station_id string")


@pytest.fixture()
def ws(spark):
    return jobs.new_workspace(spark, "daily")


def refreshes(spark, ws):
    return [tuple(r) for r in spark.read.parquet(ws.refresh_runs).collect()]


def test_a_clean_warehouse_run_passes_every_check_and_writes_the_marts(spark, ws, configured):
    report = jobs.warehouse_daily_run(spark, ws, configured, answers(spark), RUN, lookback_days=1)
    assert [r.status for r in report.collect()] == ["pass"] * 23
    assert refreshes(spark, ws) == [(RUN, 0, "succeeded")]
    wide = spark.sql(
        "select dim_station.station_id, date_day, temp_max_c, temp_min_c from fact_observations "
        "join dim_station using (station_key) join dim_date using (date_key)"
    )
    rows = {(r[0], r[1], int(r[2]), int(r[3])) for r in wide.collect()}
    assert rows == {("A", DAYS[2], 12, 2), ("A", RUN, 13, 3), ("B", DAYS[2], 22, 2), ("B", RUN, 23, 3)}


def test_a_clean_lake_run_passes_every_check_and_publishes_every_landed_day(spark, ws, configured):
    report = jobs.lake_daily_run(spark, ws, configured, answers(spark), RUN)
    assert [r.status for r in report.collect()] == ["pass"] * 20
    assert jobs.read_published_fact(spark, ws).count() == 2 * 4 * 2
    assert spark.table("lake_dim_date").count() == 5  # the calendar ends a day after the last reading


@pytest.mark.parametrize("run", [jobs.warehouse_daily_run, jobs.lake_daily_run])
def test_a_failed_request_stops_the_run_but_keeps_what_was_fetched(spark, ws, configured, run):
    with pytest.raises(jobs.RunFailed):
        run(spark, ws, configured, answers(spark, failing={("B", RUN)}), RUN)
    assert refreshes(spark, ws) == [(RUN, 1, "failed")]
    assert jobs.read_store(spark, ws).count() == 7
    assert jobs.read_raw(spark, ws).count() == 0
    assert jobs.read_published_fact(spark, ws).count() == 0


def test_silver_views_show_rows_loaded_after_they_were_made(spark, ws, configured):
    jobs.warehouse_daily_run(spark, ws, configured, answers(spark), RUN)
    assert spark.table("stg_observations").count() == 4
    jobs.load_raw(spark, ws, configured, DAYS[0])
    assert spark.table("stg_observations").count() == 8
    assert spark.table("lake_stg_observations").count() == 16


def test_publishing_twice_leaves_the_second_contents(spark, tables, ws):
    empty = jobs.new_workspace(spark, "published")
    spark.createDataFrame([("A", RUN, dt.datetime(2024, 3, 5), body(RUN, TMAX=1))], schemas.BRONZE_OBJECTS).write.parquet(
        empty.root + "/bronze_objects.parquet"
    )
    assert models.fact_long(spark, tables, ws).count() > 1
    assert models.fact_long(spark, empty.root, ws).count() == 1
    assert jobs.read_published_fact(spark, ws).count() == 1

"""Request expansion and resolution against a recorded answer log."""

import datetime as dt

from stationlake import schemas
from stationlake.operators import requests

STATION = "HILL-31"


def stations(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "station_id string")


def answers(spark, rows):
    full = [
        (s, t, r, a, status, body, dt.datetime(2031, 6, 2, 6, a))
        for s, t, r, a, status, body in rows
    ]
    return spark.createDataFrame(full, schemas.API_RESPONSES)


def test_a_run_requests_the_day_and_three_before(spark):
    grid = requests.request_grid(stations(spark, STATION), [dt.date(2031, 6, 2)]).collect()
    assert sorted(r.target_date for r in grid) == [dt.date(2031, 5, 30), dt.date(2031, 5, 31), dt.date(2031, 6, 1), dt.date(2031, 6, 2)]


def test_first_answer_success_is_returned_unchanged(spark):
    day = dt.date(2031, 6, 2)
    grid = requests.request_grid(stations(spark, STATION), [day]).where(f"target_date = '{day}'")
    log = answers(spark, [(STATION, day, day, 1, 200, '{"results": [{"datatype": "SNOW", "value": 3}]}')])
    row = requests.resolve_requests(grid, log).first()
    assert (row.attempts, row.outcome, row.body, row.record_count) == (1, "ok", '{"results": [{"datatype": "SNOW", "value": 3}]}', 1)


def test_retries_then_fails_after_max_attempts(spark):
    day = dt.date(2031, 6, 2)
    grid = requests.request_grid(stations(spark, STATION), [day]).where(f"target_date = '{day}'")
    # Made-up error answers: a timeout, a rate limit and a truncated success.
    log = answers(
        spark,
        [
            (STATION, day, day, 1, None, None),
            (STATION, day, day, 2, 429, '{"status": "429"}'),
            (STATION, day, day, 3, 200, '{"results": ['),
            (STATION, day, day, 4, 200, '{"results": []}'),
        ],
    )
    row = requests.resolve_requests(grid, log).first()
    assert (row.attempts, row.outcome, row.body, row.record_count) == (3, "failed", None, None)
    classes = {(r.attempt, r.answer_class): r.answers for r in requests.api_error_breakdown(log).collect()}
    assert classes == {(1, "no_response"): 1, (2, "429"): 1, (3, "bad_body"): 1, (4, "ok"): 1}


def test_success_on_a_retry(spark):
    day = dt.date(2031, 6, 2)
    grid = requests.request_grid(stations(spark, STATION), [day]).where(f"target_date = '{day}'")
    log = answers(spark, [(STATION, day, day, 1, 503, "{}"), (STATION, day, day, 2, 200, "{}")])
    row = requests.resolve_requests(grid, log).first()
    assert (row.attempts, row.outcome, row.record_count) == (2, "ok", 0)


def test_calendar_run_dates(spark):
    cal = spark.createDataFrame(
        [
            (1, dt.date(2024, 12, 1), "scheduled", None, None, None, dt.datetime(2024, 12, 1, 6)),
            (2, dt.date(2024, 12, 1), "manual", None, None, 0, dt.datetime(2024, 12, 1, 9)),
            (3, dt.date(2024, 12, 5), "backfill", dt.date(2024, 12, 2), dt.date(2024, 12, 3), None, dt.datetime(2024, 12, 5, 9)),
            (4, dt.date(2024, 12, 6), "backfill", dt.date(2024, 12, 4), dt.date(2024, 12, 2), None, dt.datetime(2024, 12, 6, 9)),
        ],
        schemas.RUN_CALENDAR,
    )
    got = sorted(r.requested_on for r in requests.calendar_run_dates(cal).collect())
    assert got == [dt.date(2024, 12, 1), dt.date(2024, 12, 2), dt.date(2024, 12, 3)]

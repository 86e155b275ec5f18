"""Calendar replay against a brute-force replay of the same runs in plain Python.

The calendar here is a short, made-up one over real recorded answers: a
scheduled run, a manual rerun of an earlier day triggered after it (so
trigger order and run-date order differ), a backfill, and a backfill whose
start lies after its end.  The brute force applies the landing rule run by
run in trigger order, decides each run's status, and replays every
successful load on per-partition row counts.
"""

import datetime as dt
from collections import Counter

from stationlake import schemas
from stationlake.plans import jobs, runs
from stationlake.sources import tables as src
from tests import helpers
from tests.test_backfills import _days, _parses, records

CALENDAR = [
    (1, dt.date(2024, 12, 5), "scheduled", None, None, None, dt.datetime(2024, 12, 5, 6)),
    (2, dt.date(2024, 12, 3), "manual", None, None, 1, dt.datetime(2024, 12, 5, 14)),
    (3, dt.date(2024, 12, 8), "backfill", dt.date(2024, 12, 6), dt.date(2024, 12, 7), 1, dt.datetime(2024, 12, 8, 9)),
    (4, dt.date(2024, 12, 9), "backfill", dt.date(2024, 12, 9), dt.date(2024, 12, 8), None, dt.datetime(2024, 12, 9, 9)),
]


def brute_force(spark, tables):
    configured = {r.station_id for r in src.station_list(spark, tables).collect() if r.enabled}
    current = {}
    for r in src.bronze_objects(spark, tables).collect():
        key = (r.station_id, r.ingestion_date)
        if key not in current or (r.written_at, r.body) > current[key]:
            current[key] = (r.written_at, r.body)
    store = {k: v[1] for k, v in current.items()}
    answers = {}
    for r in src.api_responses(spark, tables).collect():
        answers.setdefault((r.station_id, r.requested_on, r.target_date), {})[r.attempt] = r
    partitions = Counter((r.station_id, r.ingestion_date) for r in src.raw_readings(spark, tables).collect())

    def land(run_date):
        failed = 0
        for station in configured:
            for back in range(4):
                target = run_date - dt.timedelta(days=back)
                tries = answers.get((station, run_date, target), {})
                ok = [a for a in (1, 2, 3) if a in tries and tries[a].status == 200 and _parses(tries[a].body)]
                if ok:
                    store[(station, target)] = tries[ok[0]].body
                else:
                    failed += 1
        return failed

    def load(days):
        if any((s, d) not in store for s in configured for d in days):
            return False
        for s in configured:
            for d in days:
                partitions[(s, d)] = len(records(store[(s, d)]))
        return True

    status = {}
    for run_id, run_date, mode, start, end, lookback, _ in sorted(CALENDAR, key=lambda r: (r[6], r[0])):
        lookback = lookback or 0
        if mode == "backfill":
            if start is None or end is None or start > end:
                status[run_id] = "empty"
                continue
            before = dict(store)
            for d in _days(start, end):
                land(d)
            ok = load(_days(start - dt.timedelta(days=lookback), end))
            if not ok:  # a missing object stops the backfill before it writes anything
                store.clear()
                store.update(before)
        else:
            ok = land(run_date) == 0 and load(_days(run_date - dt.timedelta(days=lookback), run_date))
        status[run_id] = "succeeded" if ok else "failed"
    return store, +partitions, status


def test_replay_follows_trigger_order(spark):
    tables = helpers.tables_dir()
    ws = jobs.new_workspace(spark, "replay")
    jobs.seed_store(spark, ws, src.bronze_objects(spark, tables))
    jobs.seed_raw(spark, ws, src.raw_readings(spark, tables))
    calendar = spark.createDataFrame(CALENDAR, schemas.RUN_CALENDAR)
    log = jobs.replay_calendar(
        spark, ws, runs._configured(spark, tables), src.api_responses(spark, tables), calendar
    )
    store, partitions, status = brute_force(spark, tables)
    assert {r.run_id: r.status for r in log.collect()} == status
    assert {(r.station_id, r.ingestion_date): r.body for r in jobs.read_store(spark, ws).collect()} == store
    got = Counter((r.station_id, r.ingestion_date) for r in jobs.read_raw(spark, ws).collect())
    assert got == partitions


def test_replay_reads_the_answer_log_once(spark):
    ws = jobs.new_workspace(spark, "replay-once")
    runs_on = [dt.date(2024, 12, 5), dt.date(2024, 12, 3)]
    # made-up answers without records
    made_up = [
        {"station_id": "A", "requested_on": day, "target_date": day - dt.timedelta(days=back), "attempt": 1, "status": 200,
         "body": '{"results": []}', "responded_at": dt.datetime(2024, 12, 6)}
        for day in runs_on for back in range(4)
    ]
    answers, read = helpers.counted(spark.createDataFrame(made_up, schemas.API_RESPONSES))
    stations = spark.createDataFrame([("A",)], "station_id string")
    log = jobs.replay_calendar(spark, ws, stations, answers, spark.createDataFrame(CALENDAR[:2], schemas.RUN_CALENDAR))
    assert [r.status for r in log.collect()] == ["succeeded", "succeeded"]
    assert read.value == len(made_up)

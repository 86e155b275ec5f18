"""Backfills against a brute-force replay of the landing rule in plain Python.

The expected landing store is computed from collected rows: the current
object of every key, then, per station and day, the body of the latest run
date of the range whose request succeeded within three attempts.  The
backfill must land exactly that, load every range partition from it, leave
other raw partitions alone, and give the same tables when run twice.
"""

import datetime as dt
import hashlib
import json
from collections import Counter

import pytest

from stationlake.plans import jobs, runs
from stationlake.sources import tables as src
from tests import helpers

NULL_PART = "_dbt_utils_surrogate_key_null_"


def _parses(body):
    if body is None:
        return False
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def _days(start, end):
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def expected_store(spark, tables, start, end):
    """(station_id, day) -> body after the backfill, by brute force."""
    configured = {r.station_id for r in src.station_list(spark, tables).collect() if r.enabled}
    current = {}
    for r in src.bronze_objects(spark, tables).collect():
        key = (r.station_id, r.ingestion_date)
        cand = (r.written_at, r.body)
        if key not in current or cand > current[key]:
            current[key] = cand
    store = {k: v[1] for k, v in current.items()}
    answers = {}
    for r in src.api_responses(spark, tables).collect():
        answers.setdefault((r.station_id, r.requested_on, r.target_date), {})[r.attempt] = r
    for run_date in _days(start, end):
        for station in configured:
            for back in range(3, -1, -1):
                target = run_date - dt.timedelta(days=back)
                tries = answers.get((station, run_date, target), {})
                for attempt in (1, 2, 3):
                    a = tries.get(attempt)
                    if a is not None and a.status == 200 and _parses(a.body):
                        store[(station, target)] = a.body
                        break
    return store, configured


def records(body):
    """The results array of a body; none when missing, null or empty."""
    doc = json.loads(body)
    return (doc.get("results") if isinstance(doc, dict) else None) or []


def _raw(spark, ws):
    return Counter(tuple(r) for r in jobs.read_raw(spark, ws).collect())


def _store(spark, ws):
    return {(r.station_id, r.ingestion_date): r.body for r in jobs.read_store(spark, ws).collect()}


@pytest.fixture(scope="module")
def backfilled(spark):
    tables = helpers.tables_dir()
    start, end = runs.calendar_backfill_range(spark, tables)
    configured = runs._configured(spark, tables)
    responses = src.api_responses(spark, tables)

    def fresh(purpose):
        ws = jobs.new_workspace(spark, purpose)
        jobs.seed_store(spark, ws, src.bronze_objects(spark, tables))
        jobs.seed_raw(spark, ws, src.raw_readings(spark, tables))
        return ws

    once = fresh("backfill-once")
    counts, _ = jobs.backfill_warehouse(spark, once, configured, responses, start, end)
    counts = {(r.station_id, r.ingestion_date): r.rows_loaded for r in counts.collect()}
    twice = fresh("backfill-twice")
    jobs.backfill_warehouse(spark, twice, configured, responses, start, end)
    jobs.backfill_warehouse(spark, twice, configured, responses, start, end)
    return tables, start, end, once, twice, counts


def test_backfill_lands_the_latest_successful_answer(spark, backfilled):
    tables, start, end, once, _, _ = backfilled
    want, _ = expected_store(spark, tables, start, end)
    assert _store(spark, once) == want


def test_backfill_loads_every_range_partition_from_its_object(spark, backfilled):
    tables, start, end, once, _, counts = backfilled
    store, configured = expected_store(spark, tables, start, end)
    days = set(_days(start, end))
    want_counts = {(s, d): len(records(store[(s, d)])) for s in configured for d in days}
    assert counts == want_counts
    got = _raw(spark, once)
    inside = Counter({k: n for k, n in got.items() if (k[0], k[4]) in want_counts})
    assert sum(inside.values()) == sum(want_counts.values())
    for (station, _, _, _, day), n in inside.items():
        assert (station, day) in want_counts
    original = Counter(tuple(r) for r in src.raw_readings(spark, tables).collect())
    outside_want = Counter({k: n for k, n in original.items() if (k[0], k[4]) not in want_counts})
    outside_got = Counter({k: n for k, n in got.items() if (k[0], k[4]) not in want_counts})
    assert outside_got == outside_want


def test_backfill_twice_equals_once(spark, backfilled):
    _, _, _, once, twice, _ = backfilled
    assert _store(spark, twice) == _store(spark, once)
    assert _raw(spark, twice) == _raw(spark, once)


def _md5_key(*parts):
    text = "-".join(NULL_PART if p is None else str(p) for p in parts)
    return hashlib.md5(text.encode()).hexdigest()


def test_lake_backfill_publishes_every_landed_record(spark):
    tables = helpers.tables_dir()
    start, end = runs.calendar_backfill_range(spark, tables)
    ws = jobs.new_workspace(spark, "backfill-lake")
    jobs.seed_store(spark, ws, src.bronze_objects(spark, tables))
    fact, _ = jobs.backfill_lake(
        spark, ws, runs._configured(spark, tables), src.api_responses(spark, tables), start, end
    )
    store, _ = expected_store(spark, tables, start, end)
    want = Counter()
    for (station, _), body in store.items():
        for rec in records(body):
            day = rec.get("date")
            day = dt.date.fromisoformat(day[:10]) if day is not None else None
            want[(
                _md5_key(station, day, rec.get("datatype")),
                _md5_key(day) if day is not None else None,
                _md5_key(station),
                rec.get("datatype"),
            )] += 1
    got = Counter(
        (r.observation_key, r.date_key, r.station_key, r.datatype)
        for r in fact.select("observation_key", "date_key", "station_key", "datatype").collect()
    )
    assert got == want

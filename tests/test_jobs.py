"""Writing jobs: loads, landing, gating, reloads and inventories."""

import datetime as dt
import os
from collections import Counter

import pytest

from stationlake import schemas
from stationlake.plans import jobs
from stationlake.sources import inventory
from tests.helpers import to_raw

D1 = dt.date(2024, 1, 1)
D2 = dt.date(2024, 1, 2)


def log(spark, rows):
    return spark.createDataFrame(
        [(s, d, dt.datetime(2024, 1, 5, 6, i), b) for i, (s, d, b) in enumerate(rows)], schemas.BRONZE_OBJECTS
    )


def body(*values, day="2024-01-01"):
    recs = ", ".join(f'{{"date": "{day}T00:00:00", "datatype": "TMAX", "value": {v}}}' for v in values)
    return f'{{"results": [{recs}]}}'


def configured(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "station_id string")


def raw_multiset(spark, ws):
    return Counter(tuple(r) for r in jobs.read_raw(spark, ws).collect())


@pytest.fixture()
def ws(spark):
    ws = jobs.new_workspace(spark, "test")
    jobs.seed_store(
        spark, ws, log(spark, [("A", D1, body(1, 2)), ("B", D1, body(5)), ("A", D2, body(3, day="2024-01-02")), ("B", D2, "{}")])
    )
    jobs.seed_raw(
        spark,
        ws,
        to_raw(
            spark,
            [
                ("A", "2024-01-01", "TMAX", 99, "2024-01-01"),
                ("A", "2024-01-01", "TMAX", 99, "2024-01-01"),
                ("B", "2024-01-02", "TMAX", 7, "2024-01-02"),
                ("C", "2024-01-01", "TMAX", 8, "2024-01-01"),
                ("C", "2023-06-01", "TMAX", 4, None),
            ],
        ),
    )
    return ws


def test_load_replaces_partitions_and_keeps_the_rest(spark, ws):
    counts = jobs.load_raw(spark, ws, configured(spark, "A", "B"), D2, lookback_days=1).collect()
    assert sorted((r.station_id, r.ingestion_date, r.rows_loaded) for r in counts) == [
        ("A", D1, 2), ("A", D2, 1), ("B", D1, 1), ("B", D2, 0)
    ]
    rows = raw_multiset(spark, ws)
    assert not any(r[0] == "A" and r[3] == 99 for r in rows)
    assert not any(r[0] == "B" and r[4] == D2 for r in rows)
    assert sum(n for r, n in rows.items() if r[0] == "C") == 2


def test_load_is_idempotent(spark, ws):
    jobs.load_raw(spark, ws, configured(spark, "A", "B"), D2, lookback_days=1)
    once = raw_multiset(spark, ws)
    jobs.load_raw(spark, ws, configured(spark, "A", "B"), D2, lookback_days=1)
    assert raw_multiset(spark, ws) == once


def test_missing_object_fails_before_writing(spark, ws):
    before = raw_multiset(spark, ws)
    with pytest.raises(jobs.MissingObjects):
        jobs.load_raw(spark, ws, configured(spark, "A", "Z"), D1)
    assert raw_multiset(spark, ws) == before


def test_sequential_loads_equal_one_load(spark, ws):
    other = jobs.Workspace(jobs.new_workspace(spark, "test-one").root)
    jobs.seed_store(spark, other, jobs.read_store(spark, ws))
    jobs.seed_raw(spark, other, jobs.read_raw(spark, ws))
    done = jobs.sequential_loads(spark, ws, configured(spark, "A", "B"), D1, D2)
    assert done == [D1, D2]
    jobs.load_raw(spark, other, configured(spark, "A", "B"), D2, lookback_days=1)
    assert raw_multiset(spark, ws) == raw_multiset(spark, other)


def test_landing_overwrites_only_its_keys(spark, ws):
    jobs.land_objects(spark, ws, log(spark, [("A", D1, body(42))]).select("station_id", "ingestion_date", "written_at", "body"))
    store = {(r.station_id, r.ingestion_date): r.body for r in jobs.read_store(spark, ws).collect()}
    assert store[("A", D1)] == body(42)
    assert store[("B", D1)] == body(5)
    assert len(store) == 4


def test_reload_leaves_no_old_partition(spark, ws):
    jobs.reload_raw(spark, ws, to_raw(spark, [("X", "2024-05-01", "TMAX", 1, "2024-05-02")] * 2))
    assert raw_multiset(spark, ws) == Counter({("X", dt.date(2024, 5, 1), "TMAX", 1, dt.date(2024, 5, 2)): 2})


def test_gate_skips_models_downstream_of_a_failed_check(spark, ws):
    report, built = jobs.build_warehouse(spark, ws, gate=True)
    rows = {r.check_id: (r.failures, r.status) for r in report.collect()}
    assert rows["raw:not_null:ingestion_date"] == (1, "fail")
    assert all(status == "skipped" for cid, (_, status) in rows.items() if not cid.startswith("raw:"))
    assert "silver" not in built
    report, built = jobs.build_warehouse(spark, ws, gate=False)
    assert "fact" in built and report.count() == 23


def test_inventory_lists_published_files(spark, ws, tmp_path):
    jobs.build_lake(spark, ws, gate=False)
    listed = {r.path.removeprefix("file:"): r.size_bytes for r in inventory.list_files(spark, ws.gold).collect()}
    walked = [os.path.join(folder, name) for folder, _, names in os.walk(ws.gold) for name in names]
    assert listed == {path: os.path.getsize(path) for path in walked} and listed
    assert inventory.list_files(spark, str(tmp_path / "absent")).count() == 0


def test_a_backfill_that_meets_a_malformed_object_changes_nothing(spark):
    """Station A has a new answer; B keeps an object that was cut off, made up for this test."""
    day, text = dt.date(2024, 5, 1), '{"results": [{"date": "2024-05-01T00:00:00", "datatype": "TMAX", "value": %d}]}'
    ws = jobs.new_workspace(spark, "malformed-kept")
    objects = [("A", day, dt.datetime(2024, 5, 2), text % 1), ("B", day, dt.datetime(2024, 5, 2), '{"results": [')]
    jobs.seed_store(spark, ws, spark.createDataFrame(objects, schemas.BRONZE_OBJECTS))
    jobs.seed_raw(spark, ws, spark.createDataFrame([("A", day, "TMAX", None, day)], schemas.RAW_READINGS))
    answers = spark.createDataFrame([("A", day, day, 1, 200, text % 2, dt.datetime(2024, 5, 3))], schemas.API_RESPONSES)
    stations = spark.createDataFrame([("A",), ("B",)], "station_id string")
    before = jobs.read_store(spark, ws).collect(), jobs.read_raw(spark, ws).collect()
    with pytest.raises(jobs.InvalidObjects, match="station_id=B"):
        jobs.backfill_warehouse(spark, ws, stations, answers, day, day)
    assert (jobs.read_store(spark, ws).collect(), jobs.read_raw(spark, ws).collect()) == before

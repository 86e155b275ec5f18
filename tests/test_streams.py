"""Streaming jobs fed in several batches and shuffled order."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from stationlake import schemas
from stationlake.operators import marts, requests, staging
from stationlake.plans import streams as plans
from stationlake.sinks.partitions import DatePartitionedTable
from stationlake.sources import bronze
from stationlake.sources import tables as src
from stationlake.streaming import answers as answer_stream
from stationlake.streaming import jobs as streams
from tests import helpers


def made_up_readings(n=400, seed=3):
    """Random readings with revisions, ties, nulls, bound breaches and repeats."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        station = rnd.choice(["A", "B", "C"])
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(6))
        datatype = rnd.choice(["TMAX", "TMIN", "PRCP", None])
        value = rnd.choice([None, Decimal(rnd.randrange(-20, 40)), Decimal(rnd.choice([701, -9999, 700]))])
        ingested = rnd.choice([None, day + dt.timedelta(days=rnd.randrange(0, 10))])
        rows.append((station, rnd.choice([day, None]) if rnd.random() < 0.05 else day, datatype, value, ingested))
    rows += rows[:20]
    rnd.shuffle(rows)
    return rows


def write_batches(spark, rows, schema, folder, batches=4):
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + batches - 1) // batches
    for i in range(batches):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
        for name in os.listdir(os.path.join(folder, f"batch{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"batch{i}", name), os.path.join(folder, f"part{i}.parquet"))


def test_silver_upsert_equals_batch_silver(spark, tmp_path):
    rows = made_up_readings()
    write_batches(spark, rows, schemas.RAW_READINGS, str(tmp_path / "in"))
    source = streams.read_stream(spark, str(tmp_path / "in"), schemas.RAW_READINGS, "part*.parquet", max_files_per_trigger=1)
    got = streams.stream_silver_upsert(spark, source, str(tmp_path / "out"))
    want = staging.silver_warehouse(spark.createDataFrame(rows, schemas.RAW_READINGS))
    assert helpers.spark_rows(got) == helpers.spark_rows(want)


def test_a_batch_computes_each_latest_version_once(spark, tmp_path, monkeypatch):
    state = streams.silver_state_table(str(tmp_path))
    batch = spark.createDataFrame(made_up_readings(n=300, seed=3), schemas.RAW_READINGS).repartition(4)
    counters = helpers.count_results(monkeypatch, staging, "latest_versions")
    streams.merge_silver_batch(spark, state, batch)
    assert [c.value for c in counters] == [state.read(spark).count()]


def test_late_alerts_keep_every_late_row(spark, tmp_path):
    rows = made_up_readings(seed=5)
    write_batches(spark, rows, schemas.RAW_READINGS, str(tmp_path / "in"), batches=3)
    source = streams.read_stream(spark, str(tmp_path / "in"), schemas.RAW_READINGS, "part*.parquet", max_files_per_trigger=1)
    got = streams.stream_late_reading_alerts(spark, source, str(tmp_path / "out"))
    expected = sum(1 for r in rows if r[1] and r[4] and (r[4] - r[1]).days > 3)
    assert got.count() == expected


def test_watermark_drops_readings_of_finalised_days(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    first = [("A", day + dt.timedelta(days=i), "TMAX", Decimal(1), day) for i in range(10)]
    late = [("A", day, "TMAX", Decimal(2), day)]
    folder = str(tmp_path / "in")
    write_batches(spark, first, schemas.RAW_READINGS, folder, batches=1)
    source = streams.read_stream(spark, folder, schemas.RAW_READINGS, "part*.parquet", max_files_per_trigger=1)
    counts = streams.daily_counts_with_watermark(source, "2 days")
    out = str(tmp_path / "out")
    writer = (
        counts.writeStream.format("parquet").option("path", out + "/counts")
        .option("checkpointLocation", out + "/ck").outputMode("append")
    )
    streams.run_to_completion(writer)
    spark.createDataFrame(late, schemas.RAW_READINGS).coalesce(1).write.parquet(folder + "/late")
    for name in os.listdir(folder + "/late"):
        if name.endswith(".parquet"):
            os.rename(os.path.join(folder, "late", name), os.path.join(folder, "part9.parquet"))
    streams.run_to_completion(writer)
    got = {r.observation_date: r.readings for r in spark.read.parquet(out + "/counts").collect()}
    assert got[day] == 1
    assert day + dt.timedelta(days=9) not in got


def test_bronze_stream_retracts_rewritten_objects(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 2, 6, 0)
    key_day = dt.date(2024, 1, 1)

    def body(v):
        return '{"results": [{"date": "2024-01-01T00:00:00", "datatype": "TMAX", "value": %s}]}' % v

    writes = [
        ("A", key_day, t0, body(1)),
        ("A", key_day, t0 + dt.timedelta(hours=5), body(2)),
        ("A", key_day, t0 + dt.timedelta(hours=5), body(2)),
        ("B", key_day, t0, body(3)),
        ("B", key_day, t0 - dt.timedelta(hours=1), body(4)),
        ("C", key_day, t0, "{}"),
    ]
    rnd = random.Random(11)
    rnd.shuffle(writes)
    write_batches(spark, writes, schemas.BRONZE_OBJECTS, str(tmp_path / "in"), batches=3)
    source = streams.read_stream(spark, str(tmp_path / "in"), schemas.BRONZE_OBJECTS, "part*.parquet", max_files_per_trigger=1)
    got = streams.stream_bronze_to_silver_lake(spark, source, str(tmp_path / "out"))
    want = staging.silver_lake(bronze.current_objects(spark.createDataFrame(writes, schemas.BRONZE_OBJECTS)))
    assert helpers.spark_rows(got) == helpers.spark_rows(want)
    assert sorted(float(r.value) for r in got.collect()) == [2.0, 3.0]


def test_late_alerts_read_a_table_held_as_a_folder(spark, tables, tmp_path):
    src.raw_readings(spark, tables).repartition(3).write.parquet(str(tmp_path / "raw_readings.parquet"))
    from_folder = plans.stream_late_reading_alerts(spark, str(tmp_path))
    assert from_folder.count() == plans.stream_late_reading_alerts(spark, tables).count() > 0


def stopping_replacements(monkeypatch, after):
    """Let a number of table replacements pass, then fail every further one before it is published."""
    publish, left = DatePartitionedTable._publish, [after]

    def limited(self, spark):
        left[0] -= 1
        if left[0] < 0:
            raise RuntimeError("stopped")
        publish(self, spark)

    monkeypatch.setattr(DatePartitionedTable, "_publish", limited)


def run_stopped_then_again(spark, monkeypatch, run, folder, schema, after):
    def source():
        return streams.read_stream(spark, folder, schema, "part*.parquet", max_files_per_trigger=1)

    with monkeypatch.context() as patched:
        stopping_replacements(patched, after)
        with pytest.raises(StreamingQueryException):
            run(spark, source(), folder + "-out", "day")
    return run(spark, source(), folder + "-out", "day")


def test_silver_stream_stopped_in_a_batch_resumes_without_loss_or_repeats(spark, tmp_path, monkeypatch):
    rows = made_up_readings(n=120, seed=8)
    folder = str(tmp_path / "in")
    write_batches(spark, rows, schemas.RAW_READINGS, folder, batches=3)
    got = run_stopped_then_again(spark, monkeypatch, streams.stream_silver_upsert, folder, schemas.RAW_READINGS, after=1)
    want = staging.silver_warehouse(spark.createDataFrame(rows, schemas.RAW_READINGS))
    assert helpers.spark_rows(got) == helpers.spark_rows(want)


def test_bronze_stream_stopped_between_its_two_tables_resumes_without_loss_or_repeats(spark, tmp_path, monkeypatch):
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    text = '{"results": [{"date": "2024-01-01T00:00:00", "datatype": "TMAX", "value": %s}]}'
    writes = [(s, day, at + dt.timedelta(hours=h), text % h) for h in range(3) for s in ("A", "B")]
    folder = str(tmp_path / "in")
    write_batches(spark, writes, schemas.BRONZE_OBJECTS, folder, batches=3)
    # two replacements belong to the first batch, and the next one to the second batch's objects
    got = run_stopped_then_again(
        spark, monkeypatch, streams.stream_bronze_to_silver_lake, folder, schemas.BRONZE_OBJECTS, after=3
    )
    assert sorted((r.station_id, float(r.value)) for r in got.collect()) == [("A", 2.0), ("B", 2.0)]


def made_up_answers():
    """Invented API answers: retries, failures, copies, and revisions that drop or add readings of other days."""
    rnd = random.Random(11)
    rows = []
    for station in ("A", "B", " A"):
        for day in (dt.date(2024, 1, 30) + dt.timedelta(days=i) for i in range(4)):
            for later in range(3):
                for attempt in range(1, rnd.randrange(2, 6)):
                    records = [
                        f'{{"date": "{day - dt.timedelta(days=rnd.randrange(3))}T00:00:00", "datatype": "{rnd.choice(["TMAX", "PRCP", "WT01"])}",'
                        f' "value": {rnd.choice(["null", rnd.randrange(40), 900])}}}'
                        for _ in range(rnd.randrange(4))
                    ]
                    text = rnd.choice(['{"results": [' + ", ".join(records) + "]}"] * 4 + ["{}", '{"results": [', None])
                    rows.append((station, day, day + dt.timedelta(days=later), attempt, rnd.choice([200, 200, 503, None]), text, dt.datetime(2024, 2, 9)))
    rows += rows[:9]
    rnd.shuffle(rows)
    return rows


def fact_of_answers(spark, rows):
    """The fact built at once: each station-day's payload of its latest run with a success."""
    ok = requests.first_successes(spark.createDataFrame(rows, schemas.API_RESPONSES)).collect()
    latest = {}
    for r in sorted(ok, key=lambda r: r.requested_on):
        latest[r.station_id, r.target_date] = (r.station_id, r.target_date, dt.datetime(2024, 1, 1), r._ok_body)
    objects = spark.createDataFrame(list(latest.values()), schemas.BRONZE_OBJECTS)
    return marts.fact_wide(staging.silver_warehouse(staging.flatten_to_raw(objects)))


@pytest.mark.parametrize("after", [None, 3, 4, 5])
def test_fact_from_streamed_answers_equals_one_build(spark, tmp_path, monkeypatch, after):
    """Also when the second batch stops before its fact, its readings or its payloads are replaced."""
    rows, folder = made_up_answers(), str(tmp_path / "in")
    write_batches(spark, rows, schemas.API_RESPONSES, folder, batches=3 if after else 1)
    run = answer_stream.stream_answers_to_fact_wide
    if after:
        got = run_stopped_then_again(spark, monkeypatch, run, folder, schemas.API_RESPONSES, after)
    else:
        got = run(spark, streams.read_stream(spark, folder, schemas.API_RESPONSES, "part*.parquet"), folder + "-out")
    assert helpers.spark_rows(got) == helpers.spark_rows(fact_of_answers(spark, rows))

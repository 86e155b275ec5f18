"""Month-partitioned tables: layout of writes and exact round trips."""

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import pytest

from stationlake import schemas
from stationlake.plans import jobs
from stationlake.sinks.partitions import DatePartitionedTable


def _rows(n_stations, days, month=dt.date(2024, 1, 1)):
    return [
        (f"S{s:03d}", month + dt.timedelta(days=d % 28), "TMAX", Decimal(d), month + dt.timedelta(days=d % 28))
        for s in range(n_stations)
        for d in range(days)
    ]


def test_a_busy_month_is_written_by_several_tasks(spark):
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = _rows(40, 200) + [("S000", dt.date(2024, 2, 1), "TMIN", None, dt.date(2024, 2, 1))]
        df = spark.createDataFrame(rows, schemas.RAW_READINGS)
        table = DatePartitionedTable(
            os.path.join(jobs.new_workspace(spark, "layout").root, "raw"), schemas.RAW_READINGS, "ingestion_date"
        )
        table.replace_all(df)
        busy = glob.glob(os.path.join(table.path, "ingestion_date_month=2024-01-01", "*.parquet"))
        quiet = glob.glob(os.path.join(table.path, "ingestion_date_month=2024-02-01", "*.parquet"))
        assert len(busy) > 1
        assert len(quiet) == 1
        assert Counter(tuple(r) for r in table.read(spark).collect()) == Counter(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)


def test_null_dates_round_trip_in_their_own_partition(spark):
    rows = [
        ("S1", dt.date(2024, 1, 2), "TMAX", Decimal("1.5"), None),
        ("S1", dt.date(2024, 1, 2), "TMAX", Decimal("1.5"), None),
        ("S2", None, None, None, dt.date(1970, 1, 1)),
    ]
    df = spark.createDataFrame(rows, schemas.RAW_READINGS)
    table = DatePartitionedTable(
        os.path.join(jobs.new_workspace(spark, "nulls").root, "raw"), schemas.RAW_READINGS, "ingestion_date"
    )
    table.replace_all(df)
    assert Counter(tuple(r) for r in table.read(spark).collect()) == Counter(rows)
    assert Counter(tuple(r) for r in table.read_partitions(spark, [None]).collect()) == Counter(rows[:2])


@pytest.mark.parametrize("unit", ["month", "day"])
def test_keyed_replacement_is_the_same_by_month_or_by_day(spark, unit):
    d1, d2, d3 = dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    rows = [
        ("S1", d1, "TMAX", Decimal(1), d1),
        ("S1", d1, "TMAX", Decimal(1), d1),
        ("S2", d1, "TMAX", Decimal(2), d1),
        ("S1", d2, "TMIN", Decimal(3), d2),
        ("S2", d3, "PRCP", Decimal(4), d3),
        ("S2", None, None, None, None),
    ]
    table = DatePartitionedTable(
        os.path.join(jobs.new_workspace(spark, f"units-{unit}").root, "raw"),
        schemas.RAW_READINGS, "ingestion_date", unit,
    )
    table.replace_all(spark.createDataFrame(rows, schemas.RAW_READINGS))
    key = ["station_id", "ingestion_date"]
    touched = spark.createDataFrame([("S1", d1), ("S2", d3), ("S2", None)], "station_id string, ingestion_date date")
    new = [("S1", d1, "SNOW", Decimal(5), d1)]
    table.replace_keyed_rows(spark, key, touched, spark.createDataFrame(new, schemas.RAW_READINGS))
    gone = {("S1", d1), ("S2", d3), ("S2", None)}
    want = Counter([r for r in rows if (r[0], r[4]) not in gone] + new)
    assert Counter(tuple(r) for r in table.read(spark).collect()) == want
    assert Counter(tuple(r) for r in table.read_dates(spark, [d1, None]).collect()) == Counter(
        [r for r in want.elements() if r[4] in (d1, None)]
    )
    folders = {os.path.basename(f) for f in glob.glob(os.path.join(table.path, "ingestion_date_*"))}
    if unit == "day":
        assert "ingestion_date_day=2024-01-30" in folders and "ingestion_date_day=2024-01-31" in folders
    else:
        assert "ingestion_date_month=2024-01-01" in folders


@pytest.mark.parametrize("step", ["_write", "_publish", "_clear", "_forget_prepared"])
def test_a_stopped_replacement_is_finished_or_repeated(spark, monkeypatch, step):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 2, 1)
    rows = [("S1", d1, "TMAX", Decimal(1), d1), ("S2", d2, "TMAX", Decimal(2), d2), ("S1", d3, "TMAX", Decimal(3), d3)]
    table = DatePartitionedTable(
        os.path.join(jobs.new_workspace(spark, "stopped").root, "raw"), schemas.RAW_READINGS, "ingestion_date"
    )

    def replace(value):
        touched = spark.createDataFrame([("S1", d1), ("S1", d3)], "station_id string, ingestion_date date")
        new = [("S1", d1, "TMIN", Decimal(value), d1)]
        table.replace_keyed_rows(spark, ["station_id", "ingestion_date"], touched, spark.createDataFrame(new, schemas.RAW_READINGS))

    def contents():
        return Counter(tuple(r) for r in table.read(spark).collect())

    def stop(*_):
        raise KeyboardInterrupt

    table.replace_all(spark.createDataFrame(rows, schemas.RAW_READINGS))
    with monkeypatch.context() as patched:
        patched.setattr(DatePartitionedTable, step, stop)
        with pytest.raises(KeyboardInterrupt):
            replace(7)
    if step in ("_write", "_publish"):
        assert contents() == Counter(rows)
    if step != "_write":
        table.ensure(spark)
        assert contents() == Counter([rows[1], ("S1", d1, "TMIN", Decimal(7), d1)])
    for value in (8, 8, 9):  # the emptied February partition stays empty
        replace(value)
        assert contents() == Counter([rows[1], ("S1", d1, "TMIN", Decimal(value), d1)])


def test_a_partition_lost_while_publishing_comes_back(spark, monkeypatch):
    """Between removing old files and moving new ones in, a partition can be missing."""
    rows = _rows(2, 3)
    table = DatePartitionedTable(
        os.path.join(jobs.new_workspace(spark, "lost").root, "raw"), schemas.RAW_READINGS, "ingestion_date"
    )
    table.replace_all(spark.createDataFrame(rows, schemas.RAW_READINGS))
    touched = spark.createDataFrame([("S000", rows[0][4])], "station_id string, ingestion_date date")
    new = spark.createDataFrame([], schemas.RAW_READINGS)
    with monkeypatch.context() as patched:
        patched.setattr(DatePartitionedTable, "_publish", lambda *_: None)
        table.replace_keyed_rows(spark, ["station_id", "ingestion_date"], touched, new)
    table._clear(spark, dt.date(2024, 1, 1))
    assert table.read(spark).count() == 0
    table.replace_keyed_rows(spark, ["station_id", "ingestion_date"], touched, new)
    assert Counter(tuple(r) for r in table.read(spark).collect()) == Counter(rows[1:])


def test_replacing_everything_drops_an_unfinished_copy(spark, monkeypatch):
    rows = _rows(2, 3)
    table = DatePartitionedTable(
        os.path.join(jobs.new_workspace(spark, "dropped").root, "raw"), schemas.RAW_READINGS, "ingestion_date"
    )
    table.ensure(spark)
    keyed = spark.createDataFrame(rows, schemas.RAW_READINGS)
    with monkeypatch.context() as patched:
        patched.setattr(DatePartitionedTable, "_publish", lambda *_: None)
        table.replace_keyed_rows(spark, ["station_id", "ingestion_date"], keyed, keyed)
    table.replace_all(keyed.limit(0))
    table.ensure(spark)
    assert table.read(spark).count() == 0

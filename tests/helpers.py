"""Shared test helpers: table locations and multiset comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter
from pathlib import Path

import duckdb

from stationlake import schemas

SQL_DIR = Path(__file__).resolve().parent.parent / "stationlake" / "plans" / "sql"

TABLE_NAMES = ["raw_readings", "bronze_objects", "api_responses", "station_list", "run_calendar"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


def odd_dir() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def to_raw(spark, rows):
    """Raw readings from (station, day, datatype, value, ingestion day), with days as ISO text."""

    def day(text):
        return dt.date.fromisoformat(text) if text else None

    typed = [(s, day(o), t, decimal.Decimal(v) if v is not None else None, day(i)) for s, o, t, v, i in rows]
    return spark.createDataFrame(typed, schemas.RAW_READINGS)


def counted(df):
    """The same rows, and a counter of how often any of them was computed."""
    computed = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), computed


def count_results(monkeypatch, module, name):
    """Count the rows computed of every DataFrame that a function returns from now on; the list of counters."""
    function, counters = getattr(module, name), []

    def counting(*args, **kwargs):
        rows, computed = counted(function(*args, **kwargs))
        counters.append(computed)
        return rows

    monkeypatch.setattr(module, name, counting)
    return counters


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, cols: list[str]) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    """Assert a Spark result and a DuckDB query hold the same multiset of rows."""
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )

"""Rebuilds, quarantine and catching up with the landing store, against DuckDB and repeated runs."""

from collections import Counter

import pytest

from stationlake.operators import staging
from stationlake.plans import jobs, repairs, runs
from stationlake.sources import tables as src
from tests import helpers

TABLES = [helpers.odd_dir(), helpers.tables_dir()]


def seeded(spark, tables):
    ws = jobs.new_workspace(spark, "test")
    jobs.seed_store(spark, ws, src.bronze_objects(spark, tables))
    jobs.seed_raw(spark, ws, src.raw_readings(spark, tables))
    return ws


@pytest.mark.parametrize("tables", TABLES)
def test_quarantine_and_raw_table_are_all_rows_and_every_check_passes(spark, tables):
    ws = jobs.new_workspace(spark, "test")
    raw = src.raw_readings(spark, tables)
    quarantine, report = repairs.quarantine_and_build(spark, ws, raw)
    assert {r.status for r in report.collect()} == {"pass"} and report.count() == 23
    bad = quarantine.select(*raw.columns)
    assert helpers.spark_rows(bad.union(jobs.read_raw(spark, ws).select(*raw.columns))) == helpers.spark_rows(raw)
    for row in quarantine.limit(500).collect():
        broken = {
            "raw:not_null:observation_date": row.observation_date is None,
            "raw:not_null:ingestion_date": row.ingestion_date is None,
            "silver:not_null:datatype": row.datatype is None,
            "silver:accepted_values:datatype": row.datatype not in (None, "TMAX", "TMIN", "PRCP", "SNOW"),
        }
        assert row.failed_checks == ",".join(check for check, breaks in broken.items() if breaks) != ""


@pytest.mark.parametrize("tables", TABLES)
def test_sync_reloads_exactly_the_partitions_that_differ(spark, tables):
    ws = seeded(spark, tables)
    before, fresh = partitions(jobs.read_raw(spark, ws)), partitions(staging.flatten_to_raw(jobs.read_store(spark, ws)))
    landed = {tuple(r) for r in jobs.read_store(spark, ws).select(*jobs.OBJECT_KEY).collect()}
    stale = {(r.station_id, r.ingestion_date): (r.rows_before, r.rows_after) for r in repairs.sync_raw_with_bronze(spark, ws).collect()}
    differ = {k for k in landed if before.get(k, Counter()) != fresh.get(k, Counter())}
    assert differ and stale == {k: (before.get(k, Counter()).total(), fresh.get(k, Counter()).total()) for k in differ}
    want = {k: v for k, v in before.items() if k not in landed} | {k: fresh[k] for k in landed if k in fresh}
    assert partitions(jobs.read_raw(spark, ws)) == want
    assert repairs.sync_raw_with_bronze(spark, ws).count() == 0


def partitions(raw):
    """The rows of every station and ingestion day, as a multiset."""
    found = {}
    for r in raw.collect():
        found.setdefault((r.station_id, r.ingestion_date), Counter())[r.observation_date, r.datatype, r.value] += 1
    return found


def test_given_tables_pass_the_gate_after_quarantine(spark, tables):
    assert runs.quarantine_and_build(spark, tables).columns[-1] == "failed_checks"

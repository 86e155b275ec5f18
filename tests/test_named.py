"""Relations by name: live silver views, and tables that a new publication replaces."""

import datetime as dt

import pytest
from stationlake.operators import staging
from stationlake.plans import jobs, models, named, runs
from stationlake.sources import bronze
from stationlake.sources import tables as src
from tests import helpers

RELATIONS = {"observations", "stg_observations", "dim_station", "dim_date", "fct_observations"}


def test_live_warehouse_view_equals_silver_of_the_loaded_table(spark, tables):
    got = runs.live_silver_warehouse(spark, tables)
    ws = runs._workspace(spark, tables, "expected", raw=True)
    jobs.load_raw(spark, ws, runs._configured(spark, tables), runs.last_fully_landed_day(spark, tables))
    want = staging.silver_warehouse(jobs.read_raw(spark, ws))
    assert got.schema.simpleString() == want.schema.simpleString()
    assert helpers.spark_rows(got) == helpers.spark_rows(want)
    before = staging.silver_warehouse(src.raw_readings(spark, tables))
    assert helpers.spark_rows(got) != helpers.spark_rows(before)


def test_live_lake_view_equals_silver_of_the_refreshed_store(spark, tables):
    got = runs.live_silver_lake(spark, tables)
    ws = runs._workspace(spark, tables, "expected")
    jobs.refresh_bronze(spark, ws, runs._configured(spark, tables), src.api_responses(spark, tables), runs.FIRST_RUN)
    want = staging.silver_lake(jobs.read_store(spark, ws))
    assert got.schema.simpleString() == want.schema.simpleString()
    assert helpers.spark_rows(got) == helpers.spark_rows(want)
    before = staging.silver_lake(bronze.current_objects(src.bronze_objects(spark, tables)))
    assert helpers.spark_rows(got) != helpers.spark_rows(before)


def test_nine_relations_answer_by_name_and_are_replaced(spark, tables):
    rows = {(r.variant, r.relation): r for r in runs.publish_named_marts(spark, tables).collect()}
    assert set(rows) == {(v, r) for v in ("warehouse", "lake") for r in RELATIONS} - {("lake", "observations")}
    assert {r for (_, r), row in rows.items() if row.kind == "view"} == {"stg_observations"}
    assert helpers.spark_rows(spark.sql("SELECT * FROM warehouse.fct_observations")) == helpers.spark_rows(models.fact_wide(spark, tables))
    assert helpers.spark_rows(spark.sql("SELECT * FROM lake.fct_observations")) == helpers.spark_rows(models.fact_long(spark, tables))
    assert spark.table(named.RAW).count() == src.raw_readings(spark, tables).count()

    again = named.publish_marts(spark, jobs.new_workspace(spark, "nothing"))
    assert {(r.variant, r.relation): r.row_count for r in again.collect() if r.relation != "dim_date"} == {k: 0 for k in rows if k[1] != "dim_date"}

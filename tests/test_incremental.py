"""Merging a load into the published fact equals building it anew."""

import pytest

from stationlake import schemas
from stationlake.operators import marts, staging
from stationlake.plans import incremental, jobs, runs
from stationlake.sources import tables as src
from tests import helpers
from tests.test_streams import made_up_readings


@pytest.mark.parametrize("tables", [helpers.odd_dir(), helpers.tables_dir()])
def test_merged_fact_equals_a_full_build(spark, tables):
    ws = jobs.new_workspace(spark, "test")
    jobs.seed_store(spark, ws, src.bronze_objects(spark, tables))
    jobs.seed_raw(spark, ws, src.raw_readings(spark, tables))
    incremental.publish_fact(spark, ws)
    before = rows(ws.maintained_fact.read(spark))
    # stations with an object on the day; the others would stop the load
    day = runs.last_fully_landed_day(spark, tables)
    landed = jobs.read_store(spark, ws).where(f"ingestion_date = date'{day}'").select("station_id").distinct()
    changes = incremental.load_and_merge(spark, ws, landed, [day]).collect()

    silver = staging.silver_warehouse(jobs.read_raw(spark, ws))
    after = ws.maintained_fact.read(spark)
    assert helpers.spark_rows(after) == helpers.spark_rows(marts.fact_wide(silver))
    for name, model in [("dim_station", marts.dim_station(silver)), ("dim_date", marts.dim_date(silver, padded_names=True))]:
        assert helpers.spark_rows(spark.read.parquet(ws.warehouse(name)).select(*model.columns)) == helpers.spark_rows(model)
    after = rows(after)
    want = {k: ("inserted" if k not in before else "deleted" if k not in after else "updated", after.get(k, (None,) * 4))
            for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert want and {tuple(c[:2]): (c.change, tuple(c[3:])) for c in changes} == want
    assert incremental.load_and_merge(spark, ws, landed, [day]).count() == 0


def test_publishing_computes_each_fact_row_once(spark, monkeypatch):
    ws = jobs.new_workspace(spark, "once")
    jobs.seed_raw(spark, ws, spark.createDataFrame(made_up_readings(), schemas.RAW_READINGS))
    counters = helpers.count_results(monkeypatch, marts, "fact_wide")
    incremental.publish_fact(spark, ws)
    assert [c.value for c in counters] == [ws.maintained_fact.read(spark).count()]


def rows(fact):
    return {(r.station_id, r.observation_date): tuple(r[m] for m in incremental.MEASURES) for r in fact.collect()}

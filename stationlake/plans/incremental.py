"""Keeping the published wide fact up to date without rebuilding it.

The fact is held as a table of its own that can replace single station-days.
After a load, only station-days with a reading in the replaced raw partitions,
before or after, can differ; silver is resolved again for those alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import marts, staging
from stationlake.plans import jobs
from stationlake.sinks import tables as sink

STATION_DAY = ["station_id", "observation_date"]
MEASURES = [name for _, name in marts.WIDE_MEASURES]


def publish_fact(spark: SparkSession, ws: jobs.Workspace) -> None:
    """Build the maintained fact and both dimensions in full from the raw table."""
    silver = staging.silver_warehouse(jobs.read_raw(spark, ws), deal=ws.maintained_fact.arrange)
    ws.maintained_fact.replace_all(marts.fact_wide(silver), arranged=True)
    _publish_dimensions(spark, ws)


def _publish_dimensions(spark: SparkSession, ws: jobs.Workspace) -> None:
    """Every station and day of silver has a fact row, so the dimensions follow from the fact."""
    fact = ws.maintained_fact.read(spark)
    sink.replace_table(marts.dim_station(fact), ws.warehouse("dim_station"))
    sink.replace_table(marts.dim_date(fact, padded_names=True), ws.warehouse("dim_date"))


def _same_station_day(left: DataFrame, right: DataFrame):
    """Join condition on station and day, a null day being a value of its own."""
    return (left["station_id"] == right["station_id"]) & left["observation_date"].eqNullSafe(right["observation_date"])


def load_and_merge(spark: SparkSession, ws: jobs.Workspace, configured: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Load the raw partitions of ``days`` and merge what changed into the maintained fact.

    Returns the changed station-days: ``change`` is inserted, updated or deleted,
    with the new measures (null for deleted).  The same load again changes nothing.
    """
    ws.raw.ensure(spark)
    ws.maintained_fact.ensure(spark)
    replaced = ws.raw.read_dates(spark, days).join(configured, "station_id", "left_semi").select(*STATION_DAY)
    before = jobs.stage(spark, replaced.distinct(), "loaded-before")
    jobs.load_partitions(spark, ws, configured, days)
    after = ws.raw.read_dates(spark, days).join(configured, "station_id", "left_semi").select(*STATION_DAY)
    touched = jobs.stage(spark, before.union(after).distinct(), "touched-days")

    raw, fact = jobs.read_raw(spark, ws), ws.maintained_fact.read(spark)
    new = marts.fact_wide(staging.silver_warehouse(raw.join(touched, _same_station_day(raw, touched), "left_semi")))
    old = fact.join(touched, _same_station_day(fact, touched), "left_semi")
    old = old.select(*STATION_DAY, F.struct(*MEASURES).alias("old"))
    new = new.select(*STATION_DAY, F.struct(*new.columns).alias("new"))
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*STATION_DAY).agg(
        F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new")
    )
    change = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(~F.col("old").eqNullSafe(F.struct(*[F.col(f"new.{m}").alias(m) for m in MEASURES])), "updated")
    )
    changes = jobs.stage(spark, both.withColumn("change", change).where("change is not null"), "fact-changes")
    ws.maintained_fact.replace_keyed_rows(spark, STATION_DAY, changes, changes.where("new is not null").select("new.*"))
    _publish_dimensions(spark, ws)
    return changes.select(*STATION_DAY, "change", *[F.col(f"new.{m}").alias(m) for m in MEASURES])

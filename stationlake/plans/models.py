"""Silver, dimension and fact models built from the input tables.

Each function takes a session and the folder holding the input tables and
returns the model as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.keys import object_key
from stationlake.operators import marts, staging
from stationlake.plans.jobs import Workspace, new_workspace
from stationlake.sinks import tables as sink
from stationlake.sinks.workspace import new_scratch
from stationlake.sources import bronze
from stationlake.sources import tables as src


def _silver_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.silver_warehouse(src.raw_readings(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.current_objects(src.bronze_objects(spark, tables_dir))


def _silver_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.silver_lake(_current(spark, tables_dir))


def silver_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trusted reading per station, day and datatype from the raw table."""
    return _silver_warehouse(spark, tables_dir)


def latest_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest ingested version of each raw reading and how many versions it had."""
    return staging.latest_versions(staging.by_station_day(src.raw_readings(spark, tables_dir)), keep_count=True)


def dim_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse station dimension: stations surviving silver, with keys."""
    return marts.dim_station(_silver_warehouse(spark, tables_dir))


def dim_date_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse calendar dimension with names padded to nine characters."""
    return marts.dim_date(_silver_warehouse(spark, tables_dir), padded_names=True)


def fact_wide(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Wide daily fact, written as a fully replaced table and read back.

    It replaces the fact of the given workspace, or goes to a new one.
    """
    ws = ws or new_workspace(spark, "fact-wide")
    return sink.replace_table(marts.fact_wide(_silver_warehouse(spark, tables_dir)), ws.warehouse("fact_observations"))


def fact_wide_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide daily fact as a lazy DataFrame, for reports built on top of it."""
    return marts.fact_wide(_silver_warehouse(spark, tables_dir))


def current_bronze_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The object each landed key currently holds, with its version count."""
    log = src.bronze_objects(spark, tables_dir)
    return bronze.object_versions(log).select(
        "station_id",
        "ingestion_date",
        object_key("station_id", "ingestion_date").alias("object_key"),
        "written_at",
        "body",
        "versions",
    )


def flatten_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-table rows from every current landed object."""
    return staging.flatten_to_raw(_current(spark, tables_dir))


def silver_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record flattened and typed, with no cleaning."""
    return _silver_lake(spark, tables_dir)


def dim_station_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake station dimension: stations with at least one landed record."""
    return marts.dim_station(_silver_lake(spark, tables_dir))


def dim_date_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake calendar dimension with unpadded names."""
    return marts.dim_date(_silver_lake(spark, tables_dir), padded_names=False)


def fact_long(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Long lake fact, published as a Parquet folder and read back.

    It replaces what the gold folder of the given workspace holds, or goes to a new one.
    """
    ws = ws or new_workspace(spark, "fact-long")
    return sink.replace_table(marts.fact_long(_silver_lake(spark, tables_dir)), ws.gold_fact)


def fact_long_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long fact with station id and date restored through its dimension keys.

    Lake silver is written once under the checkpoint folder and read back:
    the fact, both dimensions and the size checks before broadcasting them
    then scan typed Parquet instead of parsing every payload again.
    """
    silver = sink.replace_table(
        _silver_lake(spark, tables_dir), os.path.join(new_scratch(spark, "silver_lake"), "silver_lake")
    )
    fact = marts.fact_long(silver)
    return marts.resolve_fact_long(
        fact, marts.dim_station(silver), marts.dim_date(silver, padded_names=False)
    )



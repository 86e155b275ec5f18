"""Readers for the input tables, held as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named input table under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named table and project it onto its declared schema.

    Selecting the declared columns up front lets the Parquet scan prune every
    other column, and the casts are no-ops when the stored types already match.
    """
    schema = schemas.TABLES[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_readings")


def bronze_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_objects")


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def station_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_list")


def run_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_calendar")


def configured_stations(stations: DataFrame) -> DataFrame:
    """Distinct station ids with at least one enabled entry, as exact text.

    Ids are never trimmed or case-folded: a leading space or a different case
    names a different station.
    """
    return (
        stations.where(F.col("enabled") & F.col("station_id").isNotNull())
        .select("station_id")
        .distinct()
    )

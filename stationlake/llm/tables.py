"""Input tables and staged intermediate results of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.sinks.workspace import new_scratch
from stationlake.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor repeats only its own tasks.
    """
    path = new_scratch(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

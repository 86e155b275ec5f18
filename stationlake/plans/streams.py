"""Streaming queries over the input tables, run until the input is consumed.

Each function streams one input table's files, maintains its output under a
fresh folder of the shared checkpoint space, and returns the output read
back once everything available has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake import schemas
from stationlake.sinks.workspace import new_scratch
from stationlake.streaming import answers
from stationlake.streaming import jobs as streams

# A stream needs a pattern, not a plain path, to take a table held as one file or as a folder of parts.


def _raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.read_stream(spark, tables_dir, schemas.RAW_READINGS, "raw_readings.parque[t]")


def _bronze_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.read_stream(spark, tables_dir, schemas.BRONZE_OBJECTS, "bronze_objects.parque[t]")


def stream_late_reading_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for raw rows arriving beyond the refresh window."""
    return streams.stream_late_reading_alerts(spark, _raw_stream(spark, tables_dir), new_scratch(spark, "alerts"))


def stream_daily_counts_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per observation day, finalised by a lateness watermark."""
    return streams.stream_daily_counts(spark, _raw_stream(spark, tables_dir), new_scratch(spark, "counts"))


def stream_silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse silver maintained incrementally from streamed raw rows."""
    return streams.stream_silver_upsert(spark, _raw_stream(spark, tables_dir), new_scratch(spark, "silver-upsert"))


def stream_bronze_to_silver_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake silver maintained incrementally from streamed object writes."""
    return streams.stream_bronze_to_silver_lake(
        spark, _bronze_stream(spark, tables_dir), new_scratch(spark, "bronze-to-silver")
    )


def stream_answers_to_fact_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide fact maintained from the streamed answers of the readings API."""
    source = streams.read_stream(spark, tables_dir, schemas.API_RESPONSES, "api_responses.parque[t]")
    return answers.stream_answers_to_fact_wide(spark, source, new_scratch(spark, "answers-to-fact"))

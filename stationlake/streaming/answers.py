"""The wide fact kept up to date from a stream of readings API answers.

Three tables are maintained: the current payload of every station and requested
day, the raw readings of these payloads, and the fact.  Readings and fact are
split by observation date, so that a batch touches only the periods that its
payloads report on.

A payload replaces an earlier one if its run is later, or if it is an earlier
attempt of the same run.  That is a maximum, so order and batching of the
answers do not matter.  The payload table is written last: a batch that stopped
part way starts again from the payloads before it, and ends the same.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake import schemas
from stationlake.operators import marts, requests, staging
from stationlake.plans.jobs import stage
from stationlake.sinks.partitions import DatePartitionedTable
from stationlake.sources.bronze import OBJECT_KEY
from stationlake.streaming.jobs import each_batch, run_to_completion

STATION_DAY = ["station_id", "observation_date"]

PAYLOADS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("requested_on", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


@dataclass(frozen=True)
class AnswerTables:
    """The maintained tables under one folder."""

    root: str
    partition_unit: str = "month"

    def _table(self, name: str, schema: T.StructType, date_column: str) -> DatePartitionedTable:
        return DatePartitionedTable(os.path.join(self.root, name), schema, date_column, self.partition_unit)

    @property
    def payloads(self) -> DatePartitionedTable:
        return self._table("payloads", PAYLOADS, "ingestion_date")

    @property
    def readings(self) -> DatePartitionedTable:
        return self._table("readings", schemas.RAW_READINGS, "observation_date")

    @property
    def fact(self) -> DatePartitionedTable:
        return self._table("fact", schemas.FACT_WIDE, "observation_date")


def current_payloads(answers: DataFrame) -> DataFrame:
    """The payload that counts for each station and requested day."""
    newest = F.max(F.struct("requested_on", (-F.col("attempt")).alias("earliest"), "attempt", "body")).alias("newest")
    return answers.groupBy(*OBJECT_KEY).agg(newest).select(*OBJECT_KEY, "newest.requested_on", "newest.attempt", "newest.body")


def merge_answers(spark: SparkSession, tables: AnswerTables, batch: DataFrame) -> None:
    """Fold one batch of answers into the maintained tables."""
    usable = batch.where(F.col("attempt").between(1, requests.MAX_ATTEMPTS) & requests.attempt_ok())
    fresh = current_payloads(usable.withColumnRenamed("target_date", "ingestion_date"))
    fresh = stage(spark, fresh, "answers")
    days = [r[0] for r in fresh.select("ingestion_date").distinct().collect()]
    if not days:
        return
    stored = tables.payloads.read_dates(spark, days).join(fresh, OBJECT_KEY, "left_semi")
    merged = stage(spark, current_payloads(stored.unionByName(fresh)).join(stored, PAYLOADS.fieldNames(), "left_anti"), "payloads")

    replaced = staging.flatten_to_raw(stored.join(merged, OBJECT_KEY, "left_semi"))
    added = staging.flatten_to_raw(merged)
    touched = stage(spark, replaced.unionByName(added).select(*STATION_DAY).distinct(), "touched-days")
    period = F.col("observation_date")
    periods = [r[0] for r in touched.select(tables.readings.partition_of(period)).distinct().collect()]

    kept = tables.readings.read_partitions(spark, periods).join(merged, OBJECT_KEY, "left_anti")
    days = touched.select(F.col("station_id").alias("touched_station"), period.alias("touched_day"))
    same = (F.col("station_id") == F.col("touched_station")) & period.eqNullSafe(F.col("touched_day"))
    readings = stage(spark, kept.join(days, same, "left_semi").unionByName(added), "readings")
    tables.fact.replace_keyed_rows(spark, STATION_DAY, touched, marts.fact_wide(staging.silver_warehouse(readings)))
    tables.readings.replace_keyed_rows(spark, STATION_DAY, touched, readings)
    tables.payloads.replace_keyed_rows(spark, OBJECT_KEY, merged, merged)


def stream_answers_to_fact_wide(spark: SparkSession, source: DataFrame, out_dir: str, partition_unit: str = "month") -> DataFrame:
    """Maintain the wide fact from a stream of API answers; the fact after all of them.

    A stream that stopped goes on from its checkpoint in ``out_dir``.
    """
    tables = AnswerTables(out_dir, partition_unit)
    for table in (tables.payloads, tables.readings, tables.fact):
        table.ensure(spark)
    writer = source.writeStream.foreachBatch(each_batch(lambda batch: merge_answers(spark, tables, batch)))
    run_to_completion(writer.option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    return tables.fact.read(spark)

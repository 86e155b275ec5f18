"""Structured Streaming jobs over the raw table and the landing log.

Sources are Parquet folders read as file streams, so new files are picked up
as they land.  Every query checkpoints its progress under the shared
checkpoint folder: a restart resumes from the last committed batch, and the
sinks either commit exactly once (the file sink's log) or are idempotent
merges (``foreachBatch`` upserts that take a per-key maximum, so replaying a
batch after a failure changes nothing).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake import schemas
from stationlake.functions import dates as D
from stationlake.operators import staging
from stationlake.operators.audits import REFRESH_LOOKBACK_DAYS
from stationlake.sinks.partitions import DatePartitionedTable
from stationlake.sources import bronze

# How long a day's count stays open for late readings.
COUNT_LATENESS = "3 days"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over what matches ``pattern`` in ``folder``: single files, or folders of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, pattern))


def each_batch(fn):
    """Wrap a batch function so that its input is cached while it runs.

    A merge reads its batch several times; caching keeps those reads from
    rescanning the source files (a lost cached block is simply recomputed).
    """

    def run(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch)
        finally:
            batch.unpersist()

    return run


def run_to_completion(writer) -> None:
    """Process everything available now, in as many batches as the source yields."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Late reading alerts: a stateless filter into an exactly-once file sink.

def late_reading_alerts(readings: DataFrame, lookback_days: int = REFRESH_LOOKBACK_DAYS) -> DataFrame:
    """One alert per raw row arriving more than ``lookback_days`` after its day."""
    lag = D.days_between("ingestion_date", "observation_date")
    return readings.where(lag > lookback_days).select(
        "station_id", "observation_date", "datatype", "ingestion_date", lag.cast("int").alias("lag_days")
    )


def stream_late_reading_alerts(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Write alerts for a raw-row stream to ``out_dir`` and return them read back."""
    alerts = late_reading_alerts(source)
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "alerts"))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .outputMode("append")
    )
    run_to_completion(writer)
    return spark.read.schema(alerts.schema).parquet(os.path.join(out_dir, "alerts"))


# Daily counts finalised by a watermark.

def daily_counts_with_watermark(readings: DataFrame, lateness: str = COUNT_LATENESS) -> DataFrame:
    """Readings per observation day, each day emitted once the watermark passes it.

    Event time is the observation day.  A reading that arrives after its day
    has been finalised is dropped by the watermark, and the day's state is
    discarded once emitted, so state stays bounded by the lateness window.
    """
    events = readings.where(F.col("observation_date").isNotNull()).withColumn(
        "_event_time", F.timestamp_seconds(F.unix_date("observation_date") * 86400)
    )
    counts = (
        events.withWatermark("_event_time", lateness)
        .groupBy(F.window("_event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    return counts.select(D.utc_date("window.start").alias("observation_date"), "readings")


def stream_daily_counts(spark: SparkSession, source: DataFrame, out_dir: str, lateness: str = COUNT_LATENESS) -> DataFrame:
    counts = daily_counts_with_watermark(source, lateness)
    writer = (
        counts.writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "counts"))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .outputMode("append")
    )
    run_to_completion(writer)
    return spark.read.schema(counts.schema).parquet(os.path.join(out_dir, "counts"))


# Incremental warehouse silver.

LATEST_VERSIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("reading_value", schemas.WAREHOUSE_VALUE),
        T.StructField("ingestion_date", T.DateType()),
    ]
)


def silver_state_table(out_dir: str, partition_unit: str = "month") -> DatePartitionedTable:
    """Latest non-null version of every reading, before the bound."""
    return DatePartitionedTable(os.path.join(out_dir, "latest_versions"), LATEST_VERSIONS, "observation_date", partition_unit)


def merge_silver_batch(spark: SparkSession, state: DatePartitionedTable, batch: DataFrame) -> None:
    """Fold one batch of raw rows into the per-reading latest-version state.

    The partitions that the batch falls in are replaced by the latest versions
    of their stored rows and the batch together.  A stored reading that the
    batch does not touch is its own latest version and stays.  The merge is a
    maximum, so it is order-independent and replaying a batch is harmless.
    """
    valued = batch.where(F.col("value").isNotNull()).select(
        "station_id", "observation_date", "datatype",
        F.col("value").cast(schemas.WAREHOUSE_VALUE).alias("reading_value"), "ingestion_date",
    )
    parts = [r[0] for r in valued.select(state.partition_of("observation_date")).distinct().collect()]
    if not parts:
        return
    state.ensure(spark)
    versions = state.arrange(state.read_partitions(spark, parts).unionByName(valued))
    state.replace_partitions(spark, parts, staging.latest_versions(versions, value_col="reading_value"), arranged=True)


def silver_from_state(state_rows: DataFrame) -> DataFrame:
    """Warehouse silver from the latest versions: the temperature bound applied."""
    return state_rows.where(staging.within_bound("datatype", "reading_value")).select(
        *schemas.SILVER_WAREHOUSE.fieldNames()
    )


def stream_silver_upsert(spark: SparkSession, source: DataFrame, out_dir: str, partition_unit: str = "month") -> DataFrame:
    """Maintain warehouse silver from a raw-row stream; the final silver table.

    A batch rewrites the months of its readings, or only their days if
    ``partition_unit`` is ``day``, which suits large networks.
    """
    state = silver_state_table(out_dir, partition_unit)
    state.ensure(spark)
    writer = (
        source.writeStream.foreachBatch(lambda df, _batch_id: merge_silver_batch(spark, state, df))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
    )
    run_to_completion(writer)
    return silver_from_state(state.read(spark))


# Incremental lake silver from the landing log.

CURRENT_OBJECTS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

KEYED_SILVER_LAKE = T.StructType(
    [T.StructField("ingestion_date", T.DateType()), *schemas.SILVER_LAKE.fields]
)


def merge_bronze_batch(spark: SparkSession, objects: DatePartitionedTable, silver: DatePartitionedTable,
                       batch: DataFrame) -> None:
    """Fold one batch of object writes into the current objects and their silver rows.

    For each key the batch touches, the current object is the maximum of the
    stored one and the batch's writes (latest write time, then greatest
    body); the key's silver rows are replaced by that object's records, which
    retracts every row of an earlier version.
    """
    best = bronze.current_objects(batch)
    keys = best.select(*bronze.OBJECT_KEY)
    dates = [r[0] for r in keys.select("ingestion_date").distinct().collect()]
    if not dates:
        return
    stored = objects.read_dates(spark, [d for d in dates if d is not None]).join(keys, bronze.OBJECT_KEY, "left_semi")
    merged = bronze.current_objects(stored.unionByName(best))
    objects.replace_keyed_rows(spark, bronze.OBJECT_KEY, keys, merged)
    current = objects.read_dates(spark, [d for d in dates if d is not None]).join(keys, bronze.OBJECT_KEY, "left_semi")
    recs = bronze.object_records(current)
    rows = recs.select(
        "ingestion_date",
        "station_id",
        D.parse_date_strict("rec_date").alias("observation_date"),
        F.col("rec_datatype").alias("datatype"),
        F.col("rec_value").cast(schemas.LAKE_VALUE).alias("value"),
    )
    silver.replace_keyed_rows(spark, bronze.OBJECT_KEY, keys, rows)


def stream_bronze_to_silver_lake(spark: SparkSession, source: DataFrame, out_dir: str,
                                 partition_unit: str = "month") -> DataFrame:
    """Maintain lake silver from a stream of object writes; the final silver rows.

    ``partition_unit`` sets what a batch rewrites, as in :func:`stream_silver_upsert`.
    """
    objects = DatePartitionedTable(
        os.path.join(out_dir, "current_objects"), CURRENT_OBJECTS, "ingestion_date", partition_unit
    )
    silver = DatePartitionedTable(os.path.join(out_dir, "silver_lake"), KEYED_SILVER_LAKE, "ingestion_date", partition_unit)
    objects.ensure(spark)
    silver.ensure(spark)
    writer = (
        source.writeStream.foreachBatch(each_batch(lambda df: merge_bronze_batch(spark, objects, silver, df)))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
    )
    run_to_completion(writer)
    return silver.read(spark).select(*schemas.SILVER_LAKE.fieldNames())

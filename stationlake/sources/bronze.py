"""The landing zone: resolving payload writes to current objects and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import payload as P

OBJECT_KEY = ["station_id", "ingestion_date"]

# Whole files, with the columns that their folders name.
JSON_FILES = (
    "path string, modificationTime timestamp, length bigint, content binary, station_id string, ingestion_date date"
)


def current_objects(log: DataFrame) -> DataFrame:
    """The object each (station_id, ingestion_date) key currently holds.

    The latest ``written_at`` wins; among writes at the same instant the
    greatest body text wins, so the choice never depends on input order.  A
    single aggregate with a struct maximum keeps this to one shuffle, and its
    partial (map-side) phase reduces each key to one candidate per task before
    the body is shuffled.
    """
    return (
        log.groupBy(*OBJECT_KEY)
        .agg(F.max(F.struct("written_at", "body")).alias("_cur"))
        .select(*OBJECT_KEY, F.col("_cur.written_at").alias("written_at"), F.col("_cur.body").alias("body"))
    )


def object_versions(log: DataFrame) -> DataFrame:
    """Per object key, its distinct (written_at, body) versions and current object.

    Exact repeated writes count once.  The log is hash-partitioned on the key
    once; the de-duplication, the counts and the current object (latest
    write, ties to the greatest body) all run in that partitioning, so the
    bodies cross the network a single time.
    """
    return (
        log.repartition(*OBJECT_KEY)
        .select(*OBJECT_KEY, "written_at", "body")
        .dropDuplicates()
        .groupBy(*OBJECT_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
            F.count_distinct("body").alias("distinct_bodies"),
            F.max(F.struct("written_at", "body")).alias("_cur"),
        )
        .select(
            *OBJECT_KEY, "versions", "first_written", "last_written", "distinct_bodies",
            F.col("_cur.written_at").alias("written_at"), F.col("_cur.body").alias("body"),
        )
    )


def json_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of payloads held as JSON files in folders by station and day, read in place.

    Station and day come from the folder, as exact text and as a date.  The
    schema is declared, so no file is read to find it, and malformed JSON fails
    the job.  Each file is one payload, taken whole: for many small files that
    is faster than Spark's JSON source.  Output as in :func:`object_records`.
    """
    files = spark.read.schema(JSON_FILES).format("binaryFile").load(path)
    # an empty id has the folder that Spark keeps for nulls, and ids are never null
    station = F.coalesce("station_id", F.lit("")).alias("station_id")
    return object_records(files.select(station, "ingestion_date", F.col("content").cast("string").alias("body")))


def object_records(objects: DataFrame, *extra: str) -> DataFrame:
    """One row per element of each object's ``results`` array.

    Objects whose array is missing, null or empty contribute nothing (the
    non-outer explode).  Output: the object key, any ``extra`` object columns,
    and the record's text fields ``rec_date``, ``rec_datatype``,
    ``rec_station`` and ``rec_value``.
    """
    exploded = objects.select(
        *OBJECT_KEY, *extra, F.explode(P.payload_records("body")).alias("rec")
    )
    return exploded.select(
        *OBJECT_KEY,
        *extra,
        F.col("rec.date").alias("rec_date"),
        F.col("rec.datatype").alias("rec_datatype"),
        F.col("rec.station").alias("rec_station"),
        F.col("rec.value").alias("rec_value"),
    )

"""Reports on the landing zone: payload shape, rewrites and reconciliation.

Per-object questions (how many records, which dates, which stations) use
higher-order array functions over the parsed payload, so they run inside one
task per object with no explode or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake import schemas
from stationlake.functions import dates as D
from stationlake.functions import payload as P
from stationlake.operators import staging
from stationlake.sources import bronze

KEY = bronze.OBJECT_KEY


def empty_payloads(objects: DataFrame) -> DataFrame:
    """Current objects that yield no records, with the reason."""
    state = P.results_state("body")
    return objects.select(*KEY, state.alias("reason")).where(F.col("reason") != "records")


def page_limit_saturation(objects: DataFrame, limit: int = P.PAGE_LIMIT) -> DataFrame:
    """Current objects with at least ``limit`` records, and their date span."""
    recs = P.payload_records("body")
    dates = F.transform(recs, lambda r: D.parse_date_prefix(r.getField("date")))
    parsed = objects.select(*KEY, recs.alias("_recs"), dates.alias("_dates"))
    return parsed.where(F.size("_recs") >= limit).select(
        *KEY,
        F.size("_recs").cast("long").alias("records"),
        F.array_min("_dates").alias("first_record_date"),
        F.array_max("_dates").alias("last_record_date"),
    )


def bronze_rewrite_history(log: DataFrame) -> DataFrame:
    """Keys written more than once: versions, write times, distinct bodies, delay."""
    versions = bronze.object_versions(log)
    return versions.where(F.col("versions") >= 2).select(
        *KEY,
        "versions",
        "first_written",
        "last_written",
        "distinct_bodies",
        F.datediff(D.utc_date("first_written"), F.col("ingestion_date")).cast("int").alias("write_delay_days"),
    )


def station_record_mismatch(objects: DataFrame) -> DataFrame:
    """Objects holding records whose own station differs from the key's station."""
    recs = P.payload_records("body")
    stations = F.transform(recs, lambda r: P.record_station(r.getField("station")))
    parsed = objects.select(*KEY, stations.alias("_st"))
    differing = F.filter("_st", lambda s: s.isNotNull() & (s != F.col("station_id")))
    out = parsed.select(*KEY, differing.alias("_diff"))
    return out.where(F.size("_diff") > 0).select(
        *KEY,
        F.size("_diff").cast("long").alias("mismatched"),
        F.array_sort(F.array_distinct("_diff")).alias("other_stations"),
    )


def bronze_raw_reconciliation(objects: DataFrame, raw: DataFrame) -> DataFrame:
    """Record count of each landed partition against the raw rows loaded for it."""
    landed = objects.select(*KEY, P.record_count("body").alias("bronze_records"))
    loaded = (
        raw.where(F.col("ingestion_date").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    )
    out = landed.join(loaded, KEY, "full_outer")
    return out.select(
        *KEY,
        "bronze_records",
        "raw_rows",
        F.coalesce(F.col("bronze_records") == F.col("raw_rows"), F.lit(False)).alias("in_sync"),
    )


def variant_reconciliation(objects: DataFrame) -> DataFrame:
    """Warehouse against lake cleaning of the same landed readings.

    Warehouse side: the value silver keeps for a reading (latest non-null
    version, ties to the larger value, then the temperature bound).  Lake
    side: how many lake silver rows the reading has, and how many are null.

    Both sides group the same records by the same reading key, so one
    aggregate computes them together: payloads are parsed once and shuffled
    once, and no join is needed.  A null date or datatype groups as a
    reading of its own.  Each record's day comes from the strict parser,
    which fails the job on any other form, so it always equals the
    warehouse's first-ten-characters day.
    """
    recs = bronze.object_records(objects)
    rows = recs.select(
        "station_id",
        D.parse_date_strict("rec_date").alias("observation_date"),
        F.col("rec_datatype").alias("datatype"),
        F.col("rec_value").cast(schemas.WAREHOUSE_VALUE).alias("raw_value"),
        F.col("rec_value").cast(schemas.LAKE_VALUE).alias("value"),
        "ingestion_date",
    )
    kept = F.when(
        F.col("raw_value").isNotNull(),
        F.struct(
            F.col("ingestion_date").isNull().alias("undated"),
            F.col("ingestion_date").alias("d"),
            F.col("raw_value").alias("v"),
        ),
    )
    per_reading = rows.groupBy(*staging.READING_KEY).agg(
        F.max(kept).alias("_kept"),
        F.count(F.lit(1)).alias("lake_rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("lake_nulls"),
        F.max("value").alias("_lake_value"),
    )
    warehouse_value = F.when(
        staging.within_bound("datatype", F.col("_kept.v")), F.col("_kept.v")
    )
    out = per_reading.select(
        *staging.READING_KEY, warehouse_value.alias("warehouse_value"), "lake_rows", "lake_nulls", "_lake_value"
    )
    agree = (
        F.col("warehouse_value").isNotNull()
        & (F.col("lake_rows") == 1)
        & (F.col("_lake_value") == F.col("warehouse_value"))
    )
    return out.select(
        *staging.READING_KEY,
        "warehouse_value",
        F.col("lake_rows").cast("long").alias("lake_rows"),
        F.col("lake_nulls").cast("long").alias("lake_nulls"),
        F.coalesce(agree, F.lit(False)).alias("agree"),
    )

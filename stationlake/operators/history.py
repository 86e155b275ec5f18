"""How readings changed over time, and which unit a station reports in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake import schemas
from stationlake.operators import staging
from stationlake.operators.audits import MISSING_SENTINEL

# Above this magnitude in degrees Celsius, an air temperature can only be given in tenths.
WARMEST_AIR = 60

# Measures that stations in tenths report in tenths; they report snowfall in whole millimetres.
TENTHS_MEASURES = ("temp_max_c", "temp_min_c", "precipitation_mm")


def reading_history(raw: DataFrame) -> DataFrame:
    """Validity periods of every reading's values, by the day they were ingested.

    The rows valid on a day are warehouse silver over all rows ingested up to
    that day.  Null values and undated loads take no part; a value beyond the
    sanity bound ends the period before it and opens none.  ``valid_to`` is
    null for the value that still holds.
    """
    versions = (
        staging.by_station_day(raw.where(F.col("value").isNotNull() & F.col("ingestion_date").isNotNull()))
        .groupBy(*staging.READING_KEY, "ingestion_date")
        .agg(F.max(F.col("value").cast(schemas.WAREHOUSE_VALUE)).alias("reading_value"))
    )
    in_order = Window.partitionBy(*staging.READING_KEY).orderBy("ingestion_date")
    changed = versions.withColumn("_before", F.lag("reading_value").over(in_order)).where(
        ~F.col("_before").eqNullSafe(F.col("reading_value"))
    )
    periods = changed.withColumn("valid_to", F.date_sub(F.lead("ingestion_date").over(in_order), 1))
    return periods.where(staging.within_bound("datatype", "reading_value")).select(
        *staging.READING_KEY, "reading_value", F.col("ingestion_date").alias("valid_from"), "valid_to"
    )


def unit_normalised_fact(fact: DataFrame) -> DataFrame:
    """The wide fact with all temperatures in degrees and all precipitation in millimetres.

    A station reports tenths if more than half of its highs and lows, taken
    together, are beyond WARMEST_AIR; its measures are then divided by ten.  The
    missing-value sentinel has no unit and stays.
    """
    temperatures = F.array("temp_max_c", "temp_min_c")
    given = F.size(F.filter(temperatures, lambda t: t.isNotNull()))
    beyond = F.size(F.filter(temperatures, lambda t: F.abs(t) > WARMEST_AIR))
    stations = fact.groupBy("station_id").agg((2 * F.sum(beyond) > F.sum(given)).alias("in_tenths"))
    return fact.join(stations, "station_id").select(
        "station_id",
        "observation_date",
        "in_tenths",
        *[
            F.when(F.col("in_tenths") & (F.col(m) != MISSING_SENTINEL), F.round(F.col(m) / 10, 9))
            .otherwise(F.col(m)).cast(schemas.WAREHOUSE_VALUE).alias(m)
            for m in TENTHS_MEASURES
        ],
        "snowfall_mm",
    )

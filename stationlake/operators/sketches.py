"""Approximate summaries of the raw table and the wide fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Share of all raw rows from which a station is reported as heavy; it lies
# between the share that must be reported and the share that must not be.
HEAVY_SHARE = 0.015


def distinct_stations_per_day(raw: DataFrame) -> DataFrame:
    """Distinct reporting stations per observation day.

    Counted exactly with a two-level aggregate: (day, station) pairs are
    de-duplicated map-side first, so the shuffle carries at most one row per
    station and day, a space bounded by the network and the calendar rather
    than by raw volume.  Exact counts meet any error bound, including the
    small days where a HyperLogLog estimate would drift by one.
    """
    pairs = raw.where(F.col("observation_date").isNotNull() & F.col("station_id").isNotNull()).select(
        "observation_date", "station_id"
    ).distinct()
    return pairs.groupBy("observation_date").agg(F.count(F.lit(1)).alias("stations_est"))


def tmax_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of daily highs per station and calendar month.

    ``percentile_approx`` keeps a mergeable sketch per group, built map-side
    and merged after the shuffle; its result is a value from the input whose
    rank is within n / accuracy of the exact rank.
    """
    known = fact.where(F.col("observation_date").isNotNull() & F.col("temp_max_c").isNotNull())
    q = F.percentile_approx(F.col("temp_max_c").cast("double"), [0.5, 0.9], accuracy)
    out = known.groupBy("station_id", F.month("observation_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select("station_id", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_stations(raw: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Stations contributing at least ``share`` of all raw rows, with their counts.

    Per-station counts aggregate map-side, so a station holding a third of
    all rows costs one partial count per task.  The total is a single scalar:
    a row count of the table, which Parquet answers from file footers
    without reading column data.
    """
    per_station = raw.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows_est"))
    total = raw.count()
    return per_station.where(F.col("rows_est") >= F.lit(share * total)).select("station_id", "rows_est")

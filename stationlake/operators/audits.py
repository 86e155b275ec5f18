"""Audits of the raw table: revisions, ties, repeats, sentinels and lateness.

Each audit groups raw rows by reading or by station and is written as one
aggregate where possible.  Audits keyed by reading first hash-partition the
rows by station and day, so their sort-based struct maxima sort once, after
the shuffle; per-station counts keep their map-side partial phase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions import dates as D
from stationlake.operators.staging import BOUNDED_DATATYPES, READING_KEY, TEMPERATURE_BOUND, by_station_day, within_bound

# Datatypes the marts accept.
ACCEPTED_DATATYPES = ("TMAX", "TMIN", "PRCP", "SNOW")

# The readings API's missing-value sentinel.
MISSING_SENTINEL = -9999

# Days of lookback the daily refresh re-pulls; later arrivals fall outside it.
REFRESH_LOOKBACK_DAYS = 3

# Lag buckets in days between observation and ingestion: (label, low, high),
# inclusive, with None as an open end.
LAG_BUCKETS = (
    ("<0", None, -1),
    ("0", 0, 0),
    ("1", 1, 1),
    ("2", 2, 2),
    ("3", 3, 3),
    ("4-7", 4, 7),
    ("8-30", 8, 30),
    ("31+", 31, None),
)


def _rank(with_value: bool) -> Column:
    """Version order: dated rows by date, undated rows latest, then value."""
    fields = [
        F.col("ingestion_date").isNull().alias("undated"),
        F.col("ingestion_date").alias("d"),
    ]
    if with_value:
        fields.append(F.col("value").alias("v"))
    return F.struct(*fields)


def revision_audit(raw: DataFrame) -> DataFrame:
    """Readings whose non-null value changed across versions.

    First and latest versions follow ingestion order (undated latest, ties by
    value ascending); at least two distinct non-null values are required,
    which is the same as the minimum differing from the maximum.
    """
    valued = by_station_day(raw.where(F.col("value").isNotNull()))
    out = valued.groupBy(*READING_KEY).agg(
        F.min(_rank(True)).alias("_first"),
        F.max(_rank(True)).alias("_last"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
        F.count(F.lit(1)).alias("versions"),
    )
    return out.where(F.col("_lo") != F.col("_hi")).select(
        *READING_KEY,
        F.col("_first.v").alias("first_value"),
        F.col("_last.v").alias("latest_value"),
        F.col("_first.d").alias("first_ingested"),
        F.col("_last.d").alias("last_ingested"),
        "versions",
    )


def tie_conflicts(raw: DataFrame) -> DataFrame:
    """Readings whose latest ingestion date holds two or more distinct values.

    Each reading's versions are walked from the latest date and largest value
    down, so the first one is what silver keeps.  Only further values of that
    date are counted: one sort serves all, and a task holds no table of readings.
    """
    valued = by_station_day(raw.where(F.col("value").isNotNull()))
    versions = Window.partitionBy(*READING_KEY).orderBy(F.col("ingestion_date").desc_nulls_first(), F.col("value").desc())
    walked = valued.select(
        *READING_KEY,
        "ingestion_date",
        "value",
        F.first("ingestion_date").over(versions).alias("latest_ingestion"),
        F.first("value").over(versions).alias("kept_value"),
        F.lag("value").over(versions).alias("_larger"),
    )
    further = walked.where(F.col("ingestion_date").eqNullSafe(F.col("latest_ingestion")) & (F.col("value") != F.col("_larger")))
    return further.groupBy(*READING_KEY, "latest_ingestion", "kept_value").agg(F.count(F.lit(1)).alias("_further")).select(
        *READING_KEY, "latest_ingestion", (F.col("_further") + 1).alias("distinct_values"), "kept_value"
    )


def null_revisions(raw: DataFrame) -> DataFrame:
    """Readings whose latest version is null while an older version has a value.

    One aggregate: the latest version position over all rows, and the version
    silver keeps (latest non-null, ties larger value); the reading qualifies
    when the kept version is strictly older than the latest position.
    """
    valued_rank = F.when(F.col("value").isNotNull(), _rank(True))
    out = by_station_day(raw).groupBy(*READING_KEY).agg(
        F.max(_rank(False)).alias("_latest"),
        F.max(valued_rank).alias("_kept"),
    )
    kept_pos = F.struct(F.col("_kept.undated").alias("undated"), F.col("_kept.d").alias("d"))
    return out.where(F.col("_kept").isNotNull() & (kept_pos < F.col("_latest"))).select(
        *READING_KEY,
        F.col("_latest.d").alias("null_ingestion"),
        F.col("_kept.v").alias("kept_value"),
        F.col("_kept.d").alias("kept_ingestion"),
    )


def out_of_range_readings(raw: DataFrame, bound: float = TEMPERATURE_BOUND,
                          bounded: Sequence[str] = BOUNDED_DATATYPES) -> DataFrame:
    """Readings the temperature bound removes from silver.

    The kept version is the one silver selects before its bound; any other
    non-null version within the bound means a valid older value was lost.
    """
    valued = by_station_day(raw.where(F.col("value").isNotNull()))
    out = valued.groupBy(*READING_KEY).agg(
        F.max(_rank(True)).alias("_kept"),
        F.max(F.abs("value") <= F.lit(bound)).alias("_any_valid"),
    )
    kept_value = F.col("_kept.v")
    return out.where(F.col("datatype").isin(*bounded) & (F.abs(kept_value) > F.lit(bound))).select(
        *READING_KEY,
        kept_value.alias("dropped_value"),
        F.col("_kept.d").alias("ingestion_date"),
        F.coalesce(F.col("_any_valid"), F.lit(False)).alias("had_valid_older"),
    )


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Exact repeated raw rows with their number of copies."""
    cols = ["station_id", "observation_date", "datatype", "value", "ingestion_date"]
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def sentinel_values(raw: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Rows holding the missing-value sentinel per station and datatype.

    ``survives_silver`` counts the readings of the same station and
    datatype whose silver value is still the sentinel: the version silver
    keeps (latest non-null, undated latest, ties to the larger value) holds
    it and passes the temperature bound.  One aggregate per reading and one
    per station and datatype give both counts from a single pass over the
    raw table; a null datatype is a group of its own.
    """
    is_sentinel = F.col("value") == F.lit(sentinel)
    per_reading = by_station_day(raw).groupBy(*READING_KEY).agg(
        F.count(F.when(is_sentinel, 1)).alias("_sentinels"),
        F.max(F.when(F.col("value").isNotNull(), _rank(True))).alias("_kept"),
    )
    survives = (
        F.col("_kept").isNotNull()
        & (F.col("_kept.v") == F.lit(sentinel))
        & within_bound("datatype", F.col("_kept.v"))
    )
    per_group = per_reading.groupBy("station_id", "datatype").agg(
        F.sum("_sentinels").cast("long").alias("sentinel_rows"),
        F.count(F.when(survives, 1)).cast("long").alias("survives_silver"),
    )
    return per_group.where(F.col("sentinel_rows") > 0)


def datatype_catalog(raw: DataFrame, accepted: Sequence[str] = ACCEPTED_DATATYPES) -> DataFrame:
    """Volume, stations, date range and null share of every reading code."""
    return raw.groupBy("datatype").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station_id").alias("stations"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
    ).withColumn("accepted", F.coalesce(F.col("datatype").isin(*accepted), F.lit(False)))


def lag_bucket(lag: Column) -> Column:
    """Label of the lag bucket a day count falls in; 'unknown' when null."""
    expr = F.when(lag.isNull(), F.lit("unknown"))
    for label, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def ingestion_lag_profile(raw: DataFrame) -> DataFrame:
    """Rows per datatype and lag bucket between observation and ingestion."""
    lag = D.days_between("ingestion_date", "observation_date")
    return (
        raw.select("datatype", lag_bucket(lag).alias("lag_bucket"))
        .groupBy("datatype", "lag_bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def late_arrivals_outside_lookback(raw: DataFrame, lookback_days: int = REFRESH_LOOKBACK_DAYS) -> DataFrame:
    """Rows loaded more than ``lookback_days`` after their observation date."""
    lag = D.days_between("ingestion_date", "observation_date")
    return (
        raw.where(lag > lookback_days)
        .groupBy("station_id", "ingestion_date")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.min("observation_date").alias("oldest_observation"))
    )


def unlisted_station_readings(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw readings from stations absent from the list, enabled or not.

    Raw rows are first reduced to one row per station (map-side combined);
    only that small result meets the station list in the anti-join.
    """
    per_station = raw.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
    )
    listed = stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    return per_station.join(listed, "station_id", "left_anti")


def station_freshness(configured: DataFrame, raw: DataFrame, as_of: str) -> DataFrame:
    """How current each configured station's clean data is on a reference day.

    One aggregate per reading over the raw rows yields both the version
    silver keeps (latest non-null, undated latest, ties to the larger value)
    and the reading's latest load; a second per station keeps the latest day
    whose kept value passes the temperature bound, and the latest load.  The
    raw table is read once, and only station-level rows meet the station
    list.
    """
    kept = F.when(F.col("value").isNotNull(), _rank(True))
    per_reading = by_station_day(raw).groupBy(*READING_KEY).agg(
        F.max(kept).alias("_kept"),
        F.max("ingestion_date").alias("_last_load"),
    )
    clean = F.col("_kept").isNotNull() & within_bound("datatype", F.col("_kept.v"))
    per_station = per_reading.groupBy("station_id").agg(
        F.max(F.when(clean, F.col("observation_date"))).alias("last_observation"),
        F.max("_last_load").alias("last_ingestion"),
    )
    out = configured.join(per_station, "station_id", "left")
    return out.select(
        "station_id",
        "last_observation",
        "last_ingestion",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_observation")).cast("int").alias("days_behind"),
    )

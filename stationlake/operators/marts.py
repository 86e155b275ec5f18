"""Gold layer: station and calendar dimensions, wide and long facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake import schemas
from stationlake.functions import dates as D
from stationlake.functions.keys import surrogate_key

# Datatypes the wide fact pivots into columns, in column order.
WIDE_MEASURES = (
    ("TMAX", "temp_max_c"),
    ("TMIN", "temp_min_c"),
    ("PRCP", "precipitation_mm"),
    ("SNOW", "snowfall_mm"),
)

DIM_DATE_COLUMNS = [
    "date_key", "date_day", "year", "month", "day_of_month", "day_of_week", "day_name", "month_name",
]


def dim_station(silver: DataFrame) -> DataFrame:
    """One row per distinct station id of a silver table, with its surrogate key."""
    stations = silver.select("station_id").distinct()
    return stations.select(surrogate_key("station_id").alias("station_key"), "station_id")


def date_bounds(silver: DataFrame, date_col: str = "observation_date") -> DataFrame:
    """One row holding the earliest and latest non-null date (nulls on empty input)."""
    return silver.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """Every day from ``lo`` through one day past ``hi``, gaps included.

    The span is bounded by the calendar, not by data volume.  Null bounds
    make ``sequence`` null, so empty input yields no rows.
    """
    return bounds.select(F.explode(F.sequence("lo", F.date_add("hi", 1))).alias("date_day"))


def dim_date(silver: DataFrame, padded_names: bool, date_col: str = "observation_date") -> DataFrame:
    """Calendar dimension spanning the observed dates plus one day."""
    spine = date_spine(date_bounds(silver, date_col))
    return spine.select(
        surrogate_key("date_day").alias("date_key"),
        "date_day",
        F.year("date_day").cast("int").alias("year"),
        F.month("date_day").cast("int").alias("month"),
        F.dayofmonth("date_day").cast("int").alias("day_of_month"),
        D.day_of_week_sunday0("date_day").alias("day_of_week"),
        D.day_name("date_day", padded_names).alias("day_name"),
        D.month_name("date_day", padded_names).alias("month_name"),
    )


def lookup_station_key(fact: DataFrame, dims_station: DataFrame) -> DataFrame:
    """Left join adding ``station_key`` by ``station_id``; unmatched rows get null."""
    dim = dims_station.select("station_id", "station_key")
    return fact.join(dim, on="station_id", how="left")


def lookup_date_key(fact: DataFrame, dims_date: DataFrame, date_col: str = "observation_date") -> DataFrame:
    """Left join adding ``date_key`` where ``date_col`` equals ``date_day``."""
    dim = dims_date.select(F.col("date_day").alias("_date_day"), "date_key")
    joined = fact.join(dim, F.col(date_col) == F.col("_date_day"), "left")
    return joined.drop("_date_day")


def pivot_measures(silver: DataFrame) -> DataFrame:
    """Long silver to one row per station and day with the four measures.

    Conditional maxima in one aggregate (one shuffle, map-side combined); an
    absent datatype yields null, never zero, and other datatypes still create
    the station-day row.
    """
    aggs = [
        F.max(F.when(F.col("datatype") == code, F.col("reading_value"))).alias(name)
        for code, name in WIDE_MEASURES
    ]
    return silver.groupBy("station_id", "observation_date").agg(*aggs)


def fact_wide(silver: DataFrame, dims_station: DataFrame | None = None, dims_date: DataFrame | None = None) -> DataFrame:
    """Wide daily fact: one row per station and day, keyed to both dimensions.

    With the dimensions given, keys come from left joins against them.
    Without them, the keys are computed from the natural key with the same
    surrogate-key function the dimensions use; because both dimensions are
    projections of the same silver table this equals the joins (every station
    and every non-null day is present; a null day gets a null key) and saves
    two joins over the largest table.
    """
    wide = pivot_measures(silver)
    if dims_station is not None:
        wide = lookup_station_key(wide, dims_station)
    else:
        wide = wide.withColumn("station_key", surrogate_key("station_id"))
    if dims_date is not None:
        wide = lookup_date_key(wide, dims_date)
    else:
        wide = wide.withColumn(
            "date_key", F.when(F.col("observation_date").isNotNull(), surrogate_key("observation_date"))
        )
    return wide.select(
        surrogate_key("station_id", "observation_date").alias("observation_key"),
        "station_key",
        "date_key",
        "station_id",
        "observation_date",
        *[F.col(name).cast(schemas.WAREHOUSE_VALUE).alias(name) for _, name in WIDE_MEASURES],
    )


def fact_long(silver: DataFrame, dims_station: DataFrame | None = None, dims_date: DataFrame | None = None) -> DataFrame:
    """Long lake fact: one row per lake silver row, repeats kept.

    Keys follow the same rule as :func:`fact_wide`; the output carries no
    station or date column, only their keys.
    """
    long = silver
    if dims_date is not None:
        long = lookup_date_key(long, dims_date)
    else:
        long = long.withColumn(
            "date_key", F.when(F.col("observation_date").isNotNull(), surrogate_key("observation_date"))
        )
    if dims_station is not None:
        long = lookup_station_key(long, dims_station)
    else:
        long = long.withColumn(
            "station_key", F.when(F.col("station_id").isNotNull(), surrogate_key("station_id"))
        )
    return long.select(
        surrogate_key("station_id", "observation_date", "datatype").alias("observation_key"),
        "date_key",
        "station_key",
        "datatype",
        F.col("value").cast(schemas.LAKE_VALUE).alias("value"),
    )


def resolve_fact_long(fact: DataFrame, dims_station: DataFrame, dims_date: DataFrame) -> DataFrame:
    """Restore station id and date on the long fact through its dimension keys.

    Left joins on the dimensions' unique keys, so no fact row is added or
    dropped; a null or unmatched key gives a null station or date.
    """
    st = dims_station.select(F.col("station_key").alias("_sk"), "station_id")
    dd = dims_date.select(F.col("date_key").alias("_dk"), F.col("date_day").alias("observation_date"))
    out = fact.join(st, F.col("station_key") == F.col("_sk"), "left")
    out = out.join(dd, F.col("date_key") == F.col("_dk"), "left")
    return out.select("observation_key", "station_id", "observation_date", "datatype", "value")

"""Silver layer: typing, flattening, revision resolution and sanity bounds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake import schemas
from stationlake.functions import dates as D
from stationlake.sources import bronze

STATION_DAY = ["station_id", "observation_date"]
READING_KEY = [*STATION_DAY, "datatype"]

# Datatypes the temperature sanity bound applies to, and the bound itself
# (absolute value, in the units the API reports).
BOUNDED_DATATYPES = ("TMAX", "TMIN")
TEMPERATURE_BOUND = 700


def by_station_day(rows: DataFrame) -> DataFrame:
    """Hash-partition rows by station and observation day.

    Aggregates keyed by reading (station, day, datatype) then run in this
    partitioning with no further exchange.  Struct maxima aggregate by
    sorting, so a map-side partial phase would sort every row before the
    shuffle as well as after it; partitioning first sorts once, and a
    station holding a large share of rows still spreads over its days.
    """
    return rows.repartition(*STATION_DAY)


def revision_rank(ingestion_date: Column | str = "ingestion_date") -> Column:
    """Struct ordering versions of one reading from oldest to latest.

    A null ingestion date counts as the latest, so it sorts above every real
    date; the date itself follows for ordinary rows.
    """
    d = F.col(ingestion_date) if isinstance(ingestion_date, str) else ingestion_date
    return F.struct(d.isNull().alias("undated"), d.alias("d"))


def latest_versions(readings: DataFrame, value_col: str = "value", keep_count: bool = False) -> DataFrame:
    """The most recently ingested version of every reading.

    Groups by station, day and datatype (nulls group together) and keeps the
    row with the latest ingestion date, a null date counting as latest; ties
    go to the larger value and a null value ranks lowest.  Each group's first row
    in that order is kept while the sorted rows pass by, so a reading with many
    versions is never held whole.  The day leads the sort, since station ids
    often begin alike and are slow to tell apart.  With ``keep_count`` the
    versions are counted too, which takes an aggregate over a struct maximum.
    """
    if not keep_count:
        latest_first = Window.partitionBy("observation_date", "station_id", "datatype").orderBy(
            F.col("ingestion_date").desc_nulls_first(), F.col(value_col).desc_nulls_last()
        )
        ranked = readings.select(*READING_KEY, value_col, "ingestion_date", F.row_number().over(latest_first).alias("_rank"))
        return ranked.where(F.col("_rank") == 1).drop("_rank")
    ranked = F.struct(
        F.col("ingestion_date").isNull().alias("undated"),
        F.col("ingestion_date").alias("ingestion_date"),
        F.col(value_col).isNotNull().alias("has_value"),
        F.col(value_col).alias("value"),
    )
    out = readings.groupBy(*READING_KEY).agg(F.max(ranked).alias("_best"), F.count(F.lit(1)).alias("versions"))
    return out.select(
        *READING_KEY,
        F.col("_best.value").alias(value_col),
        F.col("_best.ingestion_date").alias("ingestion_date"),
        "versions",
    )


def out_of_bound(datatype: Column | str, value: Column | str, bound: float = TEMPERATURE_BOUND,
                 bounded: Sequence[str] = BOUNDED_DATATYPES) -> Column:
    """True for a bounded datatype whose absolute value exceeds the bound.

    Three-valued: a null datatype yields null, which a ``where(~...)`` drops
    only when the value is also beyond the bound in the other branch; callers
    use :func:`within_bound` to keep exactly the intended rows.
    """
    dt = F.col(datatype) if isinstance(datatype, str) else datatype
    v = F.col(value) if isinstance(value, str) else value
    return dt.isin(*bounded) & (F.abs(v) > F.lit(bound))


def within_bound(datatype: Column | str, value: Column | str, bound: float = TEMPERATURE_BOUND,
                 bounded: Sequence[str] = BOUNDED_DATATYPES) -> Column:
    """Rows the sanity bound keeps, with SQL's three-valued ``not (...)``.

    ``not (datatype in (...) and abs(v) > bound)`` is null, hence dropped, for
    a null datatype with a value beyond the bound, and true for a null
    datatype within it.
    """
    return ~out_of_bound(datatype, value, bound, bounded)


def silver_warehouse(raw: DataFrame, bound: float = TEMPERATURE_BOUND,
                     bounded: Sequence[str] = BOUNDED_DATATYPES,
                     deal: Callable[[DataFrame], DataFrame] = by_station_day) -> DataFrame:
    """Clean raw rows into one trusted reading per station, day and datatype.

    Order matters: null values go first, so a null revision leaves the older
    value standing; the latest remaining version is chosen next; the bound
    comes last, so an out-of-range latest revision removes the reading even
    when an older version was valid.  ``deal`` partitions the rows and must keep
    those of a station and day together.
    """
    typed = raw.select(
        F.col("station_id").cast("string").alias("station_id"),
        F.col("observation_date").cast("date").alias("observation_date"),
        F.col("datatype").cast("string").alias("datatype"),
        F.col("value").cast(schemas.WAREHOUSE_VALUE).alias("reading_value"),
        F.col("ingestion_date").cast("date").alias("ingestion_date"),
    ).where(F.col("reading_value").isNotNull())
    # Partition by station and day once: both the choice of versions
    # (station, day, datatype) and the wide pivot (station, day) then run in
    # this partitioning, so silver-to-fact costs one shuffle, not two.
    # Versions of one reading arrive in different loads, so a map-side
    # pre-combine would save little; a hot station still spreads over days.
    typed = deal(typed)
    latest = latest_versions(typed, value_col="reading_value")
    return latest.where(within_bound("datatype", "reading_value", bound, bounded)).select(
        *[f.name for f in schemas.SILVER_WAREHOUSE.fields]
    )


def flatten_to_raw(objects: DataFrame) -> DataFrame:
    """Raw-table rows from current landed objects.

    Station and ingestion date come from the object's key, never from the
    record's own station field.  The observation date is the record date's
    first ten characters; the value is cast exactly to the warehouse decimal.
    Records with null fields and repeated records are kept.
    """
    recs = bronze.object_records(objects)
    return recs.select(
        "station_id",
        D.parse_date_prefix("rec_date").alias("observation_date"),
        F.col("rec_datatype").alias("datatype"),
        F.col("rec_value").cast(schemas.WAREHOUSE_VALUE).alias("value"),
        "ingestion_date",
    )


def silver_lake(objects: DataFrame) -> DataFrame:
    """Flatten and type every record of the current objects, with no cleaning.

    The record date must be a full ``yyyy-MM-ddTHH:mm:ss`` timestamp (another
    form fails the job) and is truncated to its day; the value is cast to the
    lake decimal.  Nulls, unknown datatypes and repeated readings all stay.
    """
    return typed_records(bronze.object_records(objects))


def typed_records(records: DataFrame, *kept: str) -> DataFrame:
    """Lake silver columns of landed records, with any ``kept`` columns after the station."""
    return records.select(
        "station_id",
        *kept,
        D.parse_date_strict("rec_date").alias("observation_date"),
        F.col("rec_datatype").alias("datatype"),
        F.col("rec_value").cast(schemas.LAKE_VALUE).alias("value"),
    )

"""Climate reports over the wide daily fact.

Every report reads one row per station and day.  Per-station windows are
bounded by the calendar (at most one row per day), not by data volume, so a
station holding a large share of raw rows still yields a small window
partition here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake import schemas

TMAX, TMIN, PRCP, SNOW = "temp_max_c", "temp_min_c", "precipitation_mm", "snowfall_mm"

# Base temperature of heating degree days, in degrees Celsius.
HDD_BASE = 18

# Longest run of missing days that straight-line gap filling bridges.
MAX_FILLED_GAP_DAYS = 3

# First month of a snow season; a season is named by the year it starts in.
SNOW_SEASON_START_MONTH = 7


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("observation_date").isNotNull())


def _ym(fact: DataFrame) -> DataFrame:
    return fact.withColumn("year", F.year("observation_date").cast("int")).withColumn(
        "month", F.month("observation_date").cast("int")
    )


def _mean(c: str) -> Column:
    """Exact decimal mean, converted to double once at the end."""
    return F.avg(F.col(c)).cast("double")


def station_monthly_climate(fact: DataFrame) -> DataFrame:
    """Monthly means, extremes, precipitation total and snow days per station."""
    return (
        _ym(_dated(fact))
        .groupBy("station_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            _mean(TMAX).alias("avg_tmax"),
            _mean(TMIN).alias("avg_tmin"),
            F.max(TMAX).alias("max_tmax"),
            F.min(TMIN).alias("min_tmin"),
            F.sum(PRCP).cast(schemas.WAREHOUSE_VALUE).alias("total_precip"),
            F.count(F.when(F.col(SNOW) > 0, 1)).alias("snow_days"),
        )
    )


def rolling_7day_precipitation(fact: DataFrame) -> DataFrame:
    """Trailing seven calendar-day precipitation total per station and day.

    The frame is a range over day numbers, so missing days add nothing and
    the window never counts rows in place of days.
    """
    w = Window.partitionBy("station_id").orderBy(F.unix_date("observation_date")).rangeBetween(-6, 0)
    return _dated(fact).select(
        "station_id",
        "observation_date",
        F.sum(PRCP).over(w).cast(schemas.WAREHOUSE_VALUE).alias("precip_7d"),
        F.count(PRCP).over(w).cast("int").alias("days_reported"),
    )


def temperature_anomaly(fact: DataFrame) -> DataFrame:
    """Daily high against the station's all-years mean for that calendar day.

    29 February is its own calendar day.  A window over (station, month,
    day) computes the baseline without a join back to the fact.
    """
    known = _dated(fact).where(F.col(TMAX).isNotNull())
    w = Window.partitionBy("station_id", F.month("observation_date"), F.dayofmonth("observation_date"))
    baseline = F.avg(TMAX).over(w).cast("double")
    return known.select(
        "station_id",
        "observation_date",
        TMAX,
        baseline.alias("baseline"),
        (F.col(TMAX).cast("double") - baseline).alias("anomaly"),
        F.count(TMAX).over(w).alias("baseline_years"),
    )


def top_hottest_days(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k hottest days per station; ties go to the earlier date."""
    known = _dated(fact).where(F.col(TMAX).isNotNull())
    w = Window.partitionBy("station_id").orderBy(F.col(TMAX).desc(), F.col("observation_date").asc())
    return (
        known.select("station_id", F.row_number().over(w).cast("int").alias("rank"), "observation_date", TMAX)
        .where(F.col("rank") <= k)
    )


def dry_spells(fact: DataFrame) -> DataFrame:
    """Longest run of consecutive dry days (precipitation exactly 0) per station.

    Gaps and islands: consecutive days share ``day number - row number``.
    The earliest spell wins a tie on length.
    """
    dry = _dated(fact).where(F.col(PRCP) == 0).select("station_id", "observation_date")
    order = Window.partitionBy("station_id").orderBy("observation_date")
    islands = dry.withColumn(
        "_island", F.unix_date("observation_date") - F.row_number().over(order)
    )
    spells = islands.groupBy("station_id", "_island").agg(
        F.count(F.lit(1)).cast("int").alias("longest_days"),
        F.min("observation_date").alias("start_date"),
        F.max("observation_date").alias("end_date"),
    )
    best = Window.partitionBy("station_id").orderBy(F.col("longest_days").desc(), F.col("start_date").asc())
    return (
        spells.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("station_id", "longest_days", "start_date", "end_date")
    )


def freeze_thaw_days(fact: DataFrame) -> DataFrame:
    """Days per station and month with a high above zero and a low below zero."""
    both = F.col(TMAX).isNotNull() & F.col(TMIN).isNotNull()
    return (
        _ym(_dated(fact))
        .groupBy("station_id", "year", "month")
        .agg(
            F.count(F.when(both & (F.col(TMAX) > 0) & (F.col(TMIN) < 0), 1)).alias("freeze_thaw_days"),
            F.count(F.when(both, 1)).alias("both_temps_days"),
        )
    )


def heating_degree_days(fact: DataFrame, base: float = HDD_BASE) -> DataFrame:
    """Monthly heating degree days from the mean of each day's high and low."""
    both = _ym(_dated(fact)).where(F.col(TMAX).isNotNull() & F.col(TMIN).isNotNull())
    day_value = F.greatest(F.lit(0), F.lit(base) - (F.col(TMAX) + F.col(TMIN)) / 2)
    return both.groupBy("station_id", "year", "month").agg(
        F.sum(day_value).cast("double").alias("hdd"),
        F.count(F.lit(1)).alias("days_used"),
    )


def snow_season_summary(fact: DataFrame, start_month: int = SNOW_SEASON_START_MONTH) -> DataFrame:
    """Per station and snow season: snow days, total snowfall, first and last snow.

    A season runs from ``start_month`` to the month before it in the next
    year, so one winter is never split at New Year.  Only days reporting
    snowfall count; a season with no such day has no row.
    """
    d = F.col("observation_date")
    season = (F.year(d) - F.when(F.month(d) < start_month, 1).otherwise(0)).cast("int")
    snowy = F.col(SNOW) > 0
    reported = _dated(fact).where(F.col(SNOW).isNotNull())
    return reported.groupBy("station_id", season.alias("season")).agg(
        F.count(F.lit(1)).alias("reported_days"),
        F.count(F.when(snowy, 1)).alias("snow_days"),
        F.sum(SNOW).cast(schemas.WAREHOUSE_VALUE).alias("total_snowfall"),
        F.min(F.when(snowy, d)).alias("first_snow"),
        F.max(F.when(snowy, d)).alias("last_snow"),
    )


def diurnal_temperature_range(fact: DataFrame) -> DataFrame:
    """Mean and widest daily spread between high and low per station and month."""
    both = _ym(_dated(fact)).where(F.col(TMAX).isNotNull() & F.col(TMIN).isNotNull())
    spread = F.col(TMAX) - F.col(TMIN)
    return both.groupBy("station_id", "year", "month").agg(
        F.avg(spread).cast("double").alias("avg_range"),
        F.max(spread).cast("double").alias("max_range"),
        F.count(F.lit(1)).alias("days_used"),
    )


def station_coverage(fact: DataFrame) -> DataFrame:
    """Days per station and year that carry each core measure."""
    out = (
        _dated(fact)
        .withColumn("year", F.year("observation_date").cast("int"))
        .groupBy("station_id", "year")
        .agg(
            F.count(F.lit(1)).alias("days_any"),
            F.count(TMAX).alias("days_tmax"),
            F.count(TMIN).alias("days_tmin"),
            F.count(PRCP).alias("days_prcp"),
            F.count(SNOW).alias("days_snow"),
        )
    )
    return out.withColumn(
        "days_in_year", F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))).cast("int")
    )


def daily_network_summary(fact: DataFrame) -> DataFrame:
    """Stations reporting, mean and highest high, total precipitation per day.

    The fact holds one row per station and day, so counting its non-null
    station ids per day counts distinct stations without a distinct
    aggregate.
    """
    return (
        _dated(fact)
        .groupBy("observation_date")
        .agg(
            F.count("station_id").alias("stations"),
            _mean(TMAX).alias("mean_tmax"),
            F.max(TMAX).alias("max_tmax"),
            F.sum(PRCP).cast(schemas.WAREHOUSE_VALUE).alias("total_precip"),
        )
    )


def station_year_extremes(fact: DataFrame) -> DataFrame:
    """Highest high and lowest low per station and year, with their earliest days."""
    rows = (
        _dated(fact)
        .where(F.col(TMAX).isNotNull() | F.col(TMIN).isNotNull())
        .withColumn("year", F.year("observation_date").cast("int"))
    )
    day = F.unix_date("observation_date")
    hot = F.max(F.when(F.col(TMAX).isNotNull(), F.struct(F.col(TMAX).alias("v"), (-day).alias("d"))))
    cold = F.min(F.when(F.col(TMIN).isNotNull(), F.struct(F.col(TMIN).alias("v"), day.alias("d"))))
    out = rows.groupBy("station_id", "year").agg(hot.alias("_hot"), cold.alias("_cold"))
    return out.select(
        "station_id",
        "year",
        F.col("_hot.v").alias("max_tmax"),
        F.date_from_unix_date(-F.col("_hot.d")).alias("max_tmax_date"),
        F.col("_cold.v").alias("min_tmin"),
        F.date_from_unix_date(F.col("_cold.d")).alias("min_tmin_date"),
    )


def gap_filled_tmax(fact: DataFrame, max_gap: int = MAX_FILLED_GAP_DAYS) -> DataFrame:
    """Daily highs with short gaps filled by straight-line interpolation.

    A gap is 1 to ``max_gap`` consecutive days without a known high lying
    strictly between two known days of the same station; edges and longer
    gaps stay unfilled.  Each known day looks ahead to the next known day and
    emits itself and the missing days in between, so the work is one pass over
    the fact: one window and one bounded explode per known day.
    """
    known = _dated(fact).where(F.col(TMAX).isNotNull()).select(
        "station_id", "observation_date", F.col(TMAX).cast("double").alias("tmax")
    )
    w = Window.partitionBy("station_id").orderBy("observation_date")
    nxt = known.withColumn("_next_date", F.lead("observation_date").over(w)).withColumn(
        "_next_tmax", F.lead("tmax").over(w)
    )
    span = F.datediff("_next_date", "observation_date")
    last_step = F.when((span >= 2) & (span <= max_gap + 1), span - 1).otherwise(0)
    days = nxt.select("*", span.alias("_span"), F.explode(F.sequence(F.lit(0), last_step)).alias("_step"))
    filled = F.col("_step") > 0
    between = F.col("tmax") + (F.col("_next_tmax") - F.col("tmax")) * F.col("_step") / F.col("_span")
    return days.select(
        "station_id",
        F.date_add("observation_date", F.col("_step")).alias("observation_date"),
        F.when(filled, between).otherwise(F.col("tmax")).alias("tmax"),
        filled.alias("filled"),
    )


def impute_missing_tmax(fact: DataFrame) -> DataFrame:
    """Predict the daily high from the low for days that report only a low.

    Each station's least-squares line ``tmax = intercept + slope * tmin`` is
    fitted from its days with both values, using five running sums that
    aggregate map-side; the fit is joined back to the days to predict.  A
    station with one training day, or with no spread in its lows, falls back
    to its mean difference between high and low (``method`` 'offset'); a
    station with no training day gets no prediction (``method`` 'none').
    """
    dated = _dated(fact)
    x = F.col(TMIN).cast("double")
    y = F.col(TMAX).cast("double")
    train = dated.where(F.col(TMAX).isNotNull() & F.col(TMIN).isNotNull())
    fit = train.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("training_days"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
    )
    fit = fit.select(
        "station_id",
        "training_days",
        F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx")).alias("slope"),
        "_mx",
        "_my",
    ).withColumn(
        "intercept",
        F.when(F.col("slope").isNotNull(), F.col("_my") - F.col("slope") * F.col("_mx")).otherwise(
            F.col("_my") - F.col("_mx")
        ),
    )
    targets = dated.where(F.col(TMAX).isNull() & F.col(TMIN).isNotNull()).select(
        "station_id", "observation_date", TMIN
    )
    joined = targets.join(fit, "station_id", "left")
    tmin = F.col(TMIN).cast("double")
    predicted = (
        F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * tmin)
        .when(F.col("training_days").isNotNull(), tmin + F.col("intercept"))
    )
    method = (
        F.when(F.col("slope").isNotNull(), F.lit("linear"))
        .when(F.col("training_days").isNotNull(), F.lit("offset"))
        .otherwise(F.lit("none"))
    )
    return joined.select(
        "station_id",
        "observation_date",
        TMIN,
        predicted.alias("predicted_tmax"),
        method.alias("method"),
        "slope",
        "intercept",
        F.coalesce(F.col("training_days"), F.lit(0)).alias("training_days"),
    )

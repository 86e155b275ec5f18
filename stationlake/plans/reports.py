"""Reports, audits and checks built from the input tables.

Each function takes a session and the folder holding the input tables and
returns the report as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.keys import object_key
from stationlake.operators import audits, climate, history, landing, marts, quality, requests, sketches, staging
from stationlake.sinks import tables as sink
from stationlake.sinks.workspace import new_scratch
from stationlake.sources import bronze
from stationlake.sources import tables as src

# Reference day of the freshness report.
FRESHNESS_AS_OF = "2024-12-31"

# Default range scanned for landing-zone gaps.
GAP_SCAN_START = dt.date(2024, 10, 1)
GAP_SCAN_END = dt.date(2024, 11, 30)


def _raw(spark, tables_dir):
    return src.raw_readings(spark, tables_dir)


def _silver(spark, tables_dir):
    return staging.silver_warehouse(_raw(spark, tables_dir))


def _fact(spark, tables_dir):
    return marts.fact_wide(_silver(spark, tables_dir))


def _current(spark, tables_dir):
    return bronze.current_objects(src.bronze_objects(spark, tables_dir))


# Climate reports over the wide fact.

def station_monthly_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means, extremes, precipitation and snow days per station."""
    return climate.station_monthly_climate(_fact(spark, tables_dir))


def rolling_7day_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day precipitation per station and day."""
    return climate.rolling_7day_precipitation(_fact(spark, tables_dir))


def snow_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snow days, total snowfall and first and last snow per station and winter."""
    return climate.snow_season_summary(_fact(spark, tables_dir))


def unit_normalised_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide fact with values of stations that report tenths converted."""
    return history.unit_normalised_fact(_fact(spark, tables_dir))


def reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of every reading's values."""
    return history.reading_history(_raw(spark, tables_dir))


def diurnal_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and widest daily high-low spread per station and month."""
    return climate.diurnal_temperature_range(_fact(spark, tables_dir))


def temperature_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily high against the station's mean for that calendar day."""
    return climate.temperature_anomaly(_fact(spark, tables_dir))


def top_hottest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five hottest days per station."""
    return climate.top_hottest_days(_fact(spark, tables_dir))


def dry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of dry days per station."""
    return climate.dry_spells(_fact(spark, tables_dir))


def freeze_thaw_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freeze-thaw days per station and month."""
    return climate.freeze_thaw_days(_fact(spark, tables_dir))


def heating_degree_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly heating degree days per station."""
    return climate.heating_degree_days(_fact(spark, tables_dir))


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per station and year carrying each core measure."""
    return climate.station_coverage(_fact(spark, tables_dir))


def daily_network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide daily view."""
    return climate.daily_network_summary(_fact(spark, tables_dir))


def station_year_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly temperature extremes per station with their days."""
    return climate.station_year_extremes(_fact(spark, tables_dir))


def gap_filled_tmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily highs with short gaps interpolated."""
    return climate.gap_filled_tmax(_fact(spark, tables_dir))


def impute_missing_tmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted highs for days that report only a low."""
    return climate.impute_missing_tmax(_fact(spark, tables_dir))


def approx_tmax_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile of highs per station and month."""
    return sketches.tmax_quantiles(_fact(spark, tables_dir))


# Raw-table audits.

def revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings revised after first load."""
    return audits.revision_audit(_raw(spark, tables_dir))


def ingestion_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag between observation and ingestion per datatype."""
    return audits.ingestion_lag_profile(_raw(spark, tables_dir))


def late_arrivals_outside_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded beyond the refresh window."""
    return audits.late_arrivals_outside_lookback(_raw(spark, tables_dir))


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated raw rows."""
    return audits.duplicate_raw_rows(_raw(spark, tables_dir))


def tie_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose survivor is decided by a tie-break."""
    return audits.tie_conflicts(_raw(spark, tables_dir))


def null_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose latest version is null."""
    return audits.null_revisions(_raw(spark, tables_dir))


def sentinel_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value sentinels per station and datatype, raw and in silver."""
    raw = _raw(spark, tables_dir)
    return audits.sentinel_values(raw)


def datatype_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue of reading codes."""
    return audits.datatype_catalog(_raw(spark, tables_dir))


def station_freshness(spark: SparkSession, tables_dir: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """How current each configured station's clean data is."""
    raw = _raw(spark, tables_dir)
    configured = src.configured_stations(src.station_list(spark, tables_dir))
    return audits.station_freshness(configured, raw, as_of)


def unlisted_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings from stations absent from the station list."""
    return audits.unlisted_station_readings(_raw(spark, tables_dir), src.station_list(spark, tables_dir))


def out_of_range_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings the temperature bound removes from silver."""
    return audits.out_of_range_readings(_raw(spark, tables_dir))


def approx_distinct_stations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting stations per observation day."""
    return sketches.distinct_stations_per_day(_raw(spark, tables_dir))


def approx_heavy_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations contributing the largest share of raw rows."""
    return sketches.heavy_stations(_raw(spark, tables_dir))


# Landing zone and API answer log.

def empty_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current objects that contribute no readings, and why."""
    return landing.empty_payloads(_current(spark, tables_dir))


def page_limit_saturation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current objects that hit the API's page limit."""
    return landing.page_limit_saturation(_current(spark, tables_dir))


def bronze_rewrite_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed objects written more than once."""
    return landing.bronze_rewrite_history(src.bronze_objects(spark, tables_dir))


def station_record_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose station field disagrees with their object's key."""
    return landing.station_record_mismatch(_current(spark, tables_dir))


def bronze_raw_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed record counts against loaded raw rows per partition."""
    return landing.bronze_raw_reconciliation(_current(spark, tables_dir), _raw(spark, tables_dir))


def variant_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse against lake cleaning of the same landed readings."""
    return landing.variant_reconciliation(_current(spark, tables_dir))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows a load would write per landed partition, plus a total row."""
    from stationlake.functions import payload as P

    per = _current(spark, tables_dir).select(*bronze.OBJECT_KEY, P.record_count("body").alias("rows"))
    total = per.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows")).select(
        F.lit(None).cast("string").alias("station_id"), F.lit(None).cast("date").alias("ingestion_date"), "rows"
    )
    return per.unionByName(total)


def missing_bronze_partitions(spark: SparkSession, tables_dir: str, start: dt.date = GAP_SCAN_START,
                              end: dt.date = GAP_SCAN_END) -> DataFrame:
    """Configured station-days in a range with no landed object."""
    configured = src.configured_stations(src.station_list(spark, tables_dir))
    expected = configured.select(
        "station_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("ingestion_date")
    )
    present = src.bronze_objects(spark, tables_dir).select(*bronze.OBJECT_KEY).distinct()
    missing = expected.join(present, bronze.OBJECT_KEY, "left_anti")
    return missing.select(*bronze.OBJECT_KEY, object_key("station_id", "ingestion_date").alias("object_key"))


def _calendar_requests(spark, tables_dir) -> DataFrame:
    configured = src.configured_stations(src.station_list(spark, tables_dir))
    run_dates = [r[0] for r in requests.calendar_run_dates(src.run_calendar(spark, tables_dir)).collect()]
    return requests.request_grid(configured, run_dates)


def request_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-day requests of every run in the calendar."""
    return _calendar_requests(spark, tables_dir)


def fetch_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar request resolved against the recorded API answers."""
    return requests.resolve_requests(_calendar_requests(spark, tables_dir), src.api_responses(spark, tables_dir))


def fetch_retry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: first-try successes, retried successes and failures."""
    return requests.fetch_retry_stats(fetch_payloads(spark, tables_dir))


def api_error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded answers per attempt and outcome class."""
    return requests.api_error_breakdown(src.api_responses(spark, tables_dir))


# Single checks.

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts in the raw table's required columns."""
    raw = _raw(spark, tables_dir)
    cols = ["station_id", "observation_date", "ingestion_date"]
    counts = raw.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])
    return counts.select(F.inline(rows)).select(
        "column_name", "failures", (F.col("failures") == 0).alias("passed")
    )


def check_unique_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids listed more than once."""
    return quality.unique_violations(src.station_list(spark, tables_dir), "station_id")


def check_accepted_datatypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver datatypes the marts do not accept, with reading counts."""
    return quality.accepted_values_violations(_silver(spark, tables_dir), "datatype", audits.ACCEPTED_DATATYPES)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide-fact keys without a parent in their dimension.

    Silver is written once under the checkpoint folder: the fact and both
    dimensions, which are read several times, then start from it.
    """
    silver = sink.replace_table(_silver(spark, tables_dir), new_scratch(spark, "silver"))
    fact = marts.fact_wide(silver)
    parents = {
        "station_key": (marts.dim_station(silver), "station_key"),
        "date_key": (marts.dim_date(silver, padded_names=True), "date_key"),
    }
    parts = [
        quality.relationship_violations(fact, col, parent, pcol).select(
            "observation_key", F.lit(col).alias("key_column"), F.col(col).alias("key_value")
        )
        for col, (parent, pcol) in parents.items()
    ]
    return parts[0].unionByName(parts[1])


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated station-day-datatype combinations in lake silver."""
    silver = staging.silver_lake(_current(spark, tables_dir))
    return quality.unique_combination_violations(silver, staging.READING_KEY)

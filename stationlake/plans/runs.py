"""Writing jobs run from the input tables in a fresh workspace.

Each function copies the given tables into a new workspace under the shared
checkpoint folder (the landing store from the landing log, the raw table
from the raw readings), runs the job there, and returns what the job
reports.  Defaults are derived from the tables: a daily run takes the
calendar's latest scheduled run date, a load the last day every configured
station has landed, and a backfill the widest range the calendar requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import staging
from stationlake.plans import incremental, jobs, named, repairs, views
from stationlake.sinks.json_objects import land_json
from stationlake.sinks.workspace import new_scratch
from stationlake.sources import bronze, inventory
from stationlake.sources import tables as src

# The first run that the answer log covers.
FIRST_RUN = dt.date(2024, 12, 1)

# The range of days that sequential daily loads replay by default.
SEQUENTIAL_START = dt.date(2024, 11, 1)
SEQUENTIAL_END = dt.date(2024, 11, 30)


def latest_scheduled_run(spark: SparkSession, tables_dir: str) -> dt.date:
    """The most recent scheduled run date of the calendar."""
    cal = src.run_calendar(spark, tables_dir)
    return cal.where(F.col("mode") == "scheduled").agg(F.max("run_date")).first()[0]


def last_fully_landed_day(spark: SparkSession, tables_dir: str) -> dt.date | None:
    """The latest day on which every configured station has a landed object.

    Object keys are reduced to distinct (station, day) pairs of configured
    stations and counted per day; the station list is small, so the
    semi-join broadcasts it.  Without such a day, the latest landed day of
    any configured station is returned (a load of it then reports what is
    missing), or None when nothing has landed.
    """
    configured = _configured(spark, tables_dir)
    keys = (
        src.bronze_objects(spark, tables_dir)
        .select(*bronze.OBJECT_KEY)
        .join(configured, "station_id", "left_semi")
        .distinct()
    )
    per_day = keys.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("stations"))
    total = configured.count()
    full, latest = per_day.agg(
        F.max(F.when(F.col("stations") == total, F.col("ingestion_date"))),
        F.max("ingestion_date"),
    ).first()
    return full or latest


def calendar_backfill_range(spark: SparkSession, tables_dir: str) -> tuple[dt.date, dt.date] | None:
    """The widest valid backfill range the run calendar requests.

    Backfills that start after they end, or lack a bound, are skipped; among
    equally wide ranges the one requested last wins.  None without any.
    """
    cal = src.run_calendar(spark, tables_dir)
    valid = cal.where(
        (F.col("mode") == "backfill") & (F.col("start_date") <= F.col("end_date"))
    )
    row = valid.orderBy(
        F.datediff("end_date", "start_date").desc(), F.col("triggered_at").desc(), F.col("run_id").desc()
    ).select("start_date", "end_date").first()
    return (row.start_date, row.end_date) if row is not None else None


# A range with no day in it: its start lies after its end.
EMPTY_RANGE = (dt.date.max, dt.date.min)


def _backfill_range(spark: SparkSession, tables_dir: str, start: dt.date | None,
                    end: dt.date | None) -> tuple[dt.date, dt.date]:
    """The given bounds, completed from the calendar's widest backfill request.

    Without such a request the latest scheduled run date is used as a
    one-day range, and without that the range is empty.
    """
    if start is not None and end is not None:
        return start, end
    requested = calendar_backfill_range(spark, tables_dir)
    if requested is None:
        day = latest_scheduled_run(spark, tables_dir)
        requested = (day, day) if day is not None else EMPTY_RANGE
    return (start or requested[0], end or requested[1])


def _current(spark, tables_dir):
    return bronze.current_objects(src.bronze_objects(spark, tables_dir))


def _configured(spark, tables_dir):
    return src.configured_stations(src.station_list(spark, tables_dir))


def _workspace(spark: SparkSession, tables_dir: str, purpose: str, store: bool = True, raw: bool = False):
    ws = jobs.new_workspace(spark, purpose)
    if store:
        jobs.seed_store(spark, ws, src.bronze_objects(spark, tables_dir))
    if raw:
        jobs.seed_raw(spark, ws, src.raw_readings(spark, tables_dir))
    return ws


def refresh_bronze(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Fetch and land the run date and the three days before for every configured station."""
    run_date = run_date or latest_scheduled_run(spark, tables_dir)
    ws = _workspace(spark, tables_dir, "refresh")
    result = jobs.refresh_bronze(spark, ws, _configured(spark, tables_dir), src.api_responses(spark, tables_dir), run_date)
    return result.outcomes


def load_raw_for_run_date(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None,
                          lookback_days: int = 0) -> DataFrame:
    """Replace the run date's raw partitions of every configured station.

    Without a run date, the last fully landed day is loaded; when nothing
    has landed for any configured station, nothing is loaded.
    """
    run_date = run_date or last_fully_landed_day(spark, tables_dir)
    if run_date is None:
        return spark.createDataFrame([], jobs.LOAD_COUNTS)
    ws = _workspace(spark, tables_dir, "load", raw=True)
    return jobs.load_raw(spark, ws, _configured(spark, tables_dir), run_date, lookback_days)


def live_silver_warehouse(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Publish warehouse silver as a view, load a day afterwards, and return what the same view then shows."""
    ws = _workspace(spark, tables_dir, "live-warehouse", raw=True)
    view = f"warehouse.{named.SILVER}"
    views.publish_warehouse_silver(spark, ws.raw, view)
    jobs.load_raw(spark, ws, _configured(spark, tables_dir), run_date or last_fully_landed_day(spark, tables_dir))
    return spark.table(view)


def live_silver_lake(spark: SparkSession, tables_dir: str, run_date: dt.date = FIRST_RUN) -> DataFrame:
    """Publish lake silver as a view, land a run's payloads afterwards, and return what the same view then shows."""
    ws = _workspace(spark, tables_dir, "live-lake")
    view = f"lake.{named.SILVER}"
    views.publish_lake_silver(spark, ws.bronze, view)
    jobs.refresh_bronze(spark, ws, _configured(spark, tables_dir), src.api_responses(spark, tables_dir), run_date)
    return spark.table(view)


def land_and_read_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every current object as a JSON file, and read lake silver from the files in place."""
    path = new_scratch(spark, "landing")
    land_json(_current(spark, tables_dir), path)
    return staging.typed_records(bronze.json_records(spark, path), "ingestion_date")


def publish_named_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the raw table, silver and the marts of both variants by name, with the rows each name returns."""
    return named.publish_marts(spark, _workspace(spark, tables_dir, "named", raw=True))


def incremental_fact_wide(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Load a run date and merge it into the published wide fact; the station-days that changed.

    Without a run date, the last fully landed day is loaded; without one, nothing.
    """
    ws = _workspace(spark, tables_dir, "incremental", raw=True)
    incremental.publish_fact(spark, ws)
    run_date = run_date or last_fully_landed_day(spark, tables_dir)
    days = [run_date] if run_date is not None else []
    return incremental.load_and_merge(spark, ws, _configured(spark, tables_dir), days)


def warehouse_daily_run(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None,
                        lookback_days: int = 0, gate: bool = True) -> DataFrame:
    """Daily warehouse run: refresh, load, rebuild and check, gated."""
    run_date = run_date or latest_scheduled_run(spark, tables_dir)
    ws = _workspace(spark, tables_dir, "warehouse-run", raw=True)
    return jobs.warehouse_daily_run(
        spark, ws, _configured(spark, tables_dir), src.api_responses(spark, tables_dir), run_date, lookback_days, gate
    )


def lake_daily_run(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None,
                   gate: bool = True) -> DataFrame:
    """Daily lake run: refresh, then rebuild and check the long star schema."""
    run_date = run_date or latest_scheduled_run(spark, tables_dir)
    ws = _workspace(spark, tables_dir, "lake-run")
    return jobs.lake_daily_run(
        spark, ws, _configured(spark, tables_dir), src.api_responses(spark, tables_dir), run_date, gate
    )


def backfill_warehouse(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    """Backfill a range of run dates into the warehouse; rows loaded per partition.

    Without a range, the calendar's widest backfill request is run.
    """
    start, end = _backfill_range(spark, tables_dir, start, end)
    ws = _workspace(spark, tables_dir, "backfill-warehouse", raw=True)
    counts, _ = jobs.backfill_warehouse(
        spark, ws, _configured(spark, tables_dir), src.api_responses(spark, tables_dir), start, end
    )
    return counts


def backfill_lake(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Backfill a range of run dates into the lake; the published long fact.

    Without a range, the calendar's widest backfill request is run.
    """
    start, end = _backfill_range(spark, tables_dir, start, end)
    ws = _workspace(spark, tables_dir, "backfill-lake")
    fact, _ = jobs.backfill_lake(
        spark, ws, _configured(spark, tables_dir), src.api_responses(spark, tables_dir), start, end
    )
    return fact


def replay_run_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every calendar request in trigger order; the final wide fact."""
    ws = _workspace(spark, tables_dir, "replay", raw=True)
    jobs.replay_calendar(
        spark, ws, _configured(spark, tables_dir), src.api_responses(spark, tables_dir),
        src.run_calendar(spark, tables_dir),
    )
    _, built = jobs.build_warehouse(spark, ws, gate=False)
    return built["fact"]


def sequential_daily_loads(spark: SparkSession, tables_dir: str, start: dt.date = SEQUENTIAL_START,
                           end: dt.date = SEQUENTIAL_END) -> DataFrame:
    """Load each day of a range in order, as scheduled loads would; the final raw table."""
    ws = _workspace(spark, tables_dir, "sequential", raw=True)
    jobs.sequential_loads(spark, ws, _configured(spark, tables_dir), start, end)
    return jobs.read_raw(spark, ws)


def reload_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the whole raw table with the given rows; the table read back."""
    ws = jobs.new_workspace(spark, "reload")
    jobs.reload_raw(spark, ws, src.raw_readings(spark, tables_dir))
    return jobs.read_raw(spark, ws)


def rebuild_warehouse_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recreate the warehouse from the landed payloads alone; the new wide fact."""
    return repairs.rebuild_from_bronze(spark, _workspace(spark, tables_dir, "rebuild"))


def quarantine_and_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set bad raw rows aside so that the gated build runs through; the rows set aside."""
    ws = jobs.new_workspace(spark, "quarantine")
    quarantine, report = repairs.quarantine_and_build(spark, ws, src.raw_readings(spark, tables_dir))
    failed = [r.check_id for r in report.where("status != 'pass'").collect()]
    if failed:
        raise jobs.RunFailed(f"checks failed in spite of the quarantine: {failed}")
    return quarantine


def sync_raw_with_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the raw partitions that lag behind their landed objects; those partitions."""
    return repairs.sync_raw_with_bronze(spark, _workspace(spark, tables_dir, "sync", raw=True))


def lake_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the gold folder that a lake build publishes, with their sizes."""
    ws = jobs.new_workspace(spark, "inventory")
    jobs.build_lake(spark, ws, gate=False, objects=_current(spark, tables_dir))
    return inventory.list_files(spark, ws.gold)


def quality_report_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All warehouse checks over the raw table, silver and the wide star schema, ungated."""
    ws = jobs.new_workspace(spark, "quality-warehouse")
    report, _ = jobs.build_warehouse(spark, ws, gate=False, raw=src.raw_readings(spark, tables_dir))
    return report


def quality_report_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lake checks over lake silver and the long star schema, ungated."""
    ws = jobs.new_workspace(spark, "quality-lake")
    report, _ = jobs.build_lake(spark, ws, gate=False, objects=_current(spark, tables_dir))
    return report

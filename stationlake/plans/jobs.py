"""Batch jobs that write: refresh the landing zone, load raw, rebuild marts.

A :class:`Workspace` holds one deployment's tables under one folder:

* ``bronze``: the landing store, one row per current object (station and
  requested day), partitioned by the requested day's month (or the day);
* ``raw``: the warehouse raw table, partitioned by the ingestion day's
  month (or the day);
* ``warehouse``: silver, both dimensions and the wide fact, rebuilt in full;
* ``lake``: the lake dimensions; ``gold``: the published long fact.

Each write replaces exactly what it owns, so every job can be rerun.  Jobs
fail loudly (:class:`RunFailed`) when a fetch fails or an object is missing,
after keeping any objects already fetched.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake import schemas
from stationlake.functions.keys import object_key
from stationlake.functions.payload import is_json
from stationlake.operators import marts, quality, requests, staging
from stationlake.plans import views
from stationlake.sinks import partitions as parts
from stationlake.sinks import tables as sink
from stationlake.sinks.workspace import new_scratch
from stationlake.sources import bronze

# The landing store: one row per current object, partitioned by requested month.
BRONZE_STORE = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

DATE_COLUMN = "ingestion_date"
OBJECT_KEY = bronze.OBJECT_KEY

LOAD_COUNTS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


REFRESH_RUNS = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("failed_requests", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


class RunFailed(RuntimeError):
    """A run stopped: a request failed every attempt or an object is missing."""


class MissingObjects(RunFailed):
    """Expected landed objects are absent; nothing was loaded."""


class InvalidObjects(RunFailed):
    """Landed objects do not hold valid JSON; nothing was loaded."""


@dataclass(frozen=True)
class Workspace:
    """Locations of one deployment's tables.

    ``partition_unit`` splits the landing store and the raw table by month
    (the default) or by day; a deployment whose raw table holds terabytes
    per month chooses day, so that a daily load rewrites one day.
    """

    root: str
    partition_unit: str = "month"

    @property
    def bronze(self) -> parts.DatePartitionedTable:
        return parts.DatePartitionedTable(
            os.path.join(self.root, "bronze"), BRONZE_STORE, DATE_COLUMN, self.partition_unit
        )

    @property
    def raw(self) -> parts.DatePartitionedTable:
        return parts.DatePartitionedTable(
            os.path.join(self.root, "raw"), schemas.RAW_READINGS, DATE_COLUMN, self.partition_unit
        )

    @property
    def maintained_fact(self) -> parts.DatePartitionedTable:
        """The wide fact in a form that single station-days can be replaced in."""
        return parts.DatePartitionedTable(
            os.path.join(self.root, "maintained_fact"), schemas.FACT_WIDE, "observation_date", self.partition_unit
        )

    def warehouse(self, name: str) -> str:
        return os.path.join(self.root, "warehouse", name)

    def lake(self, name: str) -> str:
        return os.path.join(self.root, "lake", name)

    @property
    def quarantine(self) -> str:
        """Raw rows set aside, with the checks they break."""
        return os.path.join(self.root, "quarantine")

    @property
    def refresh_runs(self) -> str:
        """Log of refreshes: run date, failed requests, and whether the run succeeded."""
        return os.path.join(self.root, "refresh_runs")

    @property
    def gold(self) -> str:
        return os.path.join(self.root, "gold")

    @property
    def gold_fact(self) -> str:
        return os.path.join(self.gold, "fact_observations")


def new_workspace(spark: SparkSession, purpose: str, partition_unit: str = "month") -> Workspace:
    """A fresh workspace under the shared checkpoint folder."""
    return Workspace(new_scratch(spark, purpose), partition_unit)


# Landing store.

def read_store(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Current objects of the landing store as (station_id, ingestion_date, written_at, body)."""
    return ws.bronze.read(spark)


def land_objects(spark: SparkSession, ws: Workspace, objects: DataFrame) -> None:
    """Write objects to their station and day keys, overwriting those keys only."""
    ws.bronze.replace_keyed_rows(spark, OBJECT_KEY, objects.select(*OBJECT_KEY), objects)


def seed_store(spark: SparkSession, ws: Workspace, log: DataFrame) -> None:
    """Fill an empty landing store with the current objects of a landing log."""
    ws.bronze.replace_all(bronze.current_objects(log))


def seed_raw(spark: SparkSession, ws: Workspace, raw: DataFrame) -> None:
    """Fill the raw table with existing raw rows (repeats and nulls kept)."""
    ws.raw.replace_all(raw)


def read_raw(spark: SparkSession, ws: Workspace) -> DataFrame:
    return ws.raw.read(spark)


# Refresh.

@dataclass(frozen=True)
class RefreshResult:
    outcomes: DataFrame
    failed_requests: int


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame under the checkpoint folder and read it back.

    Cuts lineage so that later actions neither recompute nor re-request it.
    """
    path = os.path.join(new_scratch(spark, purpose), "data")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_grouped(spark: SparkSession, df: DataFrame, purpose: str, columns: Sequence[str]) -> DataFrame:
    """Stage a DataFrame in buckets of the columns.

    Later grouping by these columns, or by these and more, needs no shuffle.
    Spark keeps buckets only for catalog tables, so the files have a name there
    until they are read back.
    """
    path = new_scratch(spark, purpose)
    name = os.path.basename(path).replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").option("path", path).bucketBy(buckets, *columns).saveAsTable(name)
    staged = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return staged


def resolve_runs(spark: SparkSession, configured: DataFrame, responses: DataFrame,
                 run_dates: Sequence[dt.date]) -> DataFrame:
    """Every request of the runs with its outcome and write time, staged once.

    Staging cuts the lineage, so checks and landing that follow read the
    resolution instead of joining the answer log again.  Only answers to
    these runs are read from the log.  Rows are sorted by run date, so that
    one run's requests can be read without the others.
    """
    grid = requests.request_grid(configured, run_dates)
    answers = responses.where(F.col("requested_on").isin(list(run_dates)))
    return stage(spark, requests.resolve_with_arrival(grid, answers).sortWithinPartitions("requested_on"), "fetch")


def land_successes(spark: SparkSession, ws: Workspace, resolved: DataFrame) -> None:
    """Land, per key, the body of the latest run date whose request succeeded.

    Keys with no success keep their earlier object.  The object's write time
    is the time the successful answer arrived, so reruns write the same rows.
    """
    wins = resolved.where(F.col("outcome") == "ok").groupBy("station_id", "target_date").agg(
        F.max(F.struct("requested_on", "written_at", "body")).alias("_w")
    )
    objects = wins.select(
        "station_id",
        F.col("_w.written_at").alias("written_at"),
        F.col("_w.body").alias("body"),
        F.col("target_date").alias("ingestion_date"),
    )
    land_objects(spark, ws, objects)


def fetch_and_land(spark: SparkSession, ws: Workspace, configured: DataFrame, responses: DataFrame,
                   run_dates: Sequence[dt.date]) -> DataFrame:
    """Resolve the runs' requests and land, per key, the latest run's success.

    Returns every request's resolution (staged).
    """
    resolved = resolve_runs(spark, configured, responses, run_dates)
    land_successes(spark, ws, resolved)
    return resolved


def _refresh(spark: SparkSession, ws: Workspace, resolved: DataFrame, run_date: dt.date) -> RefreshResult:
    """Land and log one run, given its resolved requests."""
    land_successes(spark, ws, resolved)
    failed = resolved.where(F.col("outcome") != "ok").count()
    run = (run_date, failed, "failed" if failed else "succeeded")
    spark.createDataFrame([run], REFRESH_RUNS).write.mode("append").parquet(ws.refresh_runs)
    return RefreshResult(requests.refresh_outcomes(resolved), failed)


def refresh_bronze(spark: SparkSession, ws: Workspace, configured: DataFrame, responses: DataFrame,
                   run_date: dt.date) -> RefreshResult:
    """Fetch the run date and the three days before for every configured station.

    Successful payloads overwrite their objects; other objects stay.  The
    outcome table lists every request.  The run is added to the workspace's
    ``refresh_runs``, marked failed if any request failed.
    """
    result = _refresh(spark, ws, resolve_runs(spark, configured, responses, [run_date]), run_date)
    views.publish_lake_silver(spark, ws.bronze, "lake_stg_observations")
    return result


# Load.

def expected_partitions(configured: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Every configured station with every day, as (station_id, ingestion_date)."""
    arr = F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")
    return configured.select("station_id", F.explode(arr).alias("ingestion_date"))


def find_missing(expected: DataFrame, objects: DataFrame) -> DataFrame:
    return expected.join(objects.select(*OBJECT_KEY), OBJECT_KEY, "left_anti").select(
        *OBJECT_KEY, object_key("station_id", "ingestion_date").alias("object_key")
    )


def load_partitions(spark: SparkSession, ws: Workspace, configured: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Replace the raw partitions of every configured station on ``days``.

    Missing objects are detected before anything is written.  Each expected
    partition ends up holding exactly its object's records (none for an
    object without records); rows of other partitions stay as they were.
    Returns rows loaded per expected partition.
    """
    ws.raw.ensure(spark)
    days = sorted(set(days))
    expected = stage(spark, expected_partitions(configured, days), "expected")
    if not days:
        return spark.createDataFrame([], LOAD_COUNTS)
    store = ws.bronze.read_dates(spark, days)
    objects = store.join(expected, OBJECT_KEY, "left_semi")
    missing = find_missing(expected, objects)
    n_missing = missing.count()
    if n_missing:
        sample = [r.object_key for r in missing.limit(5).collect()]
        raise MissingObjects(f"{n_missing} landed objects missing, e.g. {sample}")
    new_rows = staging.flatten_to_raw(objects)
    ws.raw.replace_keyed_rows(spark, OBJECT_KEY, expected, new_rows)
    loaded = ws.raw.read_dates(spark, days)
    counts = loaded.groupBy(*OBJECT_KEY).agg(F.count(F.lit(1)).alias("rows_loaded"))
    return expected.join(counts, OBJECT_KEY, "left").select(
        *OBJECT_KEY, F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded")
    )


def load_raw(spark: SparkSession, ws: Workspace, configured: DataFrame, run_date: dt.date,
             lookback_days: int = 0) -> DataFrame:
    """Load the run date (and ``lookback_days`` before it) into the raw table."""
    days = requests.date_range(run_date - dt.timedelta(days=lookback_days or 0), run_date)
    return load_partitions(spark, ws, configured, days)


# Names for SQL users.

def _publish_mart(df: DataFrame, path: str, name: str) -> DataFrame:
    """Replace a mart's table and register it under its name."""
    return sink.publish_view(sink.replace_table(df, path), name)


# Builds with gates.

@dataclass(frozen=True)
class ModelStep:
    name: str
    build: Callable[[Mapping[str, DataFrame]], DataFrame]


def gated_build(spark: SparkSession, steps: Sequence[ModelStep], checks: Sequence[quality.Check],
                inputs: Mapping[str, Sequence[str]], gate: bool) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build models in order, running each model's checks right after it.

    With ``gate``, a model is built only when every check on the models it
    reads passed; otherwise its checks report ``skipped``.  Returns the
    report (one row per check, in suite order) and the built models.
    """
    built: dict[str, DataFrame] = {}
    status: dict[str, bool] = {}
    rows: dict[str, tuple] = {}
    for step in steps:
        model_checks = [c for c in checks if c.model == step.name]
        upstream_ok = all(status.get(m, False) for m in inputs[step.name])
        if gate and not upstream_ok:
            status[step.name] = False
            for c in model_checks:
                rows[c.check_id] = (c.check_id, c.model, None, "skipped")
            continue
        built[step.name] = step.build(built)
        if model_checks:
            result = quality.report(model_checks, built).collect()
            for r in result:
                rows[r.check_id] = (r.check_id, r.model, r.failures, r.status)
            status[step.name] = all(r.status == "pass" for r in result)
        else:
            status[step.name] = True
    report = spark.createDataFrame([rows[c.check_id] for c in checks], quality.REPORT_SCHEMA)
    return report, built


def build_warehouse(spark: SparkSession, ws: Workspace, gate: bool = True,
                    raw: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rebuild silver and the wide star schema from the raw table, gated by checks.

    ``raw`` overrides the workspace's raw table as the source.
    """
    views.publish_warehouse_silver(spark, ws.raw, "stg_observations")
    steps = [
        ModelStep("raw", lambda m: raw if raw is not None else read_raw(spark, ws)),
        ModelStep("silver", lambda m: stage_grouped(
            spark, staging.silver_warehouse(m["raw"]), "silver", staging.STATION_DAY)),
        ModelStep("dim_station", lambda m: _publish_mart(
            marts.dim_station(m["silver"]), ws.warehouse("dim_station"), "dim_station")),
        ModelStep("dim_date", lambda m: _publish_mart(
            marts.dim_date(m["silver"], padded_names=True), ws.warehouse("dim_date"), "dim_date")),
        ModelStep("fact", lambda m: _publish_mart(
            marts.fact_wide(m["silver"], m["dim_station"], m["dim_date"]), ws.warehouse("fact_observations"),
            "fact_observations")),
    ]
    return gated_build(spark, steps, quality.WAREHOUSE_CHECKS, quality.WAREHOUSE_INPUTS, gate)


def build_lake(spark: SparkSession, ws: Workspace, gate: bool = True,
               objects: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rebuild lake silver, both dimensions and the published long fact from the store.

    ``objects`` overrides the workspace's landing store as the source of
    current objects.
    """
    source = (lambda: objects) if objects is not None else (lambda: read_store(spark, ws))
    steps = [
        ModelStep("silver", lambda m: stage(spark, staging.silver_lake(source()), "silver_lake")),
        ModelStep("dim_station", lambda m: _publish_mart(
            marts.dim_station(m["silver"]), ws.lake("dim_station"), "lake_dim_station")),
        ModelStep("dim_date", lambda m: _publish_mart(
            marts.dim_date(m["silver"], padded_names=False), ws.lake("dim_date"), "lake_dim_date")),
        ModelStep("fact", lambda m: _publish_mart(
            marts.fact_long(m["silver"], m["dim_station"], m["dim_date"]), ws.gold_fact, "lake_fact_observations")),
    ]
    return gated_build(spark, steps, quality.LAKE_CHECKS, quality.LAKE_INPUTS, gate)


# Daily runs and backfills.

def warehouse_daily_run(spark: SparkSession, ws: Workspace, configured: DataFrame, responses: DataFrame,
                        run_date: dt.date, lookback_days: int = 0, gate: bool = True) -> DataFrame:
    """Refresh recent payloads, load the run date, rebuild and check the wide star schema."""
    refresh = refresh_bronze(spark, ws, configured, responses, run_date)
    if refresh.failed_requests:
        raise RunFailed(f"{refresh.failed_requests} requests failed for run {run_date}")
    load_raw(spark, ws, configured, run_date, lookback_days)
    report, _ = build_warehouse(spark, ws, gate)
    return report


def lake_daily_run(spark: SparkSession, ws: Workspace, configured: DataFrame, responses: DataFrame,
                   run_date: dt.date, gate: bool = True) -> DataFrame:
    """Refresh recent payloads, then rebuild and check the long star schema."""
    refresh = refresh_bronze(spark, ws, configured, responses, run_date)
    if refresh.failed_requests:
        raise RunFailed(f"{refresh.failed_requests} requests failed for run {run_date}")
    report, _ = build_lake(spark, ws, gate)
    return report


def _check_range_objects(spark: SparkSession, ws: Workspace, configured: DataFrame, resolved: DataFrame,
                         days: Sequence[dt.date]) -> None:
    """Fail before writing when a day of the range would have no object after landing, or one that isn't valid JSON.

    Fetched bodies are valid, so only objects that stay as they are get read.
    """
    ws.bronze.ensure(spark)
    expected = expected_partitions(configured, days)
    fetched = resolved.where(F.col("outcome") == "ok").select("station_id", F.col("target_date").alias("ingestion_date"))
    kept = ws.bronze.read_dates(spark, days).join(fetched, OBJECT_KEY, "left_anti").select(*OBJECT_KEY, is_json("body").alias("valid"))
    present = kept.unionByName(fetched.distinct().withColumn("valid", F.lit(True)))
    state = expected.join(present, OBJECT_KEY, "left").where("valid is null or not valid")
    faults = stage(spark, state.select(object_key("station_id", "ingestion_date").alias("object_key"), "valid"), "faults")
    for fault, condition, error in (("missing", "valid is null", MissingObjects), ("not valid JSON", "not valid", InvalidObjects)):
        found = faults.where(condition)
        n = found.count()
        if n:
            sample = [r.object_key for r in found.limit(5).collect()]
            raise error(f"{n} landed objects {fault}, e.g. {sample}")


def backfill_warehouse(spark: SparkSession, ws: Workspace, configured: DataFrame, responses: DataFrame,
                       start: dt.date, end: dt.date, gate: bool = False) -> tuple[DataFrame, DataFrame]:
    """Backfill run dates ``start``..``end``, load their partitions, rebuild the marts once.

    The whole range is one job: its requests are resolved together and each
    key lands the latest run's success once, instead of replaying day by day.
    Returns (rows loaded per partition, check report).
    """
    days = requests.date_range(start, end)
    if not days:
        empty = spark.createDataFrame([], LOAD_COUNTS)
        return empty, spark.createDataFrame([], quality.REPORT_SCHEMA)
    resolved = resolve_runs(spark, configured, responses, days)
    _check_range_objects(spark, ws, configured, resolved, days)
    land_successes(spark, ws, resolved)
    counts = stage(spark, load_partitions(spark, ws, configured, days), "loaded")
    report, _ = build_warehouse(spark, ws, gate)
    return counts, report


def backfill_lake(spark: SparkSession, ws: Workspace, configured: DataFrame, responses: DataFrame,
                  start: dt.date, end: dt.date, gate: bool = False) -> tuple[DataFrame, DataFrame]:
    """Backfill run dates ``start``..``end`` and rebuild the long star schema once.

    An empty range changes nothing.  Returns (published long fact, check report).
    """
    days = requests.date_range(start, end)
    if not days:
        return read_published_fact(spark, ws), spark.createDataFrame([], quality.REPORT_SCHEMA)
    fetch_and_land(spark, ws, configured, responses, days)
    report, built = build_lake(spark, ws, gate)
    fact = built.get("fact")
    if fact is None:
        fact = read_published_fact(spark, ws)
    return fact, report


def read_published_fact(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The long fact currently published in the gold folder (empty if none)."""
    fact_schema = marts.fact_long(spark.createDataFrame([], schemas.SILVER_LAKE)).schema
    try:
        return spark.read.schema(fact_schema).parquet(ws.gold_fact).select(*fact_schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], fact_schema)


def sequential_loads(spark: SparkSession, ws: Workspace, configured: DataFrame, start: dt.date,
                     end: dt.date) -> list[dt.date]:
    """Load each day of ``start``..``end`` in ascending order, one replacement per day.

    Stops at the first day with a missing object; earlier days stay applied.
    Returns the days that were loaded.
    """
    done = []
    for day in requests.date_range(start, end):
        try:
            load_partitions(spark, ws, configured, [day])
        except MissingObjects:
            break
        done.append(day)
    return done


def reload_raw(spark: SparkSession, ws: Workspace, rows: DataFrame) -> None:
    """Empty the raw table and write exactly ``rows`` in one replacement."""
    ws.raw.replace_all(rows)


def replay_calendar(spark: SparkSession, ws: Workspace, configured: DataFrame, responses: DataFrame,
                    calendar: DataFrame) -> DataFrame:
    """Execute every run of a calendar in trigger order against the warehouse.

    Scheduled and manual runs refresh their run date and load it with their
    lookback; a backfill refreshes and loads its whole range at once.  A run
    whose fetch fails or whose objects are missing is recorded as failed and
    the calendar goes on, as a scheduler would.  The marts are rebuilt once
    by the caller, since every build replaces them in full.  Answers are
    recorded, so the requests of all runs are resolved together beforehand.
    Returns the run log (run_id, run_date, mode, status).
    """
    runs = calendar.orderBy("triggered_at", "run_id").collect()
    run_dates = [r[0] for r in requests.calendar_run_dates(calendar).collect()]
    requested = resolve_runs(spark, configured, responses, run_dates)
    log = []
    for run in runs:
        lookback = run.load_lookback_days or 0
        try:
            if run.mode == "backfill":
                if run.start_date is None or run.end_date is None or run.start_date > run.end_date:
                    log.append((run.run_id, run.run_date, run.mode, "empty"))
                    continue
                days = requests.date_range(run.start_date, run.end_date)
                loaded = requests.date_range(run.start_date - dt.timedelta(days=lookback), run.end_date)
                resolved = requested.where(F.col("requested_on").between(run.start_date, run.end_date))
                _check_range_objects(spark, ws, configured, resolved, loaded)
                land_successes(spark, ws, resolved)
                load_partitions(spark, ws, configured, loaded)
            else:
                refresh = _refresh(spark, ws, requested.where(F.col("requested_on") == run.run_date), run.run_date)
                if refresh.failed_requests:
                    raise RunFailed(f"{refresh.failed_requests} requests failed")
                days = requests.date_range(run.run_date - dt.timedelta(days=lookback), run.run_date)
                load_partitions(spark, ws, configured, days)
            log.append((run.run_id, run.run_date, run.mode, "succeeded"))
        except RunFailed:
            log.append((run.run_id, run.run_date, run.mode, "failed"))
    schema = "run_id BIGINT, run_date DATE, mode STRING, status STRING"
    return spark.createDataFrame(log, schema)

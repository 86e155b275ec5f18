"""Requests to the readings API and their recorded answers.

A run asks for every configured station's readings on the run date and the
days before it.  Answers are resolved against a recorded answer log, so the
whole fetch is a join and an aggregate rather than a loop of HTTP calls.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions import payload as P
from stationlake.functions.keys import object_key

# Days before the run date that each run re-requests.
LOOKBACK_DAYS = 3

# Attempts a caller makes per request before giving up.
MAX_ATTEMPTS = 3

# HTTP status of a successful answer.
HTTP_OK = 200

REQUEST_KEY = ["station_id", "requested_on", "target_date"]


def calendar_run_dates(calendar: DataFrame) -> DataFrame:
    """Distinct run dates the calendar requests.

    Scheduled and manual runs contribute their run date; a backfill
    contributes every day of its inclusive range, none when it starts after
    it ends.  Repeated runs count once.
    """
    single = calendar.where(F.col("mode") != "backfill").select(F.col("run_date").alias("requested_on"))
    ranges = calendar.where(
        (F.col("mode") == "backfill") & (F.col("start_date") <= F.col("end_date"))
    ).select(F.explode(F.sequence("start_date", "end_date")).alias("requested_on"))
    return single.unionByName(ranges).where(F.col("requested_on").isNotNull()).distinct()


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Inclusive list of days; empty when ``start`` is after ``end``."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def request_grid(stations: DataFrame, run_dates: Iterable[dt.date], lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Every (station, run date, target day) request a set of runs makes.

    Run dates are the job's parameters (a control list bounded by the run
    calendar), so they enter as a literal array that each station row
    expands; stations stay distributed.
    """
    dates = sorted(set(run_dates))
    if not dates:
        return stations.select("station_id").where(F.lit(False)).select(
            "station_id",
            F.lit(None).cast("date").alias("requested_on"),
            F.lit(None).cast("date").alias("target_date"),
        )
    runs = F.array(*[F.lit(d) for d in dates])
    per_run = stations.select("station_id", F.explode(runs).alias("requested_on"))
    return per_run.select(
        "station_id",
        "requested_on",
        F.explode(F.sequence(F.date_sub("requested_on", lookback_days), F.col("requested_on"))).alias("target_date"),
    )


def attempt_ok(status: str = "status", body: str = "body"):
    """An answer succeeds when its status is 200 and its body parses as JSON."""
    return F.coalesce(F.col(status) == HTTP_OK, F.lit(False)) & P.is_json(body)


def first_successes(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per request, the first successful attempt within ``max_attempts``, its body and arrival.

    Attempts beyond what a caller makes are never used.  Recorded copies of
    one attempt are identical, so any of them serves.
    """
    usable = responses.where((F.col("attempt") >= 1) & (F.col("attempt") <= max_attempts))
    first = F.min(F.when(attempt_ok(), F.struct("attempt", "body", "responded_at")))
    return (
        usable.groupBy(*REQUEST_KEY)
        .agg(first.alias("_ok"))
        .where(F.col("_ok").isNotNull())
        .select(
            *REQUEST_KEY,
            F.col("_ok.attempt").alias("_first_ok"),
            F.col("_ok.body").alias("_ok_body"),
            F.col("_ok.responded_at").alias("written_at"),
        )
    )


def resolve_with_arrival(grid: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Outcome of every request of a grid, and when its successful answer arrived."""
    ok = first_successes(responses, max_attempts)
    out = grid.join(ok, REQUEST_KEY, "left")
    succeeded = F.col("_first_ok").isNotNull()
    return out.select(
        *REQUEST_KEY,
        F.coalesce(F.col("_first_ok"), F.lit(max_attempts)).cast("int").alias("attempts"),
        F.when(succeeded, F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        F.col("_ok_body").alias("body"),
        F.when(succeeded, P.record_count("_ok_body")).cast("int").alias("record_count"),
        "written_at",
    )


def resolve_requests(grid: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Outcome of every request of a grid against the recorded answers."""
    return resolve_with_arrival(grid, responses, max_attempts).drop("written_at")


def refresh_outcomes(resolved: DataFrame) -> DataFrame:
    """A single run's requests as landing outcomes, one per station and day."""
    return resolved.select(
        "station_id",
        F.col("target_date").alias("ingestion_date"),
        object_key("station_id", "target_date").alias("object_key"),
        "attempts",
        F.when(F.col("outcome") == "ok", F.lit("written")).otherwise(F.lit("failed")).alias("outcome"),
        "body",
    )


def fetch_retry_stats(resolved: DataFrame) -> DataFrame:
    """Per run date: requests, first-try and retried successes, failures, empty payloads."""
    ok = F.col("outcome") == "ok"
    return resolved.groupBy("requested_on").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(ok & (F.col("attempts") == 1), 1)).alias("first_try"),
        F.count(F.when(ok & (F.col("attempts") >= 2), 1)).alias("after_retry"),
        F.count(F.when(~ok, 1)).alias("failed"),
        F.count(F.when(ok & (F.col("record_count") == 0), 1)).alias("empty_ok"),
    )


def api_error_breakdown(responses: DataFrame) -> DataFrame:
    """Recorded answers per attempt number and outcome class."""
    cls = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(attempt_ok(), F.lit("ok"))
        .when(F.col("status") == HTTP_OK, F.lit("bad_body"))
        .otherwise(F.col("status").cast("string"))
    )
    return responses.groupBy("attempt", cls.alias("answer_class")).agg(F.count(F.lit(1)).alias("answers"))

"""Jobs that mend the warehouse: rebuild it, set bad rows aside, catch up with the landing store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import staging
from stationlake.operators.audits import ACCEPTED_DATATYPES
from stationlake.plans import jobs
from stationlake.sinks import tables as sink

# Checks that one row can break by itself, in the order they are reported.
ROW_CHECKS = {
    "raw:not_null:observation_date": "observation_date IS NULL",
    "raw:not_null:ingestion_date": "ingestion_date IS NULL",
    "silver:not_null:datatype": "datatype IS NULL",
    "silver:accepted_values:datatype": f"datatype NOT IN {tuple(ACCEPTED_DATATYPES)}",
}


def rebuild_from_bronze(spark: SparkSession, ws: jobs.Workspace) -> DataFrame:
    """Recreate the raw table and the wide marts from the landed objects alone; the new wide fact.

    No earlier raw row survives.  A body that is not JSON fails the job before
    anything is replaced.
    """
    jobs.reload_raw(spark, ws, staging.flatten_to_raw(jobs.read_store(spark, ws)))
    _, built = jobs.build_warehouse(spark, ws, gate=False)
    return built["fact"]


def quarantine_and_build(spark: SparkSession, ws: jobs.Workspace, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load the rows that break none of ROW_CHECKS, and build the wide marts behind their gate.

    The other rows go to the workspace's quarantine table, unchanged, with the
    checks they break in ``failed_checks``.  Returns (quarantine, check report).
    """
    failed = F.concat_ws(",", *[F.when(F.expr(breaks), F.lit(check)) for check, breaks in ROW_CHECKS.items()])
    judged = raw.withColumn("failed_checks", failed)
    quarantine = sink.replace_table(judged.where("failed_checks != ''"), ws.quarantine)
    jobs.reload_raw(spark, ws, judged.where("failed_checks = ''").drop("failed_checks"))
    report, _ = jobs.build_warehouse(spark, ws, gate=True)
    return quarantine, report


def sync_raw_with_bronze(spark: SparkSession, ws: jobs.Workspace) -> DataFrame:
    """Reload the raw partitions whose rows differ from those of their landed object.

    Refreshes land revisions of earlier days that daily loads do not read
    again.  Returns each reloaded partition with its rows before and after.
    Partitions without a landed object and undated rows stay as they are.
    """
    ws.raw.ensure(spark)
    store = jobs.read_store(spark, ws)
    fresh = jobs.stage(spark, staging.flatten_to_raw(store), "fresh")
    loaded = jobs.read_raw(spark, ws).join(store.select(*jobs.OBJECT_KEY), jobs.OBJECT_KEY, "left_semi")
    both = loaded.withColumn("before", F.lit(1)).withColumn("after", F.lit(0)).unionByName(
        fresh.withColumn("before", F.lit(0)).withColumn("after", F.lit(1))
    )
    copies = both.groupBy(*jobs.OBJECT_KEY, "observation_date", "datatype", "value").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")
    )
    partitions = copies.groupBy(*jobs.OBJECT_KEY).agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), F.bool_or(F.col("before") != F.col("after")).alias("_stale")
    )
    stale = jobs.stage(spark, partitions.where("_stale").drop("_stale"), "stale")
    new_rows = fresh.join(stale, jobs.OBJECT_KEY, "left_semi")
    ws.raw.replace_keyed_rows(spark, jobs.OBJECT_KEY, stale, new_rows)
    return stale

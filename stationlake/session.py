"""A SparkSession configured for the library's batch jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "stationlake", shuffle_partitions: int | None = None,
                  **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones (one station can hold a large share of all rows); the time zone is
    pinned so calendar days never depend on the host, and ANSI mode so that a
    date or number that does not parse fails instead of turning null.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()

"""Tables and views that analysts query by name.

The raw table is ``raw.observations``.  Each variant has a schema of its own,
``warehouse`` and ``lake``, with ``stg_observations`` (silver), ``dim_station``,
``dim_date`` and ``fct_observations``.  Silver is a view over the stored files:
it is computed when read, so it always shows the latest load.  The others are
tables that a new publication replaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import marts
from stationlake.plans import jobs, views
from stationlake.sinks import tables as sink

RAW = "raw.observations"
SILVER = "stg_observations"
DIMENSIONS_AND_FACT = ("dim_station", "dim_date", "fct_observations")


def publish_marts(spark: SparkSession, ws: jobs.Workspace) -> DataFrame:
    """Build both star schemas from the silver views and publish everything by name.

    Every station and day of warehouse silver has a fact row, so its dimensions
    follow from the fact, and silver is computed once for all three.

    Returns one row for each relation: variant, relation, kind (view or table, as
    the catalog has it) and row_count, counted through the name.
    """
    silver = views.publish_warehouse_silver(spark, ws.raw, f"warehouse.{SILVER}")
    fact = sink.replace_table(marts.fact_wide(silver), ws.warehouse("fact_observations"), compression="zstd")
    records = jobs.stage(spark, views.publish_lake_silver(spark, ws.bronze, f"lake.{SILVER}"), "silver_lake")
    built = {
        ("warehouse", "dim_station"): (marts.dim_station(fact), ws.warehouse("dim_station")),
        ("warehouse", "dim_date"): (marts.dim_date(fact, padded_names=True), ws.warehouse("dim_date")),
        ("lake", "dim_station"): (marts.dim_station(records), ws.lake("dim_station")),
        ("lake", "dim_date"): (marts.dim_date(records, padded_names=False), ws.lake("dim_date")),
        ("lake", "fct_observations"): (marts.fact_long(records), ws.gold_fact),
    }
    sink.publish_table(spark, RAW, ws.raw.path, ws.raw.schema)
    sink.publish_table(spark, "warehouse.fct_observations", ws.warehouse("fact_observations"), fact.schema)
    for (schema, relation), (mart, path) in built.items():
        sink.replace_table(mart, path, compression="zstd")
        sink.publish_table(spark, f"{schema}.{relation}", path, mart.schema)
    names = {("warehouse", "observations"): RAW} | {(v, r): f"{v}.{r}" for v in ("warehouse", "lake") for r in (SILVER, *DIMENSIONS_AND_FACT)}
    counts = [
        spark.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(variant).alias("variant"),
            F.lit(relation).alias("relation"),
            F.lit("view" if spark.catalog.getTable(name).tableType == "VIEW" else "table").alias("kind"),
            "row_count",
        )
        for (variant, relation), name in names.items()
    ]
    return reduce(DataFrame.unionAll, counts)

"""Writing tables: full replacement, and names for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str | None = None) -> DataFrame:
    """Rebuild a table in full at ``path`` and return it read back.

    Spark's overwrite save mode replaces the whole previous contents in one
    write, which is how a mart is materialised on every build.  ``compression``
    names a Parquet codec in place of the session's; zstd halves hex keys.
    """
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model as a session view, recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Name the Parquet files under ``path`` as a catalog table, in place of an earlier one of that name.

    Folders that only split the files add no columns.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema, recursiveFileLookup="true")


def publish_live_view(spark: SparkSession, name: str, query: str) -> None:
    """Name a query over files as a view: a catalog view if the name has a schema, else one of the session.

    Spark keeps the text and plans it anew on every read, so rows written after
    the view was made show in it.
    """
    schema = name.rpartition(".")[0]
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(f"CREATE OR REPLACE {'' if schema else 'TEMPORARY '}VIEW {name} AS {query}")

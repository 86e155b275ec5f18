"""Date-partitioned Parquet tables whose keyed rows can be replaced.

Plain Parquet folders support neither DELETE nor MERGE, so a replacement
rewrites whole partitions: for the partitions the touched keys fall in, the
new content is every surviving row (keys not touched) plus the new rows.

The new content is first written beside the table, and then published from
there by Spark's dynamic partition overwrite.  A job that stops before the copy
is complete has changed nothing.  One that stops later leaves the complete copy,
and the next job that writes the table publishes it before anything else, so
that its own replacement starts from whole partitions.

Tables are partitioned by the month (default) or the day of a date column.
Whole-table scans (every build rereads the full raw table) dominate the cost
of a run, so rewriting a touched month is second-order, and thirty times
fewer partitions keep listings fast and files large while a table is small
or medium.  A very large table is better split by day: a daily load then
rewrites one day, not a month, and every partition still holds many files'
worth of rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.sources.inventory import file_system

# Partition units a table may be split by.
PARTITION_UNITS = ("month", "day")

# Spark's folder name for rows whose partition value is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Set on rows of the prepared copy that only name a partition to be replaced.
MARKER = "only_names_partition"


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table at ``path`` partitioned by the month or day of ``date_column``.

    ``schema`` lists the data columns; the partition column
    ``<date_column>_<unit>`` (the first day of the month, or the day itself)
    is derived on write and dropped on read.
    """

    path: str
    schema: T.StructType
    date_column: str
    unit: str = "month"

    def __post_init__(self) -> None:
        if self.unit not in PARTITION_UNITS:
            raise ValueError(f"partition unit must be one of {PARTITION_UNITS}, not {self.unit!r}")

    @property
    def partition_column(self) -> str:
        return f"{self.date_column}_{self.unit}"

    def partition_of(self, date: Column | str) -> Column:
        """The partition value of a date column."""
        d = F.col(date) if isinstance(date, str) else date
        return F.trunc(d, "month") if self.unit == "month" else d

    def partition_value(self, day: dt.date | None) -> dt.date | None:
        """The partition value of one day (``None`` for a null day)."""
        if day is None or self.unit == "day":
            return day
        return day.replace(day=1)

    def _partition_name(self, value: dt.date | None) -> str:
        return f"{self.partition_column}={value.isoformat() if value is not None else NULL_PARTITION}"

    @property
    def prepared(self) -> str:
        """Folder of the prepared copy of replaced partitions."""
        return f"{self.path}_prepared"

    def _has_file(self, spark: SparkSession, pattern: str) -> bool:
        files, path = file_system(spark, pattern)
        return bool(files.globStatus(path))

    def exists(self, spark: SparkSession) -> bool:
        return self._has_file(spark, self.path)

    def ensure(self, spark: SparkSession) -> None:
        """Create the empty table when absent, and finish a replacement that stopped."""
        if self._has_file(spark, os.path.join(self.prepared, "_SUCCESS")):
            self._publish(spark)
        self._keep_schema(spark)

    def _keep_schema(self, spark: SparkSession) -> None:
        """Leave a file without rows in an empty table, so that SQL can read its columns."""
        if not self._has_file(spark, os.path.join(self.path, "*", "part-*")):
            self._clear(spark, None)

    def _clear(self, spark: SparkSession, value: dt.date | None) -> None:
        """Overwrite one partition by no rows."""
        empty = spark.createDataFrame([], self.schema)
        empty.write.mode("overwrite").parquet(os.path.join(self.path, self._partition_name(value)))

    # Reading.

    def _read(self, spark: SparkSession, path: str, *folders: str, extra: Sequence[T.StructField] = ()) -> DataFrame:
        stored = T.StructType([*self.schema.fields, *extra, T.StructField(self.partition_column, T.DateType())])
        return spark.read.schema(stored).option("basePath", path).parquet(*(folders or [path]))

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, with the declared data columns; none if the table is absent."""
        if not self.exists(spark):
            return spark.createDataFrame([], self.schema)
        return self._read(spark, self.path).select(*self.schema.fieldNames())

    def read_partitions(self, spark: SparkSession, values: Iterable[dt.date | None]) -> DataFrame:
        """Rows of the named partitions only (``None`` names the null partition).

        Absent partitions contribute nothing, and other partitions are not listed.
        """
        folders = [os.path.join(self.path, self._partition_name(v)) for v in set(values)]
        folders = [f for f in folders if self._has_file(spark, f)]
        if not folders:
            return spark.createDataFrame([], self.schema)
        return self._read(spark, self.path, *folders).select(*self.schema.fieldNames())

    def read_dates(self, spark: SparkSession, dates: Sequence[dt.date | None]) -> DataFrame:
        """Rows whose date column is one of ``dates`` (a null date matches null)."""
        days = [d for d in dates if d is not None]
        match = F.col(self.date_column).isin(*days) if days else F.lit(False)
        if any(d is None for d in dates):
            match = match | F.col(self.date_column).isNull()
        return self.read_partitions(spark, {self.partition_value(d) for d in dates}).where(match)

    # Writing.

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Deal rows that have yet to be aggregated by ranges of day and station.

        Aggregates by station and day, and the write of their result as
        ``arranged``, then need no further shuffle.  Finding the ranges reads the
        input twice, so doing it first keeps the aggregates from running twice.
        """
        return rows.repartitionByRange(self.date_column, "station_id")

    def _write(self, rows: DataFrame, path: str, arranged: bool = False) -> None:
        """Overwrite partitions at ``path`` by ``rows``, which carry the partition column.

        Range partitioning on (partition, station, day) sends each partition to a
        run of adjacent tasks sized by its volume: a busy month (or a hot station
        within it) spreads over several tasks instead of one, and quiet ones share
        a task, so files per partition stay few.  Sorting by the same key gives the
        writer its partition order and tight row-group statistics on station and day.
        Rows that come from :meth:`arrange` lie that way already and only get the order.
        """
        key = [self.partition_column, *[c for c in ("station_id", self.date_column) if c in self.schema.fieldNames()]]
        ordered = rows.sortWithinPartitions(self.partition_column) if arranged else rows.repartitionByRange(*key).sortWithinPartitions(*key)
        ordered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(self.partition_column).parquet(path)

    def _publish(self, spark: SparkSession) -> None:
        """Replace partitions by their prepared copy; doing so again changes nothing."""
        copy = self._read(spark, self.prepared, extra=[T.StructField(MARKER, T.BooleanType())])
        filled = copy.groupBy(self.partition_column).agg((~F.bool_and(MARKER)).alias("has_rows")).collect()
        if any(r.has_rows for r in filled):
            rows = copy.where(~F.col(MARKER)).drop(MARKER)
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.partition_column).parquet(self.path)
        for r in filled:
            if not r.has_rows:
                self._clear(spark, r[0])
        self._forget_prepared(spark)

    def _forget_prepared(self, spark: SparkSession) -> None:
        """Overwrite the prepared copy by nothing, once it is published or out of date."""
        spark.range(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(self.prepared)

    def replace_all(self, rows: DataFrame, arranged: bool = False) -> None:
        """Replace the whole contents with ``rows``, which must not come from this table."""
        spark = rows.sparkSession
        if self._has_file(spark, os.path.join(self.prepared, "_SUCCESS")):
            self._forget_prepared(spark)
        self._write(rows.select(*self.schema.fieldNames(), self.partition_of(self.date_column).alias(self.partition_column)), self.path, arranged)
        self._keep_schema(spark)

    def replace_keyed_rows(self, spark: SparkSession, key_cols: Sequence[str], touched: DataFrame,
                           new_rows: DataFrame) -> None:
        """Replace every row of the touched keys by ``new_rows``.

        ``touched`` lists the keys (which include the date column) whose rows
        are replaced, also when no new row carries them; ``new_rows`` must
        only carry touched keys.  Rows of other keys in the same partitions
        survive, and other partitions are neither read nor written.  Keys
        match null-safely: a null key part is a value of its own.  Running the
        same replacement again changes nothing.
        """
        self.ensure(spark)
        touched = touched.select(*key_cols).distinct()
        parts = [r[0] for r in touched.select(self.partition_of(self.date_column)).distinct().collect()]
        if not parts:
            return
        existing = self.read_partitions(spark, parts)
        renamed = touched.select(*[F.col(c).alias(f"_t_{c}") for c in key_cols])
        match = None
        for c in key_cols:
            term = F.col(c).eqNullSafe(F.col(f"_t_{c}"))
            match = term if match is None else match & term
        survivors = existing.join(renamed, match, "left_anti")
        self.replace_partitions(spark, parts, survivors.unionByName(new_rows.select(*self.schema.fieldNames())))

    def replace_partitions(self, spark: SparkSession, values: Sequence[dt.date | None], rows: DataFrame,
                           arranged: bool = False) -> None:
        """Replace the named partitions by ``rows``, which may be computed from them and must fall in no others.

        Call :meth:`ensure` before reading the partitions that ``rows`` comes from.
        """
        content = rows.select(
            *self.schema.fieldNames(), F.lit(False).alias(MARKER), self.partition_of(self.date_column).alias(self.partition_column)
        )
        markers = spark.createDataFrame([(True, v) for v in values], f"{MARKER} boolean, {self.partition_column} date")
        self._write(content.unionByName(markers, allowMissingColumns=True), self.prepared, arranged)
        self._publish(spark)

"""Line deduplication against levelled sorted runs of line hashes.

The index of known lines is a set of runs: Parquet folders with one row for
each line key, sorted by it.  A new batch of documents is merged against the
runs; keys that no run holds are its new lines, the others only raise counts.
Both go into a run of its own at level 0.  When a level has FAN_OUT runs, they
are merged into one run of the next level, so a key is rewritten a logarithmic
number of times and a lookup meets few runs.

Batches arrive from the largest document ids down.  The batch in which a key is
new therefore holds the copy of the line that stays, its keeper.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import tables

#: Lines count from this many code points on, and go once this many documents hold them.
LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5
FAN_OUT = 3
BATCHES = 4

KEY = ["key_high", "key_low"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    trimmed = F.trim(line, F.lit(_WHITE_SPACE))
    return F.when(trimmed.rlike(r"[^\x00-\x7F]"), F.translate(trimmed, _UPPER, _LOWER)).otherwise(F.lower(trimmed))


def _hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes that stand for a key."""
    return [F.xxhash64(key).alias(KEY[0]), F.xxhash64(F.lit(1), key).alias(KEY[1])]


def document_lines(documents: DataFrame) -> DataFrame:
    """The distinct long line keys of every document: doc_id, key_high, key_low."""
    lines = F.array_distinct(F.split("text", "\n", -1))
    long_lines = F.filter(lines, lambda line: F.length(line) >= LEAST_LENGTH)
    keys = documents.select("doc_id", F.explode(long_lines).alias("line")).select("doc_id", line_key(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= LEAST_LENGTH).select("doc_id", *_hashes(F.col("key"))).distinct()


class LineRuns:
    """An index of line keys: how many documents hold each, and the keeper, the one that does not lose it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> DataFrame:
        """Index a batch of document lines; return its new keys, which no earlier run held, with their keepers."""
        entries = lines.groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        if runs := self._runs():
            known = reduce(DataFrame.union, [run.select(*KEY) for run in runs]).distinct()
            again = entries.join(known, KEY, "left_semi").withColumn("keeper", F.lit(None).cast("long"))
            entries = entries.join(known, KEY, "left_anti").union(again)
        run = self._write(entries)
        self.levels[0].append(run)
        self._compact()
        return run.where("keeper is not null").select(*KEY, "keeper")

    def merged(self) -> DataFrame:
        """All keys with their counts over every batch."""
        return self._merge(self._runs())

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _merge(self, runs: list[DataFrame]) -> DataFrame:
        """Add up counts; of the runs that hold a key, one alone names its keeper."""
        totals = reduce(DataFrame.union, runs).groupBy(*KEY)
        return totals.agg(F.sum("documents").alias("documents"), F.min("keeper").alias("keeper"))

    def _write(self, entries: DataFrame) -> DataFrame:
        return tables.staged(entries.repartition(*KEY).sortWithinPartitions(*KEY), "line-run")

    def _compact(self) -> None:
        """Merge every full level into one run of the next."""
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= FAN_OUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._merge(self.levels[level])))
                self.levels[level] = []


def drop_common_lines(documents: DataFrame, with_counts: bool = True) -> DataFrame:
    """Drop long lines that many documents share, except from the largest doc_id that holds them.

    Documents are indexed in BATCHES batches of falling ids.  Returns the columns
    of ``documents`` with the new text and, unless ``with_counts`` is off, n_lines
    and n_dropped, which take the place of columns of these names.  Null and empty
    texts are one empty line; a null doc_id is left as it is.  Rows that share an
    id count as one document.
    """
    spark = documents.sparkSession
    ids = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    lines = tables.staged(document_lines(ids), "document-lines")
    low, high = lines.agg(F.min("doc_id"), F.max("doc_id")).first()
    index = LineRuns(spark)
    width = ((high or 0) - (low or 0)) // BATCHES + 1
    for batch in reversed(range(BATCHES)):
        first = (low or 0) + batch * width
        index.add(lines.where(F.col("doc_id").between(first, first + width - 1)))
    common = tables.staged(index.merged().where(f"documents >= {LEAST_DOCUMENTS}").select(*KEY, "keeper"), "common-lines")
    drops = lines.join(common, KEY).where("doc_id != keeper").groupBy("doc_id").agg(F.collect_list(F.struct(*KEY)).alias("drops"))

    def stays(line: Column) -> Column:
        return (F.length(line) < LEAST_LENGTH) | ~F.array_contains("drops", F.struct(*_hashes(line_key(line))))

    # the row travels as one struct, so that no column of it can clash with the new ones
    rows = documents.select("doc_id", F.struct("*").alias("document")).join(drops.hint("merge"), "doc_id", "left")
    rows = rows.withColumn("lines", F.split(F.coalesce("document.text", F.lit("")), "\n", -1))
    rows = rows.withColumn("left", F.when(F.col("drops").isNull(), F.col("lines")).otherwise(F.filter("lines", stays)))
    columns = {c: F.col("document").getField(c) for c in documents.columns} | {"text": F.array_join("left", "\n")}
    if with_counts:
        columns |= {"n_lines": F.size("lines").cast("long"), "n_dropped": (F.size("lines") - F.size("left")).cast("long")}
    return rows.select(*[value.alias(name) for name, value in columns.items()])


def document_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document of the ``documents`` table without lines that many share."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_common_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

"""From raw documents to a mixed training corpus, in five stages.

Each stage reads what the one before it kept, as Parquet, and works on all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import decontamination, language_centroids, line_runs, near_duplicates, source_mix, tables


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among the dropped ones, with their columns as they are."""
    ids = tables.staged(dropped.select("doc_id").distinct(), "dropped-ids")
    return documents.join(ids.hint("merge"), "doc_id", "left_anti").select(*documents.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every learned language."""
    return _without(docs, language_centroids.identify_languages(docs).where("rejected"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that many documents repeat; n_chars follows the new text."""
    cleaned = line_runs.drop_common_lines(docs, with_counts=False)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates.group_near_duplicates(docs).where("not kept"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, tables.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources to their target weights into shuffled shards of text."""
    return source_mix.mix_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_text),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

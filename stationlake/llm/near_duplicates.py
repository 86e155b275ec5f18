"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of five-word shingles.  Two small collections of bands,
LEFT and RIGHT, are hashed once; every pair of a left and a right band is a
key of its own table.  BANDS**2 tables thus cost 2 * BANDS bands of minhashes.
Documents that share a table key are candidates, and a link counts only if the
full shingle sets confirm it.

Documents with equal sets are one class from the start.  Within a table key
every class is compared with a few of the most central ones, not with all others:
the classes whose bands most documents have.  Copies that were edited independently are
all nearer to their common original than to each other, and that original, or
the copy closest to it, is the most central.

Pages of one template share table keys without being linked, and then the central
ones say nothing about the rest.  Classes that share a key and are still in different
groups are therefore searched exactly, by their rarest shingles: two similar sets
have one in common among the first few, in any fixed order of all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm import tables
from stationlake.llm.components import connected_components
from stationlake.llm.shingles import distinct_shingles, shingle_sets, similar_pairs
from stationlake.llm.words import FOLDED_CODES, mix, split_words, text_slices

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in hundredths of intersection over union.
SIMILARITY = 75
#: Bands on each side, and minhashes in a band.  At the least similarity a pair meets in some
#: table with probability (1 - (1 - 0.75**2)**10)**2, which is 0.9995.
BANDS = 10
BAND_ROWS = 2
#: Parts that classes are dealt into by a hash; the most central class of each part in a table key is a hub.
HUB_PARTS = 8
#: Shingles are ordered by how often their bucket occurs, 2**BUCKET_BITS buckets in all.
BUCKET_BITS = 18

_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, 2 * BANDS * BAND_ROWS), dtype=np.uint64)


def sketch(documents: DataFrame) -> DataFrame:
    """Shingle count, set fingerprint and bands of every whole text.

    Returns doc_id, n_shingles, set_high and set_low (equal for equal sets), and
    left and right, BANDS long values each (null for an empty set).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, hashes = distinct_shingles(split_words(batch.column("text"), codes=FOLDED_CODES), SHINGLE_WORDS)
            sizes = np.bincount(rows, minlength=len(batch))
            starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
            filled = np.flatnonzero(sizes)
            fingerprints = np.zeros((2, len(batch)), np.uint64)
            bands = np.zeros((len(batch), 2 * BANDS), np.uint64)
            if len(filled):
                for i in range(2):
                    fingerprints[i, filled] = np.add.reduceat(mix(hashes ^ _SEEDS[0, i]), starts[filled])
                for i in range(2 * BANDS * BAND_ROWS):
                    least = np.minimum.reduceat((hashes ^ _SEEDS[0, i]) * (_SEEDS[1, i] | np.uint64(1)), starts[filled])
                    band = i // BAND_ROWS
                    bands[filled, band] = mix(bands[filled, band] + least + np.uint64(band + 1))
            lists = [_lists(bands[:, :BANDS], sizes > 0), _lists(bands[:, BANDS:], sizes > 0)]
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(f.view(np.int64)) for f in fingerprints), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_high", "set_low", "left", "right"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_high long, set_low long, left array<long>, right array<long>")


def _lists(values: np.ndarray, given: np.ndarray) -> pa.Array:
    offsets = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
    lists = pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))
    return pa.compute.if_else(pa.array(given), lists, pa.scalar(None, lists.type))


def candidate_pairs(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (hub, class_id) of classes that share a table key, each class with the key's most central ones.

    Also returns the rows (key, class_id) of every key in which some classes were not paired.
    """
    bands = classes.select("class_id", "n_documents", "n_shingles", F.explode("left").alias("band"), F.lit(True).alias("is_left")).union(
        classes.select("class_id", "n_documents", "n_shingles", F.explode("right"), F.lit(False))
    )
    shared = tables.staged(
        bands.groupBy("band").agg(F.count("*").alias("classes"), F.sum("n_documents").alias("documents")).where("classes > 1"),
        "shared-bands",
    )
    part = F.pmod(F.xxhash64("class_id"), F.lit(HUB_PARTS)).cast("int").alias("part")
    central = bands.join(shared, "band").groupBy("class_id", "n_shingles", part).agg(
        F.sum("documents").alias("centrality"),
        F.collect_list(F.when(F.col("is_left"), F.col("band"))).alias("left"),
        F.collect_list(F.when(~F.col("is_left"), F.col("band"))).alias("right"),
    )
    keys = tables.staged(
        central.withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
        .select("class_id", "n_shingles", "centrality", "part", F.xxhash64("left", "right").alias("key")),
        "table-keys",
    )
    top = F.max(F.struct("centrality", "class_id", "n_shingles")).alias("top")
    hubs = keys.groupBy("key", "part").agg(top, F.count("*").alias("classes"))
    hubs = tables.staged(hubs.select("key", "classes", "top.class_id", "top.n_shingles"), "table-hubs")
    sizes = hubs.groupBy("key").agg(F.sum("classes").alias("classes"), F.count("*").alias("hubs"))
    crowded = keys.join(sizes.where("classes > hubs + 1").select("key"), "key").select("key", "class_id")
    hubs = hubs.join(sizes.where("classes > 1").select("key"), "key").select("key", F.col("class_id").alias("hub"), F.col("n_shingles").alias("hub_shingles"))
    near_size = 100 * F.least("n_shingles", "hub_shingles") >= SIMILARITY * F.greatest("n_shingles", "hub_shingles")
    pairs = keys.join(tables.staged(hubs, "shared-hubs"), "key").where(F.col("hub") != F.col("class_id")).where(near_size)
    return pairs.select(F.greatest("hub", "class_id").alias("class_id"), F.least("hub", "class_id").alias("hub")).distinct(), crowded


def unsettled_classes(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """Classes that share a crowded key with one of another component: class_id, component, weight (its classes here)."""
    named = crowded.join(components.toDF("class_id", "component"), "class_id", "left")
    named = tables.staged(named.select("key", "class_id", F.coalesce("component", "class_id").alias("component")), "crowded-keys")
    mixed = named.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    unsettled = tables.staged(named.join(mixed.select("key"), "key").select("class_id", "component").distinct(), "unsettled-classes")
    return unsettled.join(unsettled.groupBy("component").agg(F.count("*").alias("weight")), "component")


def rare_shingle_pairs(classes: DataFrame, documents: DataFrame) -> DataFrame:
    """All pairs (hub, class_id) of different components that can be similar enough, with hub_component and component.

    Similar sets of m and n shingles have at least c = (m + n) * SIMILARITY / (100 + SIMILARITY)
    in common.  The first common one, from rare to frequent, has c - 1 others behind it in both sets.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("class_id"), F.col("text").cast("string"))
    texts = texts.join(classes.select("class_id", "component", "weight").hint("merge"), "class_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, hashes = distinct_shingles(split_words(batch.column("text"), codes=FOLDED_CODES), SHINGLE_WORDS)
            parts = np.split(hashes, np.searchsorted(rows, np.arange(1, len(batch))))
            columns = [*(batch.column(c) for c in ("class_id", "component", "weight")), pa.array([p.tobytes() for p in parts], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["class_id", "component", "weight", "shingles"])

    sets = tables.staged(texts.mapInArrow(pack, "class_id long, component long, weight long, shingles binary"), "unsettled-sets")
    shift = np.uint64(64 - BUCKET_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for shingles in batch.column("shingles"):
                np.add.at(seen, (np.frombuffer(shingles.as_buffer(), np.uint64) >> shift).astype(np.int64), 1)
        filled = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(seen[filled])], ["bucket", "seen"])

    totals = sets.select("shingles").mapInArrow(count, "bucket long, seen long").groupBy("bucket").agg(F.sum("seen").alias("seen")).toArrow()
    frequency = np.zeros(1 << BUCKET_BITS, np.int64)
    frequency[totals["bucket"].to_numpy()] = totals["seen"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for shingles in batch.column("shingles"):
                hashes = np.frombuffer(shingles.as_buffer(), np.uint64)
                order = np.lexsort((hashes, frequency[(hashes >> shift).astype(np.int64)]))
                found.append(hashes[order[: len(hashes) - -(-SIMILARITY * len(hashes) // 100) + 1]])
            lengths = np.array([len(f) for f in found], np.int64)
            rows = pa.array(np.repeat(np.arange(len(found)), lengths))
            sizes = pa.array([len(s.as_buffer()) // 8 for s in batch.column("shingles")], pa.int64())
            columns = [*(batch.column(c).take(rows) for c in ("class_id", "component", "weight")), sizes.take(rows)]
            places = np.concatenate([np.arange(n) for n in lengths]) if len(found) else np.zeros(0, np.int64)
            hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
            columns += [pa.array(places, pa.int64()), pa.array(hashes.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["class_id", "component", "weight", "size", "place", "shingle"])

    rare = sets.mapInArrow(rarest, "class_id long, component long, weight long, size long, place long, shingle long")
    same = Window.partitionBy("shingle")
    rare = rare.withColumn("other", F.min("component").over(same)).withColumn("main", F.max(F.struct("weight", "component")).over(same)["component"])
    rare = rare.withColumn("mixed", F.max(F.col("component") != F.col("other")).over(same)).where("mixed")
    rare = tables.staged(rare.select("shingle", "class_id", "component", "size", "place", (F.col("component") == F.col("main")).alias("is_main")), "rare-shingles")
    # members of a shingle's largest component meet the others only, not each other
    shorter = rare.where((100 + SIMILARITY) * (F.col("size") - F.col("place")) >= 2 * SIMILARITY * F.col("size"))
    shorter = shorter.select("shingle", F.col("is_main").alias("side"), *[F.col(c).alias(f"short_{c}") for c in ("class_id", "component", "size", "place")])
    sides = F.when(F.col("is_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    longer = rare.withColumn("side", F.explode(sides)).drop("is_main")
    common = SIMILARITY * (F.col("size") + F.col("short_size"))
    pairs = shorter.join(longer, ["shingle", "side"]).where(
        (F.col("component") != F.col("short_component"))
        & (F.col("short_size") <= F.col("size"))
        & ((100 + SIMILARITY) * (F.col("size") - F.col("place")) >= common)
        & ((100 + SIMILARITY) * (F.col("short_size") - F.col("short_place")) >= common)
    )
    ends = [F.struct(F.col(f"{side}class_id").alias("id"), F.col(f"{side}component").alias("component")) for side in ("short_", "")]
    pairs = pairs.select(F.least(*ends).alias("low"), F.greatest(*ends).alias("high"))
    return pairs.selectExpr("low.id hub", "high.id class_id", "low.component hub_component", "high.component component").distinct()


def confirm_pairs(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The rows (hub, class_id, ...) of pairs whose full shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("hub", "class_id")).alias("doc_id")).distinct()
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id", "left_semi")
    sets = shingle_sets(texts, SHINGLE_WORDS).select("doc_id", "shingles").dropDuplicates(["doc_id"])
    sets = tables.staged(sets, "shingle-sets")
    return similar_pairs(pairs.join(sets.toDF("class_id", "one"), "class_id").join(sets.toDF("hub", "other"), "hub"), SIMILARITY)


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents linked by near-equal shingle sets, directly or through others.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept, true for that one.  Null and empty texts have no shingles and form
    no group.  Rows that share a doc_id are rows of one document.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    sketches = tables.staged(sketch(documents), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("set_high", "set_low").agg(
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("n_documents"),
        *[F.first(c).alias(c) for c in ("n_shingles", "left", "right")],
    )
    classes = tables.staged(classes, "document-classes")
    pairs, crowded = candidate_pairs(classes)
    links = confirm_pairs(tables.staged(pairs, "candidate-pairs"), documents)
    components = connected_components(links.select("hub", "class_id"))
    unsettled = tables.staged(unsettled_classes(crowded, components), "unsettled-weights")
    merged = None
    if not unsettled.isEmpty():
        pairs = tables.staged(rare_shingle_pairs(unsettled, documents), "rare-pairs")
        merged = connected_components(confirm_pairs(pairs, documents).select("hub_component", "component"))
        merged = merged.toDF("component", "lower")
    named = classes.join(components.toDF("class_id", "component"), "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    if merged:
        named = named.join(merged, "component", "left").withColumn("component", F.coalesce("lower", "component"))
    named = named.select("set_high", "set_low", F.col("component").alias("component_id"))
    grouped = sketches.select("doc_id", "n_shingles", "set_high", "set_low").join(named, ["set_high", "set_low"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table."""
    return group_near_duplicates(tables.read(spark, tables_dir, "documents"))

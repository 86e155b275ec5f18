"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Each source is one long stream of words, cut into blocks of BLOCK_WORDS.  A
source's target gives its exact number of blocks in the mix.  A binary tree
deals these quotas to the output shards: at each node the blocks of every source
are split between the two halves as a random draw without replacement would
split them.  Each shard then owns a range of a pseudo-random permutation of the
source's blocks, so shards are disjoint and nothing has to be sorted or stored
to draw them; at last each shard shuffles its own blocks.  A block is in the mix
if some shard owns its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.llm import tables
from stationlake.llm.words import mix, split_words, text_slices

BLOCK_WORDS = 64
#: Shards of a small mix; a larger one has as many as keep a shard near SHARD_WORDS words (about 400 MB).
SHARDS = 64
SHARD_WORDS = 1 << 26
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and the most of it that one source gives as a share of its own.
MIX_SHARE = 1.5
MOST_REPEATS = 2
#: Parts of a source whose words are numbered side by side.
STREAM_PARTS = 1024
SEED = 5


def document_sizes(documents: DataFrame) -> DataFrame:
    """Words of every whole text: doc_id, source, size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes = np.diff(split_words(batch.column("text")).first)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64())], ["doc_id", "source", "size"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, source string, size long")


def target_words(sizes: pd.Series, weights: pd.Series) -> pd.Series:
    """Share MIX_SHARE of all words out by weight, none above MOST_REPEATS times its own size.

    What a source cannot take is shared again among the others by weight.
    """
    limits, targets = MOST_REPEATS * sizes.astype(float), pd.Series(0.0, sizes.index)
    left, full = MIX_SHARE * float(sizes.sum()), limits <= 0
    while not full.all():
        level = (left - limits[full].sum()) / weights[~full].sum()
        over = ~full & (level * weights > limits)
        if not over.any():
            targets[~full] = level * weights[~full]
            break
        full |= over
    targets[full] = limits[full]
    return targets


def _hypergeometric(rng: np.random.Generator, counts: np.ndarray, taken: int) -> np.ndarray:
    """Split ``taken`` draws without replacement over the counts of each source.

    Exact below 10**9 blocks; above, each draw is rounded from its normal limit.
    """
    out, rest = np.zeros_like(counts), int(counts.sum())
    for i, n in enumerate(map(int, counts)):
        others = rest - n
        if rest < 10**9:
            out[i] = rng.hypergeometric(n, others, taken) if taken and n else 0
        else:
            mean = taken * n / rest
            spread = np.sqrt(max(mean * (others / rest) * (rest - taken) / (rest - 1), 0))
            out[i] = min(max(round(rng.normal(mean, spread)), taken - others, 0), n, taken)
        taken, rest = taken - int(out[i]), others
    return out


def split_quotas(quotas: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of every source in every shard: an array of (shards, sources) that adds up to the quotas."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    share = int(quotas.sum()) * half // shards
    left = _hypergeometric(np.random.default_rng([seed, shards]), quotas, share)
    return np.vstack([split_quotas(left, half, 2 * seed + 1), split_quotas(quotas - left, shards - half, 2 * seed + 2)])


def shard_count(plan: pd.DataFrame) -> int:
    """Number of shards that the planned mix is dealt to."""
    return max(SHARDS, -(-int(plan["quota"].sum()) * BLOCK_WORDS // SHARD_WORDS))


def permute(blocks: np.ndarray, totals: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each block in a keyed permutation of 0 .. total - 1.

    A four-round Feistel network permutes the smallest square power of two that
    holds the total; positions beyond the total are permuted again until they fall inside.
    """
    bits = np.maximum((np.ceil(np.log2(np.maximum(totals, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2), np.uint64(1))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    at, open_rows = blocks.astype(np.uint64), np.arange(len(blocks))
    while len(open_rows):
        width, low_bits, key = bits[open_rows], mask[open_rows], keys[open_rows]
        high, low = at[open_rows] >> width, at[open_rows] & low_bits
        for turn in range(4):
            high, low = low, high ^ (mix(low + key + np.uint64(turn << 56)) & low_bits)
        at[open_rows] = high << width | low
        open_rows = open_rows[at[open_rows] >= totals[open_rows].astype(np.uint64)]
    return at.astype(np.int64)


def plan_sources(sizes: DataFrame) -> pd.DataFrame:
    """One row for each source: source, source_size, target, blocks and quota (blocks in the mix)."""
    plan = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.col("source").asc_nulls_last()).toPandas()
    weights = pd.Series([WEIGHTS[i % len(WEIGHTS)] for i in range(len(plan))], plan.index, dtype=float)
    plan["target"] = target_words(plan["source_size"], weights)
    plan["blocks"] = -(-plan["source_size"].astype(int) // BLOCK_WORDS)
    whole = plan["source_size"].clip(lower=1) / plan["blocks"].clip(lower=1)
    plan["quota"] = np.minimum((plan["target"] / whole).round().astype(int), MOST_REPEATS * plan["blocks"])
    return plan


def draw_mix(sizes: DataFrame, plan: pd.DataFrame) -> DataFrame:
    """The blocks of the mix: doc_id, shard, place, piece, first_word, n_words.

    A row is the part of one document in one drawn block.  ``place`` orders the
    blocks of a shard at random and ``piece`` the parts of a block, by the word of
    the source where they begin.  A block drawn in both passes over its source gives two rows.
    """
    sizes = sizes.where("size > 0").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(STREAM_PARTS)))
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before_part = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    parts = tables.staged(parts.select("source", "part", before_part.alias("part_first")), "stream-parts")
    within = Window.partitionBy("source", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = placed["source"].eqNullSafe(parts["source"]) & (placed["part"] == parts["part"])
    placed = placed.join(parts, same).select(placed["doc_id"], placed["source"], "size", (F.col("before") + F.col("part_first")).alias("first"))

    sources = {s: i for i, s in enumerate(plan["source"].where(plan["source"].notna(), None))}
    ends = np.cumsum(split_quotas(plan["quota"].to_numpy(np.int64), shard_count(plan)), axis=0)
    totals = plan["blocks"].to_numpy(np.int64)
    keys = mix(np.arange(1, len(plan) + 1, dtype=np.uint64) * np.uint64(SEED))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                yield draw_slice(batch.slice(at, 2048))

    def draw_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        source = np.array([sources[s] for s in batch.column("source").to_pylist()], np.int64)
        size, first = batch.column("size").to_numpy(), batch.column("first").to_numpy()
        block, last = first // BLOCK_WORDS, (first + size - 1) // BLOCK_WORDS
        rows = np.repeat(np.arange(len(size)), last - block + 1)
        blocks = np.arange(len(rows)) - np.repeat(np.cumsum(last - block + 1) - (last - block + 1), last - block + 1) + block[rows]
        begin = np.maximum(blocks * BLOCK_WORDS, first[rows])
        end = np.minimum((blocks + 1) * BLOCK_WORDS, (first + size)[rows])
        out = []
        for turn in range(MOST_REPEATS):
            of = source[rows]
            place = permute(blocks, totals[of], mix(keys[of] + np.uint64(turn))) + turn * totals[of]
            shard = np.zeros(len(of), np.int64)
            for i in np.unique(of):
                shard[of == i] = np.searchsorted(ends[:, i], place[of == i], "right")
            taken = np.flatnonzero(shard < len(ends))
            order = mix(mix(of[taken].astype(np.uint64) + np.uint64(SEED)) + place[taken].astype(np.uint64)).view(np.int64)
            out.append((rows[taken], shard[taken], order, begin[taken], (begin - first[rows])[taken], (end - begin)[taken]))
        rows, *columns = (np.concatenate(c) for c in zip(*out))
        columns = [batch.column("doc_id").take(pa.array(rows)), *(pa.array(c) for c in columns)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "place", "piece", "first_word", "n_words"])

    return placed.mapInArrow(draw, "doc_id long, shard long, place long, piece long, first_word long, n_words long")


def mix_documents(documents: DataFrame) -> DataFrame:
    """Build the mix as text: shard, place, piece, doc_id, source, text; each row is one piece of a block.

    Every shard is one partition of the result, and one file when it is written.
    Its blocks stand in the order of ``place``, so those of all sources follow each
    other at random, and the pieces of a block in the order of their source.  Null
    and empty texts give nothing.  Documents must have distinct ids.
    """
    sizes = tables.staged(document_sizes(documents.select(F.col("doc_id").cast("long"), "source", "text")), "document-sizes")
    plan = plan_sources(sizes)
    spans = draw_mix(sizes, plan)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct(*spans.columns[1:])).alias("spans"))
    out_schema = "shard long, place long, piece long, doc_id long, source string, text string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"source": pa.string(), "text": pa.string()}
        schema = pa.schema([(c, types.get(c, pa.int64())) for c in ("shard", "place", "piece", "doc_id", "source", "text")])
        for batch in text_slices(batches):
            out = []
            for doc, source, text, pieces in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "source", "text", "spans"))):
                words = text.encode().split()
                for p in pieces:
                    piece = words[p["first_word"] : p["first_word"] + p["n_words"]]
                    out.append((p["shard"], p["place"], p["piece"], doc, source, b" ".join(piece).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    pieces = rows.join(spans.hint("merge"), "doc_id").mapInArrow(cut, out_schema)
    return pieces.repartitionById(shard_count(plan), F.col("shard").cast("int")).sortWithinPartitions("shard", "place", "piece")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document of the ``documents`` table the mix takes."""
    documents = tables.read(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "source", "text")
    sizes = tables.staged(document_sizes(documents), "document-sizes")
    plan = plan_sources(sizes)
    taken = draw_mix(sizes, plan).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    planned = spark.createDataFrame(
        [(r.source if isinstance(r.source, str) else None, int(r.source_size), float(r.target)) for r in plan.itertuples()],
        "source string, source_size long, target double",
    )
    named = sizes.join(F.broadcast(planned), sizes["source"].eqNullSafe(planned["source"])).drop(planned["source"])
    result = named.join(taken, "doc_id", "left")
    return result.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))

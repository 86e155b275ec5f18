"""Prefix tree of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns and cut into shards of equal size, so
that neighbours share prefixes and an opening that very many share simply
spans several shards.  Each shard numbers its turns densely and packs their
tree into a double array: the child of state s by turn t is BASE[s] + t, and
CHECK holds s there.  All conversations of the shard then run through the
arrays at once.  Nodes that several shards hold are merged by the hash of
their path; every node counts towards its ancestors in one shard only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm import tables
from stationlake.llm.words import mix

WORD = r"[^\x20\x09-\x0D]+"
#: Most turns in a shard, unless a single conversation has more.
SHARD_TURNS = 1 << 18

NODES = (
    "shard long, node long, parent long, path_high long, path_low long, depth long, first_conv long, convs long, children long, words long"
)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order: conv_id and turns, an array of (high, low, words).

    ``turns`` has conv_id, turn, role and text.  A turn is known by two hashes of
    role and text, and null counts as empty there.  Turns without a number come
    first; equal numbers are ordered by role, then text.  Rows without a conv_id
    are left out.
    """
    given = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    key = F.struct(
        "turn",
        F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text")).alias("place"),
        F.xxhash64("role", "text").alias("high"),
        F.xxhash64(F.lit(1), "text", "role").alias("low"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    grouped = given.select("conv_id", key.alias("key")).groupBy("conv_id").agg(F.sort_array(F.collect_list("key")).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["high"], t["low"], t["words"])).alias("turns"))


class DoubleArray:
    """A tree over symbols 0 to n - 1, packed into BASE and CHECK; state 0 is the root."""

    def __init__(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Pack nodes 1, 2, ... given by parent node and symbol, sorted by both; ``state`` holds the place of every node."""
        self.state = np.zeros(len(parents) + 1, np.int64)
        base = np.zeros(len(parents) + 1, np.int64)
        taken = np.zeros(2 * len(self.state) + int(symbols.max(initial=0)), bool)
        taken[0] = True
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(np.append(starts, len(parents)))
        several = np.flatnonzero(sizes > 1)
        place = 1
        for i in several[np.argsort(-sizes[several], kind="stable")].tolist():
            nodes = slice(starts[i], starts[i] + sizes[i])
            offsets = symbols[nodes] - symbols[starts[i]]
            while True:
                if place + offsets[-1] >= len(taken):
                    taken = np.append(taken, np.zeros(len(taken), bool))
                if not taken[place + offsets].any():
                    break
                place += 1
            taken[place + offsets] = True
            base[parents[starts[i]]] = place - symbols[starts[i]]
            self.state[1:][nodes] = place + offsets
        # an only child fits any free place
        only = starts[sizes == 1]
        free = np.flatnonzero(~taken)
        free = np.append(free, len(taken) + np.arange(max(0, len(only) - len(free))))[: len(only)]
        base[parents[only]] = free - symbols[only]
        self.state[only + 1] = free
        places = int(self.state.max()) + 1
        self.base, self.check = np.zeros(places, np.int64), np.full(places, -1, np.int64)
        self.base[self.state] = base
        self.check[self.state[1:]] = self.state[parents]

    def child(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """State reached from each given one by its symbol; -1 where there is none."""
        there = self.base[states] + symbols
        there[(there <= 0) | (there >= len(self.check))] = 0
        return np.where(self.check[there] == states, there, -1)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most SHARD_TURNS turns, or one conversation."""
    for batch in batches:
        reach = np.cumsum(pa.compute.list_value_length(batch.column("turns")).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            done = reach[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(reach, done + SHARD_TURNS, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def _tree(lengths: np.ndarray, first: np.ndarray, symbols: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct prefixes of symbol sequences as nodes 1, 2, ... by depth: parent, symbol, depth and path hashes."""
    at, parents, used, depths = np.zeros(len(lengths), np.int64), [], [], []
    paths, nodes, depth = [np.zeros((2, 1), np.uint64)], 1, 0
    rows = np.flatnonzero(lengths > 0)
    while len(rows):
        steps, place = np.unique(at[rows] * keys.shape[1] + symbols[first[rows] + depth], return_inverse=True)
        parent, symbol = np.divmod(steps, keys.shape[1])
        above = paths[-1][:, parent - (nodes - paths[-1].shape[1])]
        paths.append(mix(above * np.uint64(0x9E3779B97F4A7C15) + keys[:, symbol] + np.uint64(1)))
        parents.append(parent), used.append(symbol), depths.append(np.full(len(steps), depth + 1))
        at[rows] = nodes + place
        nodes, depth = nodes + len(steps), depth + 1
        rows = rows[lengths[rows] > depth]
    none = [np.zeros(0, np.int64)]
    return np.concatenate(none + parents), np.concatenate(none + used), np.concatenate([[0], *depths]), np.concatenate(paths, axis=1)


def shard_nodes(paths: DataFrame) -> DataFrame:
    """The nodes of every shard, with what the shard knows about them.

    first_conv, convs and ends (ids of conversations that stop at the node, in
    order) come from running the shard's conversations through its double array.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in _shards(batches):
            conv, turns = batch.column("conv_id").to_numpy(), batch.column("turns")
            high, low, words = (pa.compute.struct_field(turns.flatten(), i).to_numpy(zero_copy_only=False) for i in range(3))
            lengths = pa.compute.list_value_length(turns).to_numpy(zero_copy_only=False).astype(np.int64)
            first = np.cumsum(lengths) - lengths
            pairs = np.stack([high, low], axis=1).view([("high", np.int64), ("low", np.int64)]).ravel()
            distinct, known, symbols = np.unique(pairs, return_index=True, return_inverse=True)
            keys = np.stack([distinct["high"], distinct["low"]]).view(np.uint64)
            parents, used, depths, hashes = _tree(lengths, first, symbols, keys)
            trie = DoubleArray(parents, used)
            node_at = np.zeros(len(trie.check), np.int64)
            node_at[trie.state] = np.arange(len(trie.state))

            convs, least = np.zeros(len(depths), np.int64), np.full(len(depths), np.iinfo(np.int64).max)
            states, rows, depth = np.zeros(len(conv), np.int64), np.arange(len(conv)), 0
            while len(rows):
                nodes = node_at[states[rows]]
                convs += np.bincount(nodes, minlength=len(convs))
                np.minimum.at(least, nodes, conv[rows])
                rows = rows[lengths[rows] > depth]
                states[rows] = trie.child(states[rows], symbols[first[rows] + depth])
                depth += 1
            last = node_at[states]
            order = np.lexsort((conv, last))
            bounds = np.concatenate([[0], np.cumsum(np.bincount(last, minlength=len(convs)))])
            columns = [
                np.full(len(convs), shard), np.arange(len(convs)), np.append(-1, parents), *hashes.view(np.int64), depths,
                least, convs, np.bincount(parents, minlength=len(convs)), np.append(0, words[known][used]),
            ]
            ends = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(conv[order]))
            yield pa.RecordBatch.from_arrays([*(pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns), ends], names)
            shard += 1

    schema = f"{NODES}, ends array<long>"
    names = [field.split()[0] for field in schema.split(", ")]
    given = paths.where("conv_id is not null").select("conv_id", F.coalesce("turns", F.array()).alias("turns"))
    return given.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id").mapInArrow(run, schema)


def _subtree_sums(nodes: pa.Table) -> pa.Table:
    """What one shard adds to each of its nodes: child nodes, childless nodes and saved words below it."""
    nodes = nodes.sort_by("node")
    column = {name: nodes[name].to_numpy() for name in nodes.column_names}
    parent, own = column["parent"], column["owner"] == column["shard"]
    leaves = (own & (column["inner"] == 0)).astype(np.int64)
    saved = np.where(own, (column["convs"] - 1) * column["words"], 0)
    children = np.bincount(parent[1:][own[1:]], minlength=len(parent))
    levels = np.append(np.flatnonzero(np.diff(column["depth"], prepend=-1)), len(parent))
    for start, end in zip(levels[-2:0:-1], levels[:1:-1]):
        for total in (leaves, saved):
            np.add.at(total, parent[start:end], total[start:end])
    above = pa.array(column["conv_id"][parent], mask=parent < 0)
    columns = [nodes["conv_id"], nodes["depth"], above, nodes["convs"], *(pa.array(c, pa.int64()) for c in (children, leaves, saved))]
    return pa.table(columns, ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, joined by commas, read block by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (conv_id, depth) == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (conv_id, depth), hashlib.sha256(ids.encode())
            yield rows(done)
        if key:
            yield rows([(*key, digest.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[], [], []]
        types = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "depth", "ends_sha256"])

    blocks = ends.where(F.size("ends") > 0).select("conv_id", "depth", F.col("ends")[0].alias("first"), F.array_join(F.col("ends").cast("array<string>"), ",").alias("ids"))
    return blocks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first").mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row for every distinct opening of the conversations, from the empty one (depth 0) on.

    ``paths`` holds one row for each conversation, as conversation_paths gives
    it; null or empty turns belong to the root only.  Returns, for each node,
    conv_id (its smallest conversation), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes in its subtree, itself included),
    saved_tokens (words that need not be read again when each node of the subtree
    is read once) and ends_sha256, a digest of the ids that end there.  Without
    conversations there are no nodes.
    """
    parts = tables.staged(shard_nodes(paths), "trie-shards")
    path = ["path_high", "path_low", "depth"]
    merged = parts.groupBy(*path).agg(
        F.min("first_conv").alias("conv_id"), F.sum("convs").alias("convs"), F.max("children").alias("inner"), F.min("shard").alias("owner")
    )
    known = ["shard", "node", "parent", "depth", "words", "conv_id", "convs", "inner", "owner"]
    nodes = tables.staged(parts.drop("convs", "children", "first_conv").join(merged.hint("merge"), path).select(*known, "ends"), "trie-nodes")
    node = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    sums = nodes.drop("ends").groupBy("shard").applyInArrow(_subtree_sums, node)
    sums = sums.groupBy("conv_id", "depth", "parent_conv_id", "n_convs").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return sums.join(_digests(nodes), ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))

"""The trie of conversation beginnings, with totals over every subtree.

A node stands for a distinct sequence of first turns. Its key is a hash of that sequence which adds up
along the turns, so conversations of any length are hashed in pieces. Subtree totals
come from a rollup by depth bands: within a band of fixed height, every node sends its values to its
ancestors there; nodes on a band's border then form a trie that is shallower by that factor and is solved
the same way, and their completed totals go to the ancestors inside the band above. So a node is
copied at most ``height`` times a level, and the levels grow with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.llm.common import LEAST_LONG, id_or_least, stored
from sylvan.llm.turns import CONV, edges
from sylvan.operators.ordering import PART, range_sorted

HEIGHT = 32
#: Odd multipliers of the two hashes; turn i counts with the i-th power.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
NODE = "struct<a:long,b:long>"
ROOT = "named_struct('a', 0L, 'b', 0L)"


def _powers(base: int, start: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = pow(base, start, 2**64)
    return np.cumprod(out, dtype=np.uint64)


def _piece_hash(_: int, piece: pa.Table, __: bool) -> np.ndarray:
    """The number of turns in a piece of a conversation, and both hashes as if it began there."""
    n = len(piece)
    sums = [(piece[c].to_numpy().view(np.uint64) * _powers(b, 0, n)).sum(dtype=np.uint64) for c, b in zip("ab", BASES)]
    return np.array([n, *np.array(sums, np.uint64).view(np.int64)], np.int64)


def _entries(layout: DataFrame) -> tuple[dict[int, tuple[int, int, int]], set[int]]:
    """For partitions that begin inside a conversation, its turns and hashes so far; and the partitions that end inside one."""
    begun, cut, open_conv, so_far = {}, set(), None, (0, 0, 0)
    before = None
    for edge in edges(layout, ["a", "b"], _piece_hash):
        if edge.first == open_conv:
            begun[edge.part] = so_far
            cut.add(before)
        start = so_far if edge.first == open_conv and edge.first == edge.last else (0, 0, 0)
        n, *sums = (int(x) for x in edge.last_summary)
        so_far = (start[0] + n, *((s + h * pow(b, start[0], 2**64)) % 2**64 for s, h, b in zip(start[1:], sums, BASES)))
        open_conv, before = edge.last, edge.part
    return begun, cut


PREFIXES = f"conv_id long, depth long, node {NODE}, parent {NODE}, length long, is_end boolean"


def prefixes(turns: DataFrame) -> DataFrame:
    """For every turn the node it leads to, the node before, its text's length in code points, and whether the conversation ends there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        id_or_least("conv_id").alias(CONV), F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).cast("long").alias("length"),
    )
    layout = range_sorted(rows, [CONV, "turn", "a", "b"])
    begun, cut = _entries(layout)

    def run(batches):
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        keys, part = table[CONV].to_numpy(), table[PART][0].as_py()
        new = np.r_[True, keys[1:] != keys[:-1]]
        start = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
        index = np.arange(len(keys)) - start
        carried, *hashes = begun.get(part, (0, 0, 0))
        index[start == 0] += carried
        nodes, parents = [], []
        for column, base, had in zip("ab", BASES, hashes):
            values = table[column].to_numpy().view(np.uint64)
            powers = _powers(base, 0, int(index[start > 0].max(initial=0)) + 1)[np.where(start > 0, index, 0)]
            powers[start == 0] = _powers(base, carried, int((start == 0).sum()))
            terms = values * powers
            sums = np.cumsum(terms, dtype=np.uint64)
            sums -= (sums - terms)[start]
            sums[start == 0] += np.uint64(had)
            nodes.append(pa.array(sums.view(np.int64)))
            parents.append(pa.array((sums - terms).view(np.int64)))
        out = pa.table({
            "conv_id": keys, "depth": index + 1, "node": pa.StructArray.from_arrays(nodes, ["a", "b"]),
            "parent": pa.StructArray.from_arrays(parents, ["a", "b"]), "length": table["length"], "is_end": np.r_[new[1:], part not in cut],
        })
        yield from out.to_batches(max_chunksize=100_000)

    return layout.mapInArrow(run, PREFIXES)


def subtree_totals(steps: DataFrame, own: DataFrame, values: list[str], deepest: int, height: int = HEIGHT) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, from ``own`` with the values of each node, the root included.

    ``steps`` has conv_id, depth (from 1), node and parent for every step of every conversation.
    """
    sums = [F.sum(v).alias(v) for v in values]
    band = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / height)).orderBy("depth")
    # A node's ancestors in its band; those of a node on a border are the whole band above it.
    steps = steps.withColumn("above", F.collect_list("parent").over(band))
    nodes = own.join(steps.groupBy("node").agg(F.first("above").alias("above"), F.first("depth").alias("depth")), "node", "left")
    if deepest <= height:
        nodes = nodes.withColumn("to", F.concat(F.array("node"), F.coalesce("above", F.array().cast(f"array<{NODE}>"))))
        return nodes.select(F.explode("to").alias("node"), *values).groupBy("node").agg(*sums)
    nodes = stored(nodes)
    on_border = F.coalesce(F.col("depth") % height == 0, F.lit(True))
    inside = nodes.where(~on_border)
    inner = stored(nodes.select("node", *values).unionByName(inside.select(F.explode("above").alias("node"), *values)).groupBy("node").agg(*sums))
    borders = nodes.where(on_border).select("node", "above")
    upper = steps.where(F.col("depth") % height == 0).select(
        "conv_id", (F.col("depth") / height).cast("long").alias("depth"), "node", F.col("above")[0].alias("parent")
    )
    done = stored(subtree_totals(upper, borders.select("node").join(inner, "node"), values, deepest // height, height))
    handed_on = borders.join(done, "node").select(F.explode(F.slice("above", 2, height)).alias("node"), *values)
    rest = inner.join(inside.select("node"), "node").unionByName(handed_on).groupBy("node").agg(*sums)
    return done.unionByName(rest)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ``conv_id`` of each ``node``; a node's ids stream through one task a batch at a time."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])

    def run(batches):
        node, digest = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (batch.column(c).to_numpy() for c in "ab")
            ids = batch.column("conv_id").to_pylist()
            starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]).tolist()
            closed = []
            for i, j in zip(starts, [*starts[1:], len(ids)]):
                text = ",".join(map(str, ids[i:j]))
                if node == (a[i], b[i]):
                    digest.update(f",{text}".encode())
                    continue
                if digest:
                    closed.append((*node, digest.hexdigest()))
                node, digest = (a[i], b[i]), hashlib.sha256(text.encode())
            if closed:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*closed), schema.types)], schema=schema)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((*node, digest.hexdigest()), schema.types)], schema=schema)

    keyed = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return keyed.mapInArrow(run, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, without_turns: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """The nodes of the trie of ``turns``: each names its smallest conversation, its depth and its parent's smallest conversation.

    ``n_convs`` conversations pass through or end at a node; ``n_children`` and ``n_leaves`` count its children and the
    childless nodes below it or itself; ``saved_tokens`` is what storing shared turns once saves in its subtree, in code
    points; ``ends_sha256`` digests the conversations that end there. Turns are ordered by ``turn``, null first; ties have
    a fixed order. A null role or text counts as empty, a null conv_id as the least number. ``without_turns`` names conversations
    (``conv_id``, each once) that have none: they end at the root. No conversation, no node.
    """
    steps = stored(prefixes(turns))
    ends = steps.where("is_end").select("node", "conv_id")
    empty = without_turns if without_turns is not None else turns.limit(0)
    empty = stored(empty.select(id_or_least("conv_id").alias("conv_id")))
    first = steps.where("depth = 1").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"))
    deepest, n_empty = steps.agg(F.max("depth")).first()[0] or 0, empty.count()
    root = first.crossJoin(empty.agg(F.min("conv_id").alias("other"))).where(F.col("n") + n_empty > 0).select(  # one row each
        F.expr(ROOT).alias("node"), F.lit(None).cast(NODE).alias("parent"), F.least("least", "other").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        (F.col("n") + n_empty).alias("n_convs"), F.lit(n_empty).cast("long").alias("n_ends"), F.lit(0).cast("long").alias("length"),
    )
    nodes = steps.groupBy("node").agg(
        F.first("parent.a").alias("a"), F.first("parent.b").alias("b"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.count("*").alias("n_convs"), F.count_if("is_end").alias("n_ends"), F.first("length").alias("length"),
    ).select("node", F.struct("a", "b").alias("parent"), "conv_id", "depth", "n_convs", "n_ends", "length")
    nodes = stored(nodes.unionByName(root))
    own = nodes.select(
        "node", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens")
    )
    totals = subtree_totals(steps.select("conv_id", "depth", "node", "parent"), own, ["n_leaves", "saved_tokens"], deepest, height)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    digests = end_digests(ends.unionByName(empty.select(F.expr(ROOT).alias("node"), "conv_id")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    known = lambda c: F.nullif(F.col(c), F.lit(LEAST_LONG)).alias(c)
    return (
        nodes.join(totals, "node").join(children, "node", "left").join(digests, "node", "left").join(parents, "parent", "left")
        .select(
            known("conv_id"), "depth", known("parent_conv_id"), "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )

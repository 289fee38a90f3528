"""Held-out results of many tree settings at once, counted while the trees grow.

Trees on binned features are grown for every fold from the rows outside it, and the fold's own rows go down
with them. Each node then tells how many of those rows it would predict correctly if the tree ended there, which is the
result of every smaller depth. Settings that differ only in the least node size share a node until their splits differ.

Nodes with many rows are split by counts that all tasks add up. The rows of a smaller node go to one task,
which grows all that is below it, so no counts have to be sent for the many small nodes of a deep tree.
Splits are chosen as Spark ML's trees choose them, ties included.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One task grows everything below a node of at most so many rows, each of which takes a byte or two for every feature.
MOST_NODE_ROWS = 2_000_000
#: Nodes whose rows are counted in one pass; each takes 8 bytes for every class, feature and bin in every task.
MOST_COUNTED_NODES = 100
#: Rows counted at a time, which bounds the memory that counting takes.
COUNTED_ROWS = 20_000
FOLD_CELL, LABEL_CELL, FIRST_FEATURE = 0, 1, 2


@dataclass
class Node:
    """A node of the trees grown without ``fold``, for all of the least node sizes ``sizes``."""

    number: int
    fold: int
    depth: int
    sizes: tuple[int, ...]
    splits: list[tuple[int, np.ndarray, Node, Node]] = field(default_factory=list)


@dataclass(frozen=True)
class Search:
    """What is common to all trees. The first ``nominal`` features are categories, the others are ordered bins."""

    impurity: str
    depths: tuple[int, ...]
    classes: int
    bins: int
    nominal: int


def _impurity(kind: str, counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Entropy or Gini impurity for class counts along the first axis, added up in the order of the classes."""
    total = np.full(np.shape(rows), 1.0 if kind == "gini" else 0.0)
    for of_class in counts:
        share = of_class / rows
        total -= share * share if kind == "gini" else share * (np.log(np.where(share > 0, share, 1.0)) / np.log(2.0))
    return total


def best_splits(counts: np.ndarray, sizes: Sequence[int], nominal: int, impurity: str) -> list[tuple[float, int, np.ndarray]]:
    """For each least node size the gain, feature and left-hand bins of the best split; a gain of 0 if there is none.

    ``counts`` are rows by class, feature and bin. Categories are ordered by their rows of the second class.
    """
    _, features, bins = counts.shape
    held = counts.sum(axis=0)
    order = np.tile(np.arange(bins), (features, 1))
    if nominal:
        order[:nominal] = np.argsort(np.where(held[:nominal] > 0, counts[1, :nominal].astype(float), np.inf), axis=1, kind="stable")
        counts, held = np.take_along_axis(counts, order[None], axis=2), np.take_along_axis(held, order, axis=1)
    left_rows = held.cumsum(axis=1)
    rows = left_rows[0, -1]
    # A bin without rows repeats the split before it.
    tried = np.flatnonzero((held > 0) & (left_rows >= min(sizes)) & (rows - left_rows >= min(sizes)))
    if not len(tried):
        return [(0.0, 0, np.zeros(bins, dtype=bool))] * len(sizes)
    left = counts.cumsum(axis=2).reshape(len(counts), -1)[:, tried]
    whole, left_rows = counts[:, 0].sum(axis=1), left_rows.ravel()[tried]
    right_rows = rows - left_rows
    gain = _impurity(impurity, whole, rows) - left_rows / rows * _impurity(impurity, left, left_rows)
    gain -= right_rows / rows * _impurity(impurity, whole[:, None] - left, right_rows)
    found = []
    for size in sizes:
        allowed = np.where((left_rows >= size) & (right_rows >= size), gain, 0.0)
        best = int(allowed.argmax())
        feature, last = divmod(int(tried[best]), bins)
        goes_left = np.zeros(bins, dtype=bool)
        goes_left[order[feature, : last + 1]] = True
        found.append((float(allowed[best]), feature, goes_left))
    return found


def _count(rows: np.ndarray, labels: np.ndarray, classes: int, bins: int) -> np.ndarray:
    """Rows by class, feature and bin; ``labels`` are numbers below ``classes``."""
    features = rows.shape[1] - FIRST_FEATURE
    firsts, total = np.arange(features) * bins, np.zeros(classes * features * bins, dtype=np.int64)
    for at in range(0, len(rows), COUNTED_ROWS):
        cells = rows[at : at + COUNTED_ROWS, FIRST_FEATURE:] + firsts
        cells += labels[at : at + COUNTED_ROWS, None].astype(np.int64) * (features * bins)
        total += np.bincount(cells.ravel(), minlength=len(total))
    return total.reshape(classes, features, bins)


def _by_split(sizes: Sequence[int], splits: Sequence[tuple[float, int, np.ndarray]]) -> list[tuple[int, np.ndarray, tuple[int, ...]]]:
    """The different splits among ``splits``, one for each of ``sizes``, with the sizes that share them."""
    shared: dict[tuple[int, bytes], list[int]] = defaultdict(list)
    for size, (gain, feature, goes_left) in zip(sizes, splits):
        if gain > 0:
            shared[feature, goes_left.tobytes()].append(size)
    return [(feature, np.frombuffer(mask, dtype=bool), tuple(of)) for (feature, mask), of in shared.items()]


def _ends(search: Search, depth: int, sizes: Sequence[int], ended: Sequence[int]) -> Iterator[tuple[int, int]]:
    """(depth limit, node size) of the trees in which a node at ``depth`` is a leaf; for ``ended`` sizes it has no split."""
    for size in sizes:
        for limit in search.depths:
            if limit == depth or (limit > depth and size in ended):
                yield limit, size


def grow(rows: np.ndarray, node: Node, search: Search) -> dict[tuple[int, int], int]:
    """Grow all that is below ``node`` from its rows; the fold's rows predicted correctly for each (depth limit, node size)."""
    correct: dict[tuple[int, int], int] = defaultdict(int)
    own = rows[:, FOLD_CELL] == node.fold
    stack = [(rows[~own], rows[own], node.depth, node.sizes)]
    while stack:
        part, held, depth, sizes = stack.pop()
        if not len(held):
            continue
        of_class = np.bincount(part[:, LABEL_CELL], minlength=search.classes)
        present = np.flatnonzero(of_class)
        shared = []
        if len(present) > 1 and depth < max(search.depths):
            labels = np.searchsorted(present, part[:, LABEL_CELL])
            splits = best_splits(_count(part, labels, len(present), search.bins), sizes, search.nominal, search.impurity)
            shared = _by_split(sizes, splits)
        right = int((held[:, LABEL_CELL] == of_class.argmax()).sum())
        going_on = {size for *_, of in shared for size in of}
        for end in _ends(search, depth, sizes, set(sizes) - going_on):
            correct[end] += right
        for feature, goes_left, of in shared:
            a, b = goes_left[part[:, FIRST_FEATURE + feature]], goes_left[held[:, FIRST_FEATURE + feature]]
            stack += [(part[a], held[b], depth + 1, of), (part[~a], held[~b], depth + 1, of)]
    return correct


def _reach(node: Node, rows: np.ndarray) -> Iterator[tuple[Node, np.ndarray]]:
    """The nodes without splits below ``node``, each with those of ``rows`` that reach it."""
    if not node.splits:
        yield node, rows
    for feature, goes_left, left, right in node.splits:
        side = goes_left[rows[:, FIRST_FEATURE + feature]]
        yield from _reach(left, rows[side])
        yield from _reach(right, rows[~side])


def _blocks(cells: pa.ChunkedArray | pa.Array, width: int, kind: str) -> Iterator[np.ndarray]:
    for block in cells:
        yield np.frombuffer(block.as_buffer(), dtype=kind).reshape(-1, width)


def _packed(train: DataFrame, features: str, label: str, fold: str, kind: str, bins: int) -> DataFrame:
    """Rows in blocks, one for each Arrow batch: fold, class and binned features as small whole numbers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                folds, labels, values = batch.columns
                values = values.flatten().to_numpy().reshape(batch.num_rows, -1)
                if values.size and values.max() >= bins:
                    raise ValueError(f"a feature has the value {values.max()}, but only {bins} bins were announced")
                cells = np.column_stack([folds.to_numpy(), labels.to_numpy(), values])
                yield pa.record_batch({"cells": pa.array([cells.astype(kind).tobytes()], pa.binary())})

    plain = train.select(F.col(fold).cast("float"), F.col(label).cast("float"), vector_to_array(features, "float32"))
    return plain.mapInArrow(pack, "cells binary")


def _split_counts(packed: DataFrame, roots: list[Node], nodes: dict[int, Node], width: int, kind: str, search: Search) -> list:
    """The best split of each of ``nodes`` by every feature and node size, from counts over all rows.

    The counts of a feature end with a column for the fold's own rows by class.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows in _blocks(batch.column(0), width, kind):
                for node, part in (reached for root in roots for reached in _reach(root, rows)):
                    if node.number in nodes and len(part):
                        own = part[:, FOLD_CELL] == node.fold
                        if node.number not in found:
                            found[node.number] = np.zeros((search.classes, width - FIRST_FEATURE, search.bins + 1), dtype=np.int64)
                        total = found[node.number]
                        total[:, :, :-1] += _count(part[~own], part[~own, LABEL_CELL], search.classes, search.bins)
                        total[:, :, -1] += np.bincount(part[own, LABEL_CELL], minlength=search.classes)[:, None]
        for number, total in found.items():
            each = range(total.shape[1])
            yield pa.record_batch({
                "node": pa.array([number] * len(each), pa.int32()), "feature": pa.array(each, pa.int32()),
                "counts": pa.array([total[:, i].tobytes() for i in each], pa.binary()),
            })

    def split(key: tuple, table: pa.Table) -> pa.Table:
        node, feature = nodes[key[0].as_py()], key[1].as_py()
        total = sum(np.frombuffer(c.as_buffer(), dtype=np.int64) for c in table.column("counts")).reshape(search.classes, 1, -1)
        counts, of_class = total[:, :, :-1], total[:, 0, :-1].sum(axis=1)
        splits = best_splits(counts, node.sizes, int(feature < search.nominal), search.impurity)
        return pa.table({
            "node": pa.array([node.number] * len(splits), pa.int32()), "feature": pa.array([feature] * len(splits), pa.int32()),
            "size": pa.array(node.sizes, pa.int32()), "gain": pa.array([gain for gain, _, _ in splits], pa.float64()),
            "goes_left": pa.array([mask.tobytes() for _, _, mask in splits], pa.binary()),
            "rows": pa.array([int(of_class.sum())] * len(splits), pa.int64()),
            "left_rows": pa.array([int(counts[:, 0, mask].sum()) for _, _, mask in splits], pa.int64()),
            "right": pa.array([int(total[of_class.argmax(), 0, -1])] * len(splits), pa.int64()),
        })

    counted = packed.mapInArrow(count, "node int, feature int, counts binary").groupBy("node", "feature")
    return counted.applyInArrow(
        split, "node int, feature int, size int, gain double, goes_left binary, rows long, left_rows long, right long"
    ).collect()


def _grown_below(packed: DataFrame, roots: list[Node], nodes: dict[int, Node], width: int, kind: str, search: Search) -> list:
    """(fold, depth limit, node size, correct) of all that is below ``nodes``, each of which is grown in one task."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _blocks(batch.column(0), width, kind):
                parts = [(n.number, part) for root in roots for n, part in _reach(root, rows) if n.number in nodes and len(part)]
                yield pa.record_batch({
                    "node": pa.array([n for n, _ in parts], pa.int32()), "cells": pa.array([p.tobytes() for _, p in parts], pa.binary()),
                })

    def below(key: tuple, table: pa.Table) -> pa.Table:
        node = nodes[key[0].as_py()]
        correct = grow(np.concatenate(list(_blocks(table.column("cells"), width, kind))), node, search)
        return pa.table({
            "fold": pa.array([node.fold] * len(correct), pa.int32()), "depth": pa.array([d for d, _ in correct], pa.int32()),
            "size": pa.array([s for _, s in correct], pa.int32()), "correct": pa.array(correct.values(), pa.int64()),
        })

    dealt = packed.mapInArrow(deal, "node int, cells binary").repartition(4 * len(nodes), "node")
    grown = dealt.groupBy("node").applyInArrow(below, "fold int, depth int, size int, correct long")
    return grown.groupBy("fold", "depth", "size").agg(F.sum("correct").alias("correct")).collect()


def correct_by_fold(
    train: DataFrame, depths: Sequence[int], sizes: Sequence[int], classes: int, bins: int, features: str, label: str, fold: str,
    nominal: int = 0, impurity: str = "entropy", most_node_rows: int = MOST_NODE_ROWS,
) -> tuple[dict[int, int], dict[tuple[int, int, int], int]]:
    """Rows of each fold, and those predicted correctly for each (fold, depth, least node size) by a tree on the other folds.

    ``features`` holds whole numbers below ``bins``, ``label`` those below ``classes``. With more than two
    classes no feature may be nominal, as Spark ML then tries other splits.
    """
    if nominal and classes > 2:
        raise ValueError("categories are only split for two classes")
    search = Search(impurity, tuple(depths), classes, bins, nominal)
    folds = {int(r[fold]): r["count"] for r in train.groupBy(fold).count().collect()}
    correct = {(f, d, s): 0 for f in folds for d in depths for s in sizes}
    if not folds:
        return folds, correct
    width = FIRST_FEATURE + len(train.select(features).first()[0])
    kind = np.min_scalar_type(max(bins, classes, *folds)).str
    packed = _packed(train, features, label, fold, kind, bins).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        roots = [Node(i, f, 0, tuple(sizes)) for i, f in enumerate(sorted(folds))]
        made, total = len(roots), sum(folds.values())
        waiting = [(root, total - folds[root.fold]) for root in roots]
        small: dict[int, Node] = {}
        while waiting:
            small |= {n.number: n for n, rows in waiting if rows <= most_node_rows}
            large = [(n, rows) for n, rows in waiting if rows > most_node_rows]
            now, waiting = {n.number: n for n, _ in large[:MOST_COUNTED_NODES]}, large[MOST_COUNTED_NODES:]
            if not now:
                break
            found = defaultdict(list)
            for r in _split_counts(packed, roots, now, width, kind, search):
                found[r["node"], r["size"]].append(r)
            for node in now.values():
                best = [max(found[node.number, size], key=lambda r: (r["gain"], -r["feature"])) for size in node.sizes]
                splits = [(r["gain"] if node.depth < max(depths) else 0.0, r["feature"], np.frombuffer(r["goes_left"], dtype=bool)) for r in best]
                shared = _by_split(node.sizes, splits)
                going_on = {size for *_, of in shared for size in of}
                for limit, size in _ends(search, node.depth, node.sizes, set(node.sizes) - going_on):
                    correct[node.fold, limit, size] += best[0]["right"]
                for feature, goes_left, of in shared:
                    r = best[node.sizes.index(of[0])]
                    left, right = (Node(made + i, node.fold, node.depth + 1, of) for i in range(2))
                    made += 2
                    node.splits.append((feature, goes_left, left, right))
                    waiting += [(left, r["left_rows"]), (right, r["rows"] - r["left_rows"])]
        if small:
            for r in _grown_below(packed, roots, small, width, kind, search):
                correct[r["fold"], r["depth"], r["size"]] += r["correct"]
    finally:
        packed.unpersist()
    return folds, correct

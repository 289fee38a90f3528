"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of unit length are laid on a grid over their leading principal dimensions,
with cells as wide as the largest distance of a link, and sorted by cell. Two
stretches of that order whose cells lie more than one apart in any dimension cannot
hold a link. The join therefore pairs stretches that may, and inside a pair halves
them again and again, skipping distant halves. Between the vectors that are left it
first bounds each cosine from the leading dimensions and the length of the rest, and
finishes only those that can reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.common import id_or_least, stored, whole_groups
from sylvan.llm.components import components, roots
from sylvan.operators.ordering import with_positions
from sylvan.sources.tables import read_table

EMBEDDINGS = "embeddings"
GRID = 4  # leading principal dimensions that order the vectors
LEADING = 24  # leading principal dimensions that bound a cosine
STRETCH = 2**20  # numbers in the vectors of the sorted order that are joined in one piece
LEAF = 512
HELD = 2**20  # links held in a task before they are counted
DENSE = 32  # where more than one in so many pairs may link, all are multiplied at once
SLACK = 1e-5  # more than the rounding errors of a bound


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, not all of them 0."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: list | np.ndarray) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The leading directions of all vectors of each length, from sums of products made in the tasks."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for f in frames:
            for dims, part in f.groupby("dims"):
                x = _unit(part["vector"].tolist())
                sums[dims] = sums.get(dims, 0) + x.T @ x
        for dims, s in sums.items():
            yield pd.DataFrame({"dims": dims, "cell": np.arange(dims * dims), "value": s.ravel()})

    sums = vectors.select("dims", "vector").mapInPandas(run, "dims int, cell long, value double")
    table = sums.groupBy("dims", "cell").agg(F.sum("value").alias("value")).toPandas()
    out = {}
    for dims, part in table.groupby("dims"):
        moments = part.sort_values("cell")["value"].to_numpy().reshape(dims, dims)
        out[int(dims)] = np.linalg.eigh(moments)[1][:, ::-1][:, :LEADING]
    return out


def _leading(x: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Places of unit vectors in the leading directions and, last, the length of what these leave out.

    Places are never further apart than their vectors, and their products never below the cosines.
    """
    place = x @ directions
    rest = np.sqrt(np.maximum(0.0, 1 - (place**2).sum(axis=1)))
    return np.column_stack([place, rest]).astype(np.float32)


def _links(x: np.ndarray, places: np.ndarray, threshold: float, a: range, b: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``i`` < ``j`` of rows of ``x``, from ``a`` and ``b``, with a cosine of at least ``threshold``."""
    if a.start >= b.stop - 1:
        return
    pa_, pb = places[a.start : a.stop], places[b.start : b.stop]
    gap = np.maximum(0, np.maximum(pa_.min(0) - pb.max(0), pb.min(0) - pa_.max(0)))
    if 1 - gap @ gap / 2 < threshold - SLACK:
        return
    if len(a) <= LEAF and len(b) <= LEAF:
        i, j = np.divmod(np.flatnonzero(pa_ @ pb.T >= threshold - SLACK), len(b))
        i, j = i + a.start, j + b.start
        i, j = i[i < j], j[i < j]
        if len(i) * DENSE > len(a) * len(b):
            cosines = (x[a.start : a.stop] @ x[b.start : b.stop].T)[i - a.start, j - b.start]
        else:
            cosines = np.einsum("ij,ij->i", x[i], x[j])
        linked = cosines >= threshold
        if linked.any():
            yield i[linked], j[linked]
    elif len(a) >= len(b):
        for half in (a[: len(a) // 2], a[len(a) // 2 :]):
            yield from _links(x, places, threshold, half, b)
    else:
        for half in (b[: len(b) // 2], b[len(b) // 2 :]):
            yield from _links(x, places, threshold, a, half)


def _joined(links: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in fewer and longer arrays."""
    held, size = [], 0
    for pair in links:
        held.append(pair)
        size += len(pair[0])
        if size >= HELD:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _counted(links: Iterator[tuple[np.ndarray, np.ndarray]], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the copies of those it links with, and the first vector that its links reach."""
    n = len(copies)
    totals, root = np.zeros(n), np.arange(n)
    for i, j in _joined(links):
        totals += np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
        new = root[i] != root[j]
        if new.any():
            root = roots(n, np.concatenate([np.arange(n), i[new]]), np.concatenate([root, j[new]]))
    return totals.astype(np.int64), root


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between rows of equal ``label`` whose ``embedding`` have a cosine of ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    ``vec_id`` that links reach) and ``kept`` (true for the row that names its component) for every
    row. Rows with a null label, or with a vector that is null, zero, or holds null or non-finite
    components, link with nothing, and so do vectors of different lengths. Equal vectors are joined once.
    """
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    rows = stored(
        vectors.select("vec_id", id_or_least("vec_id").alias("id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
        .withColumn("dims", F.size("vector"))
        .withColumn("node", F.when(F.col("label").isNotNull() & usable(F.col("vector")), F.xxhash64("label", "vector")))
    )
    classes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("dims").alias("dims"), F.any_value("vector").alias("vector")
    )
    classes = stored(classes)
    directions = principal_directions(classes)

    def lay(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for dims, part in f.groupby("dims"):
                place = np.zeros((len(part), GRID))
                place[:, : min(GRID, dims)] = _unit(part["vector"].tolist()) @ directions[dims][:, :GRID]
                yield part.assign(cells=list(np.floor(place / reach).astype(np.int32)))

    fields = ", ".join(f"{n} {t}" for n, t in classes.dtypes)
    placed = with_positions(classes.mapInPandas(lay, f"{fields}, cells array<int>"), ["label", "dims", "cells", "node"])
    placed = stored(placed.withColumn("stretch", F.floor(F.col("position") / F.ceil(STRETCH / F.col("dims")))))
    group = ["label", "dims"]
    edge = [f(F.col("cells")[g]).alias(f"{n}{g}") for g in range(GRID) for n, f in (("low", F.min), ("high", F.max))]
    boxes = placed.groupBy(*group, "stretch").agg(*edge)
    other = boxes.select(*group, *(F.col(c).alias(f"{c}_") for c in boxes.columns if c not in group))
    near = F.col("stretch") <= F.col("stretch_")
    for g in range(GRID):
        near &= (F.col(f"low{g}") <= F.col(f"high{g}_") + 1) & (F.col(f"low{g}_") <= F.col(f"high{g}") + 1)
    pairs = boxes.join(other, group).where(near).select(*group, "stretch", "stretch_")
    sides = pairs.select(*group, F.col("stretch").alias("a"), F.col("stretch_").alias("b")).withColumn(
        "stretch", F.explode(F.array_distinct(F.array("a", "b")))
    )
    dealt = placed.join(sides, [*group, "stretch"]).select("label", "dims", "a", "b", "stretch", "position", "node", "copies", "vector")
    keys = ["label", "dims", "a", "b"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            for (_, dims, a, b), part in table.to_pandas().groupby(keys, sort=False):
                x = _unit(part["vector"].tolist())
                m = int((part["stretch"] == a).sum())
                others = range(len(x)) if a == b else range(m, len(x))
                found = _links(x, _leading(x, directions[dims]), threshold, range(m), others)
                links, root = _counted(found, part["copies"].to_numpy())
                node, has = part["node"].to_numpy(), links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[has]), pa.array(node[root[has]]), pa.array(links[has])], ["a", "b", "links"]
                )

    links = stored(
        dealt.repartition(*keys).sortWithinPartitions(*keys, "position").mapInArrow(join, "a long, b long, links long")
    )
    found = rows.join(classes.select("node", "copies"), "node", "left")
    found = found.join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
    found = found.join(components(links), "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = found.where("node IS NOT NULL").groupBy("group").agg(F.min("id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return found.join(least, "group", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return near_duplicates(read_table(spark, data_dir, EMBEDDINGS))

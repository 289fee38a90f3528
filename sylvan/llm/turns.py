"""Conversations in order over many tasks, none of which has to hold a whole one.

Turns are range-partitioned by conversation and turn, so a long conversation spreads over
several partitions. Jobs that carry something along a conversation summarise the pieces at
the partitions' edges, combine those few summaries, and start each partition from there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sylvan.operators.ordering import PART

CONV = "_conv"


@dataclass
class Edge:
    """The first and last conversation of a partition, with a summary of the rows it has of each."""

    part: int
    first: int
    last: int
    first_summary: np.ndarray
    last_summary: np.ndarray


def edges(layout: DataFrame, columns: Sequence[str], summarise: Callable[[int, pa.Table, bool], np.ndarray]) -> list[Edge]:
    """One ``Edge`` for each partition with rows of ``layout``, which ``range_sorted`` has sorted by ``CONV`` first.

    ``summarise`` gets the partition's number, a piece of a conversation with ``columns``, and whether
    it is the partition's last; it returns whole numbers.
    """

    def run(batches):
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        keys, part = table[CONV].to_numpy(), table[PART][0].as_py()
        first = table.slice(0, int(np.searchsorted(keys, keys[0], "right")))
        last = table.slice(int(np.searchsorted(keys, keys[-1], "left")))
        found = [summarise(part, first, len(first) == len(table)), summarise(part, last, True)]
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "first": int(keys[0]), "last": int(keys[-1]), "a": found[0].ravel().tolist(), "b": found[1].ravel().tolist()}],
            schema=pa.schema([("part", pa.int32()), ("first", pa.int64()), ("last", pa.int64()), ("a", pa.list_(pa.int64())), ("b", pa.list_(pa.int64()))]),
        )

    out = layout.select(PART, CONV, *columns).mapInArrow(run, "part int, first long, last long, a array<long>, b array<long>")
    return [
        Edge(r["part"], r["first"], r["last"], np.array(r["a"], np.int64), np.array(r["b"], np.int64))
        for r in sorted(out.collect(), key=lambda r: r["part"])
    ]

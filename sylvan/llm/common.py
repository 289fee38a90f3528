"""Small helpers shared by the text jobs: batches, words, row identity and checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.session import checkpoint_dir

DOCUMENTS = "documents"
#: The characters that separate words and are stripped from lines.
WHITE = " \t\n\x0b\x0c\r"
LEAST_LONG = -(2**63)


def words_of(text: str | None) -> list[bytes]:
    """Maximal runs of characters other than ASCII white space, as UTF-8; none for a null text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def id_or_least(column: str = "doc_id") -> Column:
    """The id as a number that joins and sorts: a null id counts as the least one."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LEAST_LONG))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so later passes never recompute it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def slices(sizes: Sequence[int], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes sum to at most ``most``, or hold one larger item."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield start, len(sizes)


def text_slices(batches: Iterable[pa.RecordBatch], most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches with a ``text`` column so that each holds about ``most`` bytes of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
        for a, b in slices(lengths, most):
            yield batch.slice(a, b - a)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no group is cut between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        change = np.zeros(batch.num_rows, dtype=bool)
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        if held:
            change[0] = any(held[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, columns))
        starts = np.flatnonzero(change)
        if len(starts) == 0:
            held.append(batch)
            continue
        last = int(starts[-1])
        if held or last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def per_batch(function: Callable[[pa.RecordBatch], pa.RecordBatch | None]):
    """An Arrow map function that applies ``function`` to text slices of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            out = function(batch)
            if out is not None:
                yield out

    return run

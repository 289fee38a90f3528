"""N-gram Jaccard join with Bayesian pruning of candidates.

Texts are sets of word 5-grams. MinHash bands bring together texts that may be
similar. Their MinHash values are then compared a few at a time, and a pair is
dropped as soon as the posterior probability that it reaches the threshold falls
below a tolerance. What is left is verified exactly on the sets themselves.

Texts with equal sets are one class throughout. Pairs never leave a task: it returns
the number of links of each class and a spanning forest of them, so a large group of
near copies yields rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sylvan.llm.common import DOCUMENTS, id_or_least, stored, text_slices, whole_groups, words_of
from sylvan.llm.components import components, roots
from sylvan.sources.tables import read_table

WORDS = 5
ROWS, BANDS = 5, 50  # 2.4 pairs in a billion with a similarity of exactly 0.8 share no band
STEP = 25  # MinHash values compared at a time
BLOCK = 512  # classes of a band's bucket that are compared in one piece
BLOCK_SHINGLES = 2_000_000
_MIX = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


def _mixed(x: np.ndarray) -> np.ndarray:
    for factor in _MIX:
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams; a shorter text has one, an empty text none."""
    found = words_of(text)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    n = min(words, len(hashes))
    if not n:
        return hashes
    key = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for i in range(n):
        key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - n + 1 + i]
    return np.unique(_mixed(key))


@lru_cache(1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(42)
    a, b = random.integers(0, 2**64, (2, ROWS * BANDS), dtype=np.uint64)
    return a | np.uint64(1), b


def minhashes(found: np.ndarray) -> np.ndarray:
    a, b = _permutations()
    least = np.full(len(a), 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(found), 2048):
        np.minimum(least, (found[i : i + 2048, None] * a + b).min(axis=0), out=least)
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band of rows of MinHash values."""
    values = _mixed(values).reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for r in range(ROWS):
        key = _mixed(key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, r])
    return key.view(np.int64)


@lru_cache(8)
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """After each step, the fewest equal MinHash values that leave a pair in the race.

    With a uniform prior, the similarity of a pair with m of n equal values follows a
    Beta(m + 1, n - m + 1) distribution; the pair stays while its tail from ``threshold`` up has
    a probability of at least ``tolerance``.
    """
    x = (np.arange(200_000) + 0.5) / 200_000
    out = []
    for n in range(STEP, ROWS * BANDS + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            density = np.exp(log - log.max())
            if density[x >= threshold].sum() >= tolerance * density.sum():
                out.append(m)
                break
    return tuple(out)


def _survivors(values: np.ndarray, i: np.ndarray, j: np.ndarray, least: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    equal = np.zeros(len(i), dtype=np.int64)
    for step, needed in enumerate(least):
        part = slice(step * STEP, (step + 1) * STEP)
        equal += (values[i, part] == values[j, part]).sum(axis=1)
        stay = equal >= needed
        i, j, equal = i[stay], j[stay], equal[stay]
    return i, j


@lru_cache(64)
def _pairs(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def _signatures(docs: DataFrame) -> DataFrame:
    """For each row with a word: its id, its set's hash ``node``, one byte of each MinHash, and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, nodes, values = [], [], []
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                found = shingles(text)
                if len(found):
                    ids.append(i)
                    nodes.append(xxh3_64_intdigest(found.tobytes()))
                    values.append(minhashes(found))
            if ids:
                table = np.stack(values)
                short = (_mixed(table) >> np.uint64(56)).astype(np.uint8)
                bands = pa.ListArray.from_arrays(np.arange(0, len(ids) * BANDS + 1, BANDS, dtype=np.int32), band_keys(table).ravel())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(np.array(nodes, dtype=np.uint64).view(np.int64)), pa.array([v.tobytes() for v in short]), bands],
                    ["id", "node", "minhashes", "bands"],
                )

    return docs.select(id_or_least().alias("id"), "text").mapInArrow(run, "id long, node long, minhashes binary, bands array<long>")


def _in_blocks(rows: DataFrame, key: str, blocks: str) -> DataFrame:
    """Deal each group of ``rows`` into ``blocks`` parts and repeat a row for each pair of parts it belongs to."""
    mine = F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    return (
        rows.withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int"))))
        .withColumn("low", F.least("mine", "other"))
        .withColumn("high", F.greatest("mine", "other"))
        .drop("other", blocks)
        .repartition(key, "low", "high")
        .sortWithinPartitions(key, "low", "high", "node")
    )


def _groups(table: pa.Table, key: str) -> Iterator[tuple[int, int]]:
    keys = [table.column(c).to_numpy() for c in (key, "low", "high")]
    cut = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    starts = [0, *(np.flatnonzero(cut) + 1).tolist(), table.num_rows]
    return zip(starts[:-1], starts[1:])


def _candidates(classes: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """A spanning forest ``a``-``b`` of the pairs that share a band and survive the comparison of MinHash values."""
    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = bands.join(shared, "band").select("band", "node", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    least = least_matches(threshold, tolerance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["band", "low", "high"]):
            node, mine = table.column("node").to_numpy(), table.column("mine").to_numpy()
            low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
            values = np.frombuffer(b"".join(table.column("minhashes").to_pylist()), np.uint8).reshape(len(node), -1)
            left, right, waiting = [], [], 0
            ends = []

            def compare() -> None:
                i, j = _survivors(values, np.concatenate(left), np.concatenate(right), least)
                ends.append((i, j))
                left.clear(), right.clear()

            for start, end in _groups(table, "band"):
                i, j = _pairs(end - start)
                i, j = i + start, j + start
                if low[start] != high[start]:
                    across = mine[i] != mine[j]
                    i, j = i[across], j[across]
                left.append(i), right.append(j)
                waiting += len(i)
                if waiting > 500_000:
                    compare()
                    waiting = 0
            if left:
                compare()
            names, at = np.unique(node, return_inverse=True)
            i, j = (at[np.concatenate(c)] for c in zip(*ends))
            root = roots(len(names), i, j)
            moved = root != np.arange(len(names))
            yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[root[moved]])], ["a", "b"])

    with_values = members.join(classes.select("node", "minhashes"), "node")
    return _in_blocks(with_values, "band", "blocks").mapInArrow(run, "a long, b long")


def _linked(sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j of the sets whose exact Jaccard similarity reaches ``threshold``."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))], [0, 0]])
    else:
        _, at, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        number = np.cumsum(n > 1) - 1  # shingles of one set alone never count
        owner, at = owner[n[at] > 1], number[at[n[at] > 1]]
        order = np.argsort(at, kind="stable")
        owner, at = owner[order], at[order]
        common, width = np.zeros((len(sets), len(sets)), dtype=np.float32), max(64, 4_000_000 // len(sets))
        for c in range(0, int(number[-1]) + 1, width):
            a, b = np.searchsorted(at, [c, c + width])
            columns, inside = np.unique(owner[a:b], return_inverse=True)  # the sets that hold any of these shingles
            matrix = np.zeros((len(columns), width), dtype=np.float32)
            matrix[inside, at[a:b] - c] = 1
            common[np.ix_(columns, columns)] += matrix @ matrix.T
    i, j = np.nonzero(np.triu(common, 1))
    both = common[i, j]
    hit = both >= threshold * (sizes[i] + sizes[j] - both) - 1e-9
    return i[hit], j[hit]


def _verified(docs: DataFrame, chosen: DataFrame, threshold: float) -> DataFrame:
    """Exact links inside clusters: a row ``a``, ``b``, ``links`` for each class with a link.

    ``chosen`` has one document ``id`` for each class ``node``, its ``copies`` and its ``cluster``.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [shingles(t) for t in batch.column("text").to_pylist()]
            own = np.array([xxh3_64_intdigest(s.tobytes()) for s in found], dtype=np.uint64).view(np.int64)
            same = pa.array(own == batch.column("node").to_numpy())  # an id may be repeated with another text
            columns = [*(batch.column(c) for c in ("node", "copies", "cluster")), pa.array([len(s) for s in found]), pa.array([s.tobytes() for s in found])]
            yield pa.RecordBatch.from_arrays(columns, ["node", "copies", "cluster", "n", "shingles"]).filter(same)

    texts = docs.select(id_or_least().alias("id"), "text").join(chosen, "id").select("node", "copies", "cluster", "text")
    found = stored(texts.mapInArrow(sets, "node long, copies long, cluster long, n long, shingles binary"))
    blocks = found.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cluster", "low", "high"]):
            node, copies, mine = (table.column(c).to_numpy() for c in ("node", "copies", "mine"))
            data = table.column("shingles")
            out = []
            for start, end in _groups(table, "cluster"):
                _, first = np.unique(node[start:end], return_index=True)
                first += start
                i, j = _linked([np.frombuffer(data[int(k)].as_py(), np.uint64) for k in first], threshold)
                whole = table.column("low")[start].as_py() == table.column("high")[start].as_py()
                across = np.ones(len(i), dtype=bool) if whole else mine[first[i]] != mine[first[j]]
                i, j = i[across], j[across]
                links = np.bincount(i, copies[first[j]], len(first)) + np.bincount(j, copies[first[i]], len(first))
                root, has = roots(len(first), i, j), links > 0
                out.append((node[first[has]], node[first[root[has]]], links[has].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b", "links"])

    return _in_blocks(found.join(blocks, "cluster"), "cluster", "blocks").mapInArrow(run, "a long, b long, links long")


def near_copies(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-9) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``threshold`` or more between their word 5-grams.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` that links reach), ``n_links`` (other
    documents linked directly) and ``kept`` (true for the document that names its class) for each
    row. A text of one to four words is one n-gram. Null texts and texts without a word link with
    nothing. Rows that repeat an id and text are copies of each other and share ``kept``.
    """
    signed = stored(_signatures(docs))
    classes = stored(signed.dropDuplicates(["node"]).select("node", "minhashes", "bands"))
    clusters = components(stored(_candidates(classes, threshold, tolerance)))
    counted = signed.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    chosen = counted.join(clusters, "node").select("id", "node", "copies", F.col("component").alias("cluster"))
    links = stored(_verified(docs, chosen, threshold))
    found = counted.drop("id").join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
    found = found.join(components(links), "node", "left").withColumn("group", F.coalesce("component", "node"))
    members = signed.select("id", "node").join(found, "node")
    least = members.groupBy("group").agg(F.min("id").alias("least"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    grouped = members.join(least, "group").select("id", "least", n_links.alias("n_links"))
    grouped = grouped.groupBy("id").agg(F.min("least").alias("least"), F.max("n_links").alias("n_links"))
    rows = docs.select("doc_id", id_or_least().alias("id")).join(grouped, "id", "left")
    return rows.select(
        "doc_id",
        F.when(F.col("least").isNull() | (F.col("least") == F.col("id")), F.col("doc_id")).otherwise(F.col("least")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("least") == F.col("id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all stored documents."""
    return near_copies(read_table(spark, data_dir, DOCUMENTS))

"""Repeated passages: bytes that an earlier document already has are removed, by a distributed suffix merge sort.

A passage of 50 bytes is found wherever it starts. Of all suffixes only those are sorted
that start at anchors, places chosen by content so that equal passages have an anchor at
the same place: the least hash of 16 bytes among those inside the passage.

1. Documents are stored in blocks. The hashes at their anchors are compared first; a suffix
   whose start stands in one place only is never sent.
2. Each block sorts the suffixes at its other anchors, each with the bytes before it that
   passages around the anchor can reach, and exchanges them as front-coded runs.
3. A loser tree merges the runs of all blocks. Suffixes with equal starts come out together,
   and each passage around their anchor belongs to the smallest id that has it.
4. The passages found are cut out of the stored blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.common import DOCUMENTS, LEAST_LONG, id_or_least, stored, text_slices
from sylvan.llm.merging import decoded, front_coded, merged
from sylvan.session import shuffle_partitions
from sylvan.sources.tables import read_table

PASSAGE = 50
START = 16  # bytes hashed at an anchor, and the shortest shared prefix that matters
REACH = PASSAGE - START  # an anchor lies at most so far behind the start of its passage
WIDTH = PASSAGE + REACH + 2  # a suffix, the bytes before it, and both lengths
CHUNK_BITS = 20
BLOCK_BYTES = 3_000_000
BUCKETS_PER_PARTITION = 4  # a task merges one bucket at a time, so that it holds a part of its runs only
_FACTOR = 0x9E3779B97F4A7C15


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``START`` bytes from each place on."""
    key, width, factor = data.astype(np.uint64) + np.uint64(1), 1, _FACTOR
    while width < START:
        key = key[:-width] * np.uint64(factor) + key[width:]
        width, factor = width * 2, factor * factor % 2**64
    key ^= key >> np.uint64(32)
    key *= np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(29))


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of passage starts that share an anchor: first start, last start, anchor, and its hash.

    ``data`` holds documents one after another, which end at ``ends``; no passage crosses an end.
    """
    found = []
    for at in range(0, len(data) - PASSAGE + 1, 1 << CHUNK_BITS):
        key = _hashes(data[at : at + (1 << CHUNK_BITS) + PASSAGE - 1])
        mask = np.uint64((1 << CHUNK_BITS + 1) - 1)
        least, width = key & ~mask | np.arange(len(key), dtype=np.uint64), 1  # of equal hashes the first wins
        while width * 2 <= REACH + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        n = len(key) - REACH
        least = np.minimum(least[:n], least[REACH + 1 - width : REACH + 1 - width + n])
        anchor = (least & mask).astype(np.int64)
        inside = np.ones(n, dtype=bool)
        for end in ends[np.searchsorted(ends, at, side="right") : np.searchsorted(ends, at + n + PASSAGE)]:
            inside[max(0, end - at - PASSAGE + 1) : max(0, end - at)] = False
        new = inside.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
        last = inside.copy()
        last[:-1] &= (anchor[1:] != anchor[:-1]) | ~inside[1:]
        first, last = np.flatnonzero(new), np.flatnonzero(last)
        found.append((first + at, last + at, anchor[first] + at, key[anchor[first]]))
    if not found:
        return (*(np.zeros(0, dtype=np.int64) for _ in range(3)), np.zeros(0, dtype=np.uint64))
    return tuple(np.concatenate(c) for c in zip(*found))


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in compressed blocks of about 3 MB: their ids, where each ends, and all their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, BLOCK_BYTES):
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            ids, ends = batch.column("id").to_numpy(), np.cumsum([len(t) for t in texts], dtype=np.int64)
            data = zstandard.compress(b"".join(texts), 1)
            yield pa.RecordBatch.from_pydict({"block": [uuid.uuid4().int >> 65], "ids": [ids.tobytes()], "ends": [ends.tobytes()], "data": [data]})

    rows = docs.select(id_or_least().alias("id"), "text")
    return stored(rows.mapInArrow(run, "block long, ids binary, ends binary, data binary"))


def bucket_count(blocks: DataFrame) -> int:
    """Buckets to deal anchors into: one for each block of text at least, so that a bucket does not grow with the table."""
    return max(BUCKETS_PER_PARTITION * shuffle_partitions(blocks.sparkSession), blocks.count())


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(zstandard.decompress(row["data"]) if row["data"] else b"", np.uint8)
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64), data


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, above the 32 bits that tell hashes of one bucket apart.

    A chance match only sends a suffix in vain, as texts are compared later.
    """
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) & ~np.uint64(2**32 - 1)) | hashes & np.uint64(2**32 - 1)


def _packed(values: np.ndarray | bytes) -> bytes:
    return zstandard.compress(values if isinstance(values, bytes) else values.tobytes(), 1)


def _shared_starts(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block the anchor hashes that other blocks have too, as one list of arrays."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            _, ends, data = _opened(row)
            codes = np.unique(_codes(anchors(data, ends)[3], buckets))
            cuts = np.searchsorted(codes >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
            parts = [(b, codes[cuts[b] : cuts[b + 1]].astype(np.uint32).tobytes()) for b in range(buckets) if cuts[b] < cuts[b + 1]]
            if parts:
                yield pa.RecordBatch.from_pydict({"bucket": [b for b, _ in parts], "block": [row["block"]] * len(parts), "hashes": [h for _, h in parts]})

    def compare(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(h, np.uint32) for h in table.column("hashes").to_pylist()]
        every = np.sort(np.concatenate(sent))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        shared = [np.intersect1d(h, twice, assume_unique=True).tobytes() for h in sent]
        return pa.table({"bucket": table.column("bucket"), "block": table.column("block"), "hashes": pa.array(shared, pa.binary())})

    sent = blocks.mapInArrow(send, "bucket long, block long, hashes binary")
    found = sent.groupBy("bucket").applyInArrow(compare, "bucket long, block long, hashes binary")
    return found.groupBy("block").agg(F.collect_list(F.struct("bucket", "hashes")).alias("shared"))


def suffix_run(data: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """A row of bytes for each anchor: its suffix, the bytes before it, and the lengths of both."""
    ahead, behind = last + PASSAGE - anchor, anchor - first
    padded = np.append(data, np.zeros(PASSAGE, dtype=np.uint8))
    keys = np.zeros((len(first), WIDTH), dtype=np.uint8)
    places = np.arange(PASSAGE)
    keys[:, :PASSAGE] = np.where(places < ahead[:, None], padded[anchor[:, None] + places], 0)
    places = np.arange(REACH)
    keys[:, PASSAGE:-2] = np.where(places < behind[:, None], padded[first[:, None] + places], 0)
    keys[:, -2], keys[:, -1] = ahead, behind + 1
    return keys


def _sent_runs(blocks: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes that may repeat, with the places that have each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, ends, data = _opened(row)
            first, last, anchor, hashes = anchors(data, ends)
            if not len(first):
                continue
            document, codes = np.searchsorted(ends, first, side="right"), _codes(hashes, buckets)
            order = np.lexsort((document, codes))
            near = (codes[order[1:]] == codes[order[:-1]]) & (document[order[1:]] != document[order[:-1]])
            known = [np.frombuffer(x["hashes"], np.uint32) | np.uint64(x["bucket"] << 32) for x in row["shared"] or []]
            chosen = order[np.isin(codes[order], np.concatenate([codes[order[1:][near]], *known]))]
            cuts, sent = np.searchsorted(codes[chosen] >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64)), []
            for b in np.flatnonzero(np.diff(cuts)):
                own = chosen[cuts[b] : cuts[b + 1]]
                keys = suffix_run(data, first[own], last[own], anchor[own])
                unique, at = np.unique(keys.view(f"S{WIDTH}").ravel(), return_inverse=True)
                prefixes, rest = front_coded(unique.view(np.uint8).reshape(-1, WIDTH))
                values = {"prefixes": prefixes, "rest": rest, "at": at.astype(np.uint32), "owner": ids[document[own]]}
                values |= {"first": first[own], "more": (last - first)[own].astype(np.uint8)}
                sent.append({"bucket": int(b), "block": row["block"]} | {k: _packed(v) for k, v in values.items()})
            if sent:
                yield pa.RecordBatch.from_pylist(sent)

    fields = "bucket long, block long, prefixes binary, rest binary, at binary, owner binary, first binary, more binary"
    return blocks.join(shared, "block", "left").mapInArrow(run, fields)


def _partly(keys: dict[bytes, int]) -> dict[bytes, list[tuple[int, int]]]:
    """For suffixes with equal starts and the smallest id that has each: the passages that a smaller id has.

    Passages are given as first and last start, counted from the first byte before the anchor.
    """
    owner: dict[bytes, int] = {}
    texts = {}
    for key, least in keys.items():
        texts[key] = text = key[PASSAGE : PASSAGE + key[-1] - 1] + key[: key[-2]]
        for i in range(len(text) - PASSAGE + 1):
            passage = text[i : i + PASSAGE]
            if owner.get(passage, least) >= least:
                owner[passage] = least
    out = {}
    for key, text in texts.items():
        spans: list[tuple[int, int]] = []
        for i in range(len(text) - PASSAGE + 1):
            if owner[text[i : i + PASSAGE]] < keys[key]:
                if spans and spans[-1][1] == i - 1:
                    spans[-1] = (spans[-1][0], i)
                else:
                    spans.append((i, i))
        if spans:
            out[key] = spans
    return out


def _merge(table: pa.Table) -> pa.Table:
    """Merge the runs of one bucket and return for each block where its repeated passages start and end."""
    rows = [{k: zstandard.decompress(v) for k, v in r.items() if k not in ("bucket", "block")} for r in table.to_pylist()]
    runs = []
    for row in rows:
        at, owner = np.frombuffer(row["at"], np.uint32).astype(np.int64), np.frombuffer(row["owner"], np.int64)
        least = np.full(len(row["prefixes"]), np.iinfo(np.int64).max)
        np.minimum.at(least, at, owner)
        first = np.frombuffer(row["first"], np.int64)
        runs.append((at, owner, least.tolist(), first, first + np.frombuffer(row["more"], np.uint8)))
    owners = [[0] * len(r["prefixes"]) for r in rows]  # of each suffix, the smallest id in any block
    partly: list[list[tuple[int, int, int]]] = [[] for _ in rows]
    place = [0] * len(rows)
    group: dict[bytes, list[tuple[int, int]]] = {}

    def settle() -> None:
        keys = {key: min(runs[r][2][i] for r, i in held) for key, held in group.items()}
        for key, held in group.items():
            for r, i in held:
                owners[r][i] = keys[key]
        if len(keys) > 1:
            for key, spans in _partly(keys).items():
                for r, i in group[key]:
                    partly[r].extend((i, a, b) for a, b in spans)
        group.clear()

    for shared, key, run in merged([decoded(r["prefixes"], r["rest"], WIDTH) for r in rows]):
        if shared < START and group:
            settle()
        group.setdefault(key, []).append((run, place[run]))
        place[run] += 1
    settle()
    starts, stops = [], []
    for (at, owner, _, first, last), own, some in zip(runs, owners, partly):
        whole = owner > np.array(own, dtype=np.int64)[at]
        begin, end = [first[whole]], [last[whole] + PASSAGE]
        if some:
            suffix, a, b = np.array(sorted(some), dtype=np.int64).T
            left, right = np.searchsorted(suffix, at), np.searchsorted(suffix, at, side="right")
            n = np.where(whole, 0, right - left)
            member = np.repeat(np.arange(len(at)), n)
            span = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(left, n)
            begin.append(first[member] + a[span])
            end.append(first[member] + b[span] + PASSAGE)
        starts.append(np.concatenate(begin).tobytes())
        stops.append(np.concatenate(end).tobytes())
    return pa.table({"block": table.column("block"), "starts": pa.array(starts, pa.binary()), "stops": pa.array(stops, pa.binary())})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        ids, ends, data = _opened(row)
        edges = np.zeros(len(data) + 1, dtype=np.int64)
        for name, step in (("starts", 1), ("stops", -1)):
            places = np.frombuffer(b"".join(row[name] or []), np.int64)
            edges += step * np.bincount(places, minlength=len(edges))
        removed = np.cumsum(edges[:-1]) > 0
        begins = np.append(0, ends[:-1])
        new = removed.copy()
        new[1:] &= ~removed[:-1]
        inner = begins[begins < len(data)]
        new[inner] = removed[inner]
        totals = [np.append(0, np.cumsum(x)) for x in (removed, new)]
        texts = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(begins, ends)]
        counts = [t[ends] - t[begins] for t in totals]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=ids == LEAST_LONG), *(pa.array(c.astype(np.int64)) for c in (ends - begins, *counts)), pa.array(texts, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row's text as UTF-8 bytes, without those in a 50-byte passage that a smaller ``doc_id`` has.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept`` (the
    bytes left). Passages are judged on the texts as they come. A null text is empty, a null id the
    smallest, and rows with equal ids take nothing from each other.
    """
    blocks = _blocks(docs)
    buckets = bucket_count(blocks)
    runs = _sent_runs(blocks, _shared_starts(blocks, buckets), buckets)
    found = runs.groupBy("bucket").applyInArrow(_merge, "block long, starts binary, stops binary")
    spans = found.groupBy("block").agg(F.collect_list("starts").alias("starts"), F.collect_list("stops").alias("stops"))
    return blocks.join(spans, "block", "left").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every stored document repeats earlier ones, with a digest of the bytes left."""
    kept = without_repeats(read_table(spark, data_dir, DOCUMENTS))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

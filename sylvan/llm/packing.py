"""Best-fit packing of tokenized documents into fixed-length sequences by bin completion.

Pieces of equal length are interchangeable, so the packing is found on the counts of
each length, at most one number per token of a sequence. For the longest length left,
a branch-and-bound search completes the sequence: it enumerates fillings from long to
short pieces, skips those that cannot waste less than the best one found so far, and
starts from the best-fit filling. The filling is used for as many sequences as the
counts allow. Spark then places each piece by its rank among pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from base64 import b64decode
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.common import DOCUMENTS, stored, text_slices
from sylvan.operators.ordering import with_positions
from sylvan.sources.tables import read_table

CAPACITY = 2048
#: The ranks of the vocabulary that ``byte_bpe_50k.json`` holds for the tokenizers library; both give the same ids.
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ids of single marks in that vocabulary.
MARKS = {m: array("I", [i]).tobytes() for m, i in ((".", 13), (",", 11))}
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class ByteTokenizer:
    """Ids of a byte-level BPE vocabulary as little-endian 32-bit numbers, with words remembered.

    A space before a character that is no white space always starts a new token, so a text can be
    cut there and each part encoded by itself. Special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, most_words: int = 200_000) -> None:
        with open(path, "rb") as f:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.ids_of = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.most_words = most_words
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.ids_of(text)).tobytes()

    def _learn(self, word: str) -> bytes:
        """Encode a new word; letters and a mark behind them are separate tokens."""
        if word[-1:] in MARKS and word[-2:-1].isalpha():
            ids = (self.words.get(word[:-1]) or self._learn(word[:-1])) + MARKS[word[-1]]
        else:
            ids = self._ids(f" {word}")
        self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "  " in text:
            return self._ids(text)
        first, *rest = text.split(" ")
        known = self.words
        ids = self._ids(first) + b"".join([known.get(w) or self._learn(w) for w in rest])
        if len(known) > self.most_words:  # the earliest words are mostly the frequent ones
            self.words = dict(islice(known.items(), self.most_words // 2))
        return ids


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of each row of ``docs``: its ids and a final id 0, cut only if over ``capacity``.

    Cut documents have a shorter first piece where their length is no multiple of ``capacity``.
    A null or empty text is the final id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_path)
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokenizer.encode(text or "") + END_ID.to_bytes(4, "little")
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, k, a, b - a, zlib.crc32(memoryview(ids)[4 * a : 4 * b])))
            columns = zip(*rows)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def completion(counts: np.ndarray, room: int, most_steps: int = 2000) -> list[tuple[int, int]]:
    """Lengths, with their numbers, that fill ``room`` with the least waste.

    Long pieces are tried first, so of two fillings with equal waste the one with fewer pieces wins.
    Dominated fillings, in which a longer piece that is left over fits in place of one taken, are
    skipped: the better filling came before them. The search ends with no waste, or after
    ``most_steps`` branches with the best filling found.
    """
    lengths = np.flatnonzero(counts[: room + 1])[::-1]
    tokens = lengths * counts[lengths]
    shorter = tokens.sum() - np.cumsum(tokens)  # tokens in pieces shorter than each length
    best: tuple[int, list[tuple[int, int]]] = (room + 1, [])
    steps = 0

    def search(at: int, left: int, taken: list[tuple[int, int]], spare: int, limit: int) -> None:
        """Fill ``left`` with lengths from ``at`` on. ``spare`` is the shortest longer length with pieces left over.

        Fillings that waste ``limit`` or more are dominated.
        """
        nonlocal best, steps
        steps += 1
        if left < min(best[0], limit):
            best = (left, taken)
        while at < len(lengths) and best[0] > 0 and steps < most_steps:
            if lengths[at] > left:  # longer ones do not fit
                at += int(np.searchsorted(-lengths[at:], -left))
                spare = int(lengths[at - 1])
                continue
            length = int(lengths[at])
            most = min(int(counts[length]), left // length)
            if left - most * length - shorter[at] >= min(best[0], limit):
                return  # even with all shorter pieces too much is left
            for n in range(most, 0, -1):
                over = length if n < counts[length] else spare
                search(at + 1, left - n * length, [*taken, (length, n)], over, min(limit, spare - length))
                if best[0] == 0:
                    return
            spare = length
            at += 1

    search(0, room, [], 2 * room + 2, room + 1)
    return best[1]


def fillings(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences that hold all pieces: how often each filling is used, and its lengths with their numbers."""
    counts = np.array(counts, dtype=np.int64)
    plan = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            rest = completion(counts, capacity - length)
            counts[length] += 1
            filling = dict(rest)
            filling[length] = filling.get(length, 0) + 1
            times = min(int(counts[x]) // n for x, n in filling.items())
            for x, n in filling.items():
                counts[x] -= n * times
            plan.append((times, sorted(filling.items(), reverse=True)))
    return plan


def packed(found: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Only the counts of the lengths reach the driver. Equal rows get places of their own.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in found.groupBy("length").count().collect():
        counts[length] = n
    first_rank = np.cumsum(counts) - counts  # of each length in the order by length
    used, sequence = np.zeros(capacity + 1, dtype=np.int64), 0
    runs = []  # from this rank on: first sequence, pieces of this length in a sequence, offset of the first
    for times, filling in fillings(counts, capacity):
        offset = 0
        for length, n in filling:
            runs.append((int(first_rank[length] + used[length]), sequence, n, offset))
            used[length] += times * n
            offset += length * n
        sequence += times
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rank = f.pop("rank").to_numpy()
            start, first, each, offset = table[np.searchsorted(table[:, 0], rank, side="right") - 1].T
            f["sequence_id"] = first + (rank - start) // each
            f["offset"] = offset + (rank - start) % each * f["length"].to_numpy()
            yield f

    ranked = with_positions(found, ["length", "doc_id", "piece"], "rank")
    fields = ", ".join(f"`{n}` {t}" for n, t in found.dtypes)
    return ranked.select(*found.columns, "rank").mapInPandas(place, f"{fields}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` and pack their pieces into as few sequences of ``capacity`` tokens as found.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` on every machine; by default ``TOKENIZER_DIR`` names it.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed(stored(pieces(docs, path, capacity)), capacity)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every stored document in the packed training sequences."""
    return packed_documents(read_table(spark, data_dir, DOCUMENTS))

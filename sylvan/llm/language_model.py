"""Language-model scores by masked pseudo-likelihood.

A small network sees the tokens on both sides of a masked one and predicts it. The sum
of these conditional log-probabilities over a text, each token masked in turn, is the
text's pseudo-log-likelihood. Tokens are those of a byte-level BPE vocabulary, so every
character of every script is told apart. Each token of all texts is masked in training:
every round takes its share of them, on all parts of the table side by side, and the
parts' weights are averaged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.common import DOCUMENTS, slices, stored, text_slices
from sylvan.llm.packing import TOKENIZER_FILE, ByteTokenizer
from sylvan.sources.tables import read_table

SIDE = 2  # tokens seen on each side
BOUND = 50_256  # stands before and after each text; no token has this id
#: An id is predicted digit by digit, each given the tokens around and the digits before it, so that
#: probabilities over the whole vocabulary sum to 1 without a score for each of its tokens.
BASE, DIGITS = 37, 3
EMBED, HIDDEN, BATCH = 16, 32, 1024
OFFSETS = np.array([*range(-SIDE, 0), *range(1, SIDE + 1)])
SLICE = 2_000_000  # bytes of ids handled at a time
TOKENS = "doc_id long, n_chars long, ids binary"


def stream_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one row with bounds around each text, and the places of the texts' tokens in it."""
    bound = np.full(SIDE, BOUND, dtype=np.uint16).tobytes()
    stream = np.frombuffer(bound + b"".join([t + bound for t in texts]), dtype=np.uint16)
    return stream, np.flatnonzero(stream != BOUND)


def _digits(masked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each digit of the masked ids, the number of the digits before it and the digit itself."""
    first, two = masked // BASE**2, masked // BASE
    before = np.stack([np.zeros_like(masked), 1 + first, 1 + BASE + two])
    return before, np.stack([first, two % BASE, masked % BASE])


class WindowNetwork:
    """Embeds the tokens around a masked one, joins them in a hidden layer and predicts the masked one's digits."""

    def __init__(self, seed: int = 42) -> None:
        random = np.random.default_rng(seed)
        prefixes, joined = 1 + BASE + BASE**2, 2 * SIDE * EMBED
        # For each id its embedding; for each row of digits what it adds to the hidden layer and to the scores; two layers.
        shapes = [(BASE**DIGITS, EMBED), (prefixes, HIDDEN + BASE), (joined, HIDDEN), (DIGITS * HIDDEN, BASE)]
        scales = [0.5, 0.1, joined**-0.5, HIDDEN**-0.5]
        self.weights = [(random.normal(size=s) * scale).astype(np.float32) for s, scale in zip(shapes, scales)]
        self.squares = [np.zeros_like(w) for w in self.weights]  # sums of squared slopes, which set each weight's rate

    def copy(self) -> WindowNetwork:
        new = object.__new__(WindowNetwork)
        new.weights, new.squares = [w.copy() for w in self.weights], [s.copy() for s in self.squares]
        return new

    def _forward(self, around: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embed, prefix, w1, w2 = self.weights
        seen = embed[around].reshape(len(around), -1)
        known = prefix[before]
        hidden = known[:, :, :HIDDEN] + seen @ w1
        np.maximum(hidden, 0, out=hidden)
        scores = hidden @ w2.reshape(DIGITS, HIDDEN, BASE)
        scores += known[:, :, HIDDEN:]
        return seen, hidden, np.clip(scores, -80, 80, out=scores)  # their exponentials stay finite

    def log_probabilities(self, stream: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The natural log-probability of the token at each of ``places``, given those around it."""
        out, ones = np.zeros(len(places)), np.ones(BASE, dtype=np.float32)
        for i in range(0, len(places), BATCH):
            at = places[i : i + BATCH]
            before, digits = _digits(stream[at].astype(np.int64))
            scores = self._forward(stream[at[:, None] + OFFSETS], before)[2]
            own = scores[np.arange(DIGITS)[:, None], np.arange(len(at)), digits]
            out[i : i + BATCH] = (own - np.log(np.exp(scores, out=scores) @ ones)).sum(axis=0)
        return out

    def _step(self, table: int, slope: np.ndarray, rate: float, rows: np.ndarray | slice = slice(None)) -> None:
        """Move a table's weights against their slopes; ``rows`` names the row of each slope and may repeat."""
        if not isinstance(rows, slice):
            order = np.argsort(rows, kind="stable")
            ranked = rows[order]
            starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
            slope, rows = np.add.reduceat(slope.take(order, axis=0), starts, axis=0), ranked[starts]
        total = self.squares[table][rows] + slope * slope
        self.squares[table][rows] = total
        self.weights[table][rows] -= rate * slope / np.sqrt(total + 1e-12)

    def train(self, stream: np.ndarray, places: np.ndarray, rate: float, random: np.random.Generator) -> int:
        """Mask the token at each of ``places`` once, in random order; returns the number of steps."""
        places, ones = random.permutation(places), np.ones((BASE, 1), dtype=np.float32)
        for i in range(0, len(places), BATCH):
            at = places[i : i + BATCH]
            around = stream[at[:, None] + OFFSETS]
            before, digits = _digits(stream[at].astype(np.int64))
            seen, hidden, error = self._forward(around, before)
            np.exp(error, out=error)
            error /= (error @ ones) * len(at)
            error[np.arange(DIGITS)[:, None], np.arange(len(at)), digits] -= 1 / len(at)
            w1, w2 = self.weights[2], self.weights[3].reshape(DIGITS, HIDDEN, BASE)
            back = error @ w2.transpose(0, 2, 1)
            back *= hidden > 0
            joined = back.sum(axis=0)
            ahead = (joined @ w1.T).reshape(-1, EMBED)
            self._step(3, (hidden.transpose(0, 2, 1) @ error).reshape(-1, BASE), rate)
            self._step(2, seen.T @ joined, rate)
            self._step(1, np.concatenate([back, error], axis=2).reshape(-1, HIDDEN + BASE), rate, before.ravel().astype(np.uint16))
            self._step(0, ahead, rate, around.ravel())
        return -(-len(places) // BATCH)

    def moved(self, start: WindowNetwork) -> Iterator[tuple[int, int, bytes]]:
        """Table, row and values of each row that training has changed since ``start``."""
        for table, (weight, square, old) in enumerate(zip(self.weights, self.squares, start.squares)):
            for row in np.flatnonzero((square != old).any(axis=1)).tolist():
                yield table, row, weight[row].tobytes() + square[row].tobytes()

    def put(self, table: int, row: int, values: bytes) -> None:
        self.weights[table][row], self.squares[table][row] = np.frombuffer(values, np.float32).reshape(2, -1)


def token_rows(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_chars`` and the token ``ids`` of each row of ``docs``, as 16-bit numbers.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` on every machine; by default ``TOKENIZER_DIR`` names it.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(path)
        for batch in text_slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = [np.frombuffer(tokenizer.encode(t), np.uint32).astype(np.uint16).tobytes() for t in texts]
            columns = [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_chars", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, TOKENS)


def _id_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        ids = batch.column("ids").to_pylist()
        for a, b in slices([len(x) for x in ids], SLICE):
            yield batch.slice(a, b - a), ids[a:b]


def _means(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The mean of the values of each table's row, weighted by ``total``; all copies of a row are in one partition."""
    sums: dict[tuple[int, int], list] = {}
    for f in frames:
        for table, row, total, values in zip(f["table"], f["row"], f["total"], f["values"]):
            held = sums.setdefault((table, row), [0, 0.0])
            held[0] += total
            held[1] = held[1] + np.frombuffer(values, np.float32) * float(total)
    rows = [(*key, total, (values / total).astype(np.float32).tobytes()) for key, (total, values) in sums.items()]
    yield pd.DataFrame(rows, columns=["table", "row", "total", "values"])


def train_part(
    batches: Iterator[pa.RecordBatch], network: WindowNetwork, round_: int, rounds: int, least_batches: int, rate: float, seed: int
) -> int:
    """Mask every ``rounds``-th token of a part's texts, from number ``round_`` on; returns how many tokens the part has."""
    total, random = 0, None
    for _, ids in _id_slices(batches):
        stream, places = stream_of(ids)
        if len(places):
            random = random or np.random.default_rng([seed, round_, len(places), int(stream[places[0]])])
            steps = network.train(stream, places[round_::rounds], rate, random)
            while not total and steps < least_batches:
                steps += network.train(stream, places, rate, random)
            total += len(places)
    return total


def fit_tokens(tokens: DataFrame, rounds: int = 3, least_batches: int = 150, rate: float = 0.05, seed: int = 42) -> WindowNetwork:
    """Train on all rows of ``tokens``, which ``token_rows`` made.

    Each of the ``rounds`` masks its share of the tokens, so that together they mask every token. Every part of
    the table trains a copy of the network, in ``least_batches`` steps at least, for which a small part is
    repeated. The copies are averaged by the number of tokens that they stand for. Without any text the
    network stays untrained.
    """
    network = WindowNetwork(seed)
    fields = "table int, row int, total long, values binary"
    for k in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], k: int = k, start: WindowNetwork = network) -> Iterator[pa.RecordBatch]:
            own = start.copy()
            if total := train_part(batches, own, k, rounds, least_batches, rate, seed):
                table, row, values = zip(*own.moved(start))
                columns = [pa.array(table, pa.int32()), pa.array(row, pa.int32()), pa.array([total] * len(row), pa.int64()), pa.array(values, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["table", "row", "total", "values"])

        found = tokens.select("ids").mapInArrow(run, fields).repartition("table", "row").mapInPandas(_means, fields).collect()
        network = network.copy()
        for r in found:
            network.put(r["table"], r["row"], r["values"])
    return network


def scored_tokens(tokens: DataFrame, network: WindowNetwork) -> DataFrame:
    """The columns of ``scored`` for rows that ``token_rows`` made."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in _id_slices(batches):
            stream, places = stream_of(ids)
            n = np.array([len(x) // 2 for x in ids])
            sums = np.bincount(np.repeat(np.arange(len(n)), n), network.log_probabilities(stream, places), len(n))
            chars = batch.column("n_chars").to_numpy()
            mean = pa.array(sums / np.maximum(chars, 1), mask=chars == 0)
            columns = [batch.column("doc_id"), batch.column("n_chars"), pa.array(sums), mean]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_chars", "log_likelihood", "per_char"])

    return tokens.mapInArrow(run, "doc_id long, n_chars long, log_likelihood double, per_char double")


def fit(docs: DataFrame, **settings) -> WindowNetwork:
    """Train on every token of all texts of ``docs``; ``fit_tokens`` has the settings."""
    return fit_tokens(stored(token_rows(docs)), **settings)


def scored(docs: DataFrame, network: WindowNetwork) -> DataFrame:
    """``doc_id``, ``n_chars``, ``log_likelihood`` and ``per_char`` (by character; null without text) for each row of ``docs``.

    A null or empty text has a log-likelihood of 0.
    """
    return scored_tokens(token_rows(docs), network)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every stored document under a network trained on all of them."""
    tokens = stored(token_rows(read_table(spark, data_dir, DOCUMENTS)))
    return scored_tokens(tokens, fit_tokens(tokens))

"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A letter n-gram is the product of its
letters' vectors, each rotated by its place, and a text is the sum of its n-grams.
The sum over all training texts of a language is its prototype; a text gets the
language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.common import DOCUMENTS, slices, text_slices
from sylvan.sources.tables import read_table

ORDER, BITS = 3, 21  # letters of an n-gram; bits of a code point
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0, which stands for all that separates words."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(sys.maxunicode + 1)], dtype=np.uint32)


@lru_cache(4096)
def _letter_vector(letter: int, dims: int) -> np.ndarray:
    return np.random.default_rng([letter, dims]).integers(0, 2, dims, dtype=np.int8) * 2 - 1


def ngrams(text: str | None) -> np.ndarray:
    """The letter n-grams of a text in lower case as numbers; words are bounded by one mark on each side."""
    if not text:
        return np.zeros(0, dtype=np.int64)
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _letters()[points].astype(np.int64)
    letters = letters[(letters > 0) | np.append(True, letters[:-1] > 0)]
    if len(letters) < 2:
        return np.zeros(0, dtype=np.int64)
    return letters[:-2] << 2 * BITS | letters[1:-1] << BITS | letters[2:]


def bound(grams: np.ndarray, dims: int) -> np.ndarray:
    """The vectors of n-grams: the product of their letters' vectors, rotated by place."""
    vectors = np.ones((len(grams), dims), dtype=np.int8)
    for place in range(ORDER):
        letters, at = np.unique(grams >> BITS * (ORDER - 1 - place) & (1 << BITS) - 1, return_inverse=True)
        vectors *= np.stack([np.roll(_letter_vector(int(x), dims), place) for x in letters])[at]
    return vectors


def bundled(texts: list[str | None], dims: int) -> np.ndarray:
    """One vector for each text: the sum of its n-grams' vectors."""
    found = [np.unique(ngrams(t), return_counts=True) for t in texts]
    out = np.zeros((len(texts), dims), dtype=np.float32)
    for a, b in slices([len(g) for g, _ in found], 60_000):
        grams, at = np.unique(np.concatenate([g for g, _ in found[a:b]]), return_inverse=True)
        for c in range(0, len(grams), 8192):
            counts = np.zeros((b - a, min(8192, len(grams) - c)), dtype=np.float32)
            row = np.repeat(np.arange(b - a), [len(g) for g, _ in found[a:b]])
            inside = (at >= c) & (at < c + 8192)
            counts[row[inside], at[inside] - c] = np.concatenate([n for _, n in found[a:b]])[inside]
            out[a:b] += counts @ bound(grams[c : c + 8192], dims).astype(np.float32)
    return out


def prototypes(labelled: DataFrame, dims: int = 1024) -> dict[str, np.ndarray]:
    """The sum of all texts' vectors for each ``lang`` of ``labelled`` that is not null.

    Each task sums the n-gram counts of its own rows first; one vector per task and language is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = np.array(batch.column("text").to_pylist(), dtype=object)
            for lang in set(langs):
                grams, n = np.unique(np.concatenate([ngrams(t) for t in texts[langs == lang]]), return_counts=True)
                total = sums.setdefault(lang, np.zeros(dims))
                for c in range(0, len(grams), 8192):
                    total += n[c : c + 8192].astype(np.float32) @ bound(grams[c : c + 8192], dims).astype(np.float32)
        rows = [(lang, i, float(x)) for lang, v in sums.items() for i, x in enumerate(v)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "dim", "value"])

    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sums = known.mapInArrow(run, "lang string, dim long, value double").groupBy("lang", "dim").agg(F.sum("value").alias("value"))
    out: dict[str, np.ndarray] = {}
    for lang, dim, value in sums.collect():  # languages times dimensions
        out.setdefault(lang, np.zeros(dims))[dim] = value
    return {lang: v for lang, v in sorted(out.items()) if v.any()}


def identified(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, at least 0) for each row of ``docs``.

    Null texts and texts without a letter get ``und`` and 0, and so do all texts if there are no profiles.
    Equal cosines go to the language that comes first in the alphabet.
    """
    names = np.array([*profiles, UNKNOWN], dtype=object)
    matrix = np.array([v / np.linalg.norm(v) for v in profiles.values()], dtype=np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            vectors = bundled(batch.column("text").to_pylist(), matrix.shape[1] if len(matrix) else 1)
            norms = np.linalg.norm(vectors, axis=1)
            best, score = np.full(len(vectors), len(names) - 1), np.zeros(len(vectors))
            if len(matrix):
                cosines = vectors @ matrix.T / np.maximum(norms, 1e-9)[:, None]
                best = np.where(norms > 0, cosines.argmax(axis=1), best)
                score = np.where(norms > 0, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
            ids = batch.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """True for the quarter of documents that no profile learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every stored document; profiles come from the documents not held out."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    found = identified(docs, prototypes(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

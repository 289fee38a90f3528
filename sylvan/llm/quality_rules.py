"""Quality rules: a learned decision list over word statistics decides which documents stay.

``word_statistics`` measures every whole text. ``learn_rules`` fits an ordered
list of threshold conjunctions to labelled rows by sequential covering: a rule is
grown one threshold at a time on two thirds of the rows, pruned from its end on
the other third, and the rows that it covers are set aside before the next rule.
``DecisionList.verdict`` turns the list into one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.common import DOCUMENTS, WHITE, per_batch, stored, words_of
from sylvan.sources.tables import read_table

LABELS = "labels"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_exclaims", "n_lines")
#: Shares that the rules test; each is a count divided by another.
SHARES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "upper_chars": ("n_upper", "word_chars"),
    "exclaims_per_word": ("n_exclaims", "n_words"),
}
_MULTIPLIER = 0x9E3779B97F4A7C15


def repeated_words(hashes: np.ndarray, ends: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Per document, the words inside windows of ``window`` words that its text has twice or more.

    ``hashes`` holds the words of all documents one after another, ``ends`` where each stops.
    """
    n, counts = len(hashes), np.zeros(len(ends), dtype=np.int64)
    if n < window:
        return counts
    document = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    key, factor = hashes.astype(np.uint64), _MULTIPLIER
    width = 1
    while width < window:  # hashes of 2, 4 and 8 words from those of half as many
        key = key[:-width] * np.uint64(factor) + key[width:]
        factor, width = factor * factor % 2**64, width * 2
    starts = np.flatnonzero(document[: n - window + 1] == document[window - 1 :])
    key = (key[starts] ^ (key[starts] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    key += document[starts].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(len(starts), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, starts[twice], 1)
    np.add.at(edges, starts[twice] + window, -1)
    return np.bincount(document, weights=np.cumsum(edges[:-1]) > 0, minlength=len(ends)).astype(np.int64)


def _statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows, hashes = [], []
    for text in batch.column("text").to_pylist():
        text, words = text or "", words_of(text)
        hashes.append(np.fromiter(map(hash, words), np.int64, len(words)))
        lines = [x for x in text.split("\n") if x.strip(WHITE)]
        raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        rows.append(
            (
                len(words),
                len(text) - sum(map(text.count, WHITE)),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                0,
                int(np.count_nonzero((raw >= 65) & (raw <= 90))),
                text.count("!"),
                len(lines),
            )
        )
    table = np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS))
    table[:, 4] = repeated_words(np.concatenate(hashes), np.cumsum(table[:, 0]))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").cast(pa.int64()), *(pa.array(table[:, i]) for i in range(len(COUNTS)))], ["doc_id", *COUNTS]
    )


def word_statistics(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the counts in ``COUNTS``; a null or empty text counts 0 everywhere.

    A word is a run of characters other than ASCII white space. Repeated rows give repeated rows,
    and other columns of ``docs`` are ignored.
    """
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)])
    return docs.select("doc_id", "text").mapInArrow(per_batch(_statistics), schema)


def base_failed() -> Column:
    """True for texts of under 20 words, or with over 30% of their words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Test:
    share: str
    above: bool
    threshold: float

    def rows(self, table: pd.DataFrame) -> np.ndarray:
        x = table[self.share].to_numpy()
        return x > self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        over, under = SHARES[self.share]
        share = F.coalesce(F.try_divide(F.col(over).cast("double"), F.col(under)), F.lit(0.0))
        return share > self.threshold if self.above else share <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; a document that meets all tests of one is rejected, and kept if it meets none."""

    rules: tuple[tuple[Test, ...], ...] = ()

    def verdict(self) -> Column:
        """The list as one conditional expression: true for documents that stay."""
        kept = F.lit(True)
        for rule in reversed(self.rules):
            kept = F.when(reduce(lambda a, b: a & b, (t.column() for t in rule)), F.lit(False)).otherwise(kept)
        return kept


def _covered(rule: list[Test], table: pd.DataFrame) -> np.ndarray:
    return reduce(np.logical_and, (t.rows(table) for t in rule), np.ones(len(table), dtype=bool))


def _grow(table: pd.DataFrame, bad: np.ndarray, longest: int) -> list[Test]:
    """Add the test with the largest information gain until no good row is covered."""
    rule: list[Test] = []
    inside = np.ones(len(table), dtype=bool)
    while len(rule) < longest and (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best = (1e-9, None)
        for share in SHARES:
            x = table[share].to_numpy()
            for cut in np.unique(np.quantile(x[inside], np.linspace(0, 1, 65))):
                for above in (True, False):
                    test = Test(share, above, float(cut))
                    hit = inside & test.rows(table)
                    p1, n1 = (hit & bad).sum(), (hit & ~bad).sum()
                    if p1:
                        gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                        if gain > best[0]:
                            best = (gain, test)
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].rows(table)
    return rule


def learn_rules(
    labelled: pd.DataFrame, least_precision: float = 0.9, longest: int = 4, most_rules: int = 12, seed: int = 42
) -> DecisionList:
    """Learn rejections from rows with the counts in ``COUNTS`` and ``quality`` (0 bad, 1 good).

    A rule is added while at least ``least_precision`` of the rows it covers are bad, in the rows
    it was grown on and in those it was pruned on. No labels, or labels of one kind, give no rules.
    """
    rows = labelled.dropna(subset=["quality"]).reset_index(drop=True)
    for share, (over, under) in SHARES.items():
        rows[share] = np.divide(rows[over], rows[under], out=np.zeros(len(rows)), where=rows[under].to_numpy() != 0, dtype=float)
    part = np.random.default_rng(seed).random(len(rows)) < 2 / 3
    rules: list[tuple[Test, ...]] = []
    while len(rules) < most_rules:
        bad = rows["quality"].to_numpy() == 0
        if not (bad & part).any() or not (~bad & part).any():
            break
        rule = _grow(rows[part], bad[part], longest)
        check, check_bad = rows[~part], bad[~part]

        def worth(tests: list[Test]) -> float:
            hit = _covered(tests, check)
            return ((hit & check_bad).sum() - (hit & ~check_bad).sum()) / max(1, hit.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _covered(rule, rows) if rule else np.zeros(len(rows), dtype=bool)
        exact = [bad[hit & side].mean() if (hit & side).any() else 1.0 for side in (part, ~part)]
        if not (hit & part).any() or min(exact) < least_precision:
            break
        rules.append(tuple(rule))
        rows, part = rows[~hit].reset_index(drop=True), part[~hit]
    return DecisionList(tuple(rules))


def judged(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, seed: int = 42) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``.

    The rules are learned from at most ``most_labelled`` labelled documents, drawn by a hash of
    their id; every document is then judged by them.
    """
    statistics = stored(word_statistics(docs))
    sample = (
        statistics.join(labels.select("doc_id", "quality").where("quality IS NOT NULL"), "doc_id")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), *COUNTS, "quality")
        .limit(most_labelled)
        .toPandas()
    )
    rules = learn_rules(sample, seed=seed)
    return statistics.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & rules.verdict())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and verdict for every stored document, with rules learned from ``labels``."""
    return judged(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, LABELS))

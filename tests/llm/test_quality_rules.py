import re
from collections import Counter

import numpy as np

from sylvan.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            inside |= set(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_counts_match_brute_force(docs_of, prose):
    again = prose(12, 5)
    texts = [None, "", " \n\t", "a", "é x y\x1cz \x0b q", f"{again} {again}\n{again}\n{again}", "a " * 9000, "x\n\nx\n x\nx", "# * < é| $$", prose(3000, letters="ab"), prose(7), prose(8)]
    got = quality_rules.word_statistics(docs_of(texts, extra=True)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: counted(t) for i, t in enumerate(texts)}


def test_rules_find_bad_rows_and_keep_good_ones(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = quality_rules.document_quality(spark, medium_dir).join(labels, "doc_id").where("NOT base_failed").collect()
    good, bad = [[r.kept for r in rows if r.quality == q] for q in (1, 0)]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1


def test_without_labels_only_the_base_rule_holds(docs_of, prose):
    labels = docs_of([]).selectExpr("doc_id", "CAST(NULL AS INT) AS quality")
    got = quality_rules.judged(docs_of([prose(100), prose(5), None]), labels).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in got} == {0: (False, True), 1: (True, False), 2: (True, False)}


def test_empty_table(docs_of):
    assert quality_rules.word_statistics(docs_of([(1, "a")]).limit(0)).collect() == []

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sylvan.llm import line_dedup

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least_docs=3, least_chars=20):
    holders = defaultdict(set)
    key = lambda line: line.strip(WHITE).translate(LOWER)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs or max(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def found(df):
    return sorted((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in df.collect())


SHARED = "This line stands in many documents"
ODD = [
    (1, f"{SHARED}\nown line of the first document\n\n{SHARED}"),
    (2, f"  {SHARED.upper()}\t\r\nshort"),
    (3, f"{SHARED}\nÄHNLICHE ZEILE MIT UMLAUTEN ÄÖÜ\n"),
    (4, "\nähnliche zeile mit umlauten äöü\nÄhnliche Zeile mit Umlauten ÄÖÜ"),
    (5, "Ähnliche Zeile Mit Umlauten ÄÖÜ\nÄhnliche Zeile Mit Umlauten ÄÖÜ"),
    (6, None),
    (7, ""),
    (8, SHARED),
    (9, "\n".join(f"filler line number {i % 7} of a long text" for i in range(3000))),
    (10, "filler line number 3 of a long text"),
    (11, "filler line number 3 of a long text\nfiller line number 4 of a long text"),
]


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force(docs_of, batches):
    assert found(line_dedup.deduped(docs_of(ODD, extra=True), batches=batches)) == expected(ODD)


def test_stored_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    want = expected([tuple(r) for r in docs.collect()])
    assert any(n for _, _, n, _ in want)
    got = line_dedup.document_lines(spark, small_dir)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted(map(tuple, got.collect())) == [(i, n, d, digest(t)) for i, n, d, t in want]


def test_repeated_rows_and_null_ids_count_as_one_document(docs_of):
    rows = [(1, SHARED), (1, SHARED), (None, SHARED), (None, SHARED)]
    assert [r.n_dropped for r in line_dedup.deduped(docs_of(rows)).collect()] == [0] * 4
    rows.append((2, f"a\n{SHARED}"))
    got = line_dedup.deduped(docs_of(rows)).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    assert [(r.doc_id, r.text) for r in got] == [(None, ""), (None, ""), (1, ""), (1, ""), (2, f"a\n{SHARED}")]


def test_empty_table(docs_of):
    assert line_dedup.deduped(docs_of([(1, SHARED)]).limit(0)).collect() == []


def test_index_merges_full_levels(docs_of):
    index = line_dedup.LineIndex(docs_of([]).sparkSession, fan_out=2)
    for i in range(5, 0, -1):
        index.add(line_dedup.long_lines(docs_of([(i, f"{SHARED}\nanother line, only in document {i}")])))
    assert [len(level) for level in index.levels] == [1, 0, 1]
    # Documents 2 and 1 add nothing for the shared line, which was common before they came.
    assert sorted((r.top_id, r.n_docs) for r in index.keys().collect()) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (5, 3)]

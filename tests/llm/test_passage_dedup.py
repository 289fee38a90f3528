import hashlib
import random

import numpy as np
import pytest

from sylvan.llm import passage_dedup
from sylvan.llm.merging import decoded, front_coded, merged


def expected(rows):
    owner = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for k in range(len(t) - 49):
            owner[t[k : k + 50]] = min(i, owner.get(t[k : k + 50], i))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if owner[t[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out.append((i, len(t), sum(gone), spans, bytes(x for x, g in zip(t, gone) if not g)))
    return sorted(out)


def found(df):
    return sorted((*tuple(r)[:4], bytes(r.kept)) for r in df.collect())


def test_matches_brute_force(docs_of, prose):
    rng = random.Random(4)
    texts = [prose(rng.randint(5, 120), i) for i in range(60)]
    passage = prose(25, 99)
    for i in range(0, 60, 3):  # a shared passage, cut at both ends, at any place
        a, b = rng.randint(0, 40), rng.randint(60, len(passage))
        at = rng.randint(0, len(texts[i]))
        texts[i] = texts[i][:at] + passage[a:b] + texts[i][at:]
    texts += [texts[3], texts[4][:-1], "x" + texts[5], None, "", "x" * 49, "x" * 50, "x" * 51, "ab" * 400, "ab" * 300, "é" * 60, "\0" * 80, "\0" * 70 + "é" * 40]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    assert found(passage_dedup.without_repeats(docs_of(rows, extra=True))) == expected(rows)


def test_stored_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in expected(rows)]
    assert sorted(map(tuple, passage_dedup.document_passages(spark, small_dir).collect())) == want


def test_long_text_repeated_ids_and_empty_table(docs_of, prose):
    long = prose(400_000)
    rows = [(1, prose(30, 5)), (1, prose(30, 5)), (2, long), (3, long[1_048_000:1_050_000]), (None, prose(30, 5))]
    got = [(r.doc_id, r.n_bytes - r.n_removed) for r in passage_dedup.without_repeats(docs_of(rows)).collect()]
    assert sorted(got, key=str) == [(1, 0), (1, 0), (2, len(long)), (3, 0), (None, len(prose(30, 5)))]
    assert passage_dedup.without_repeats(docs_of([(1, "a")]).limit(0)).collect() == []


@pytest.mark.parametrize("n", [1, 2, 5, 8])
def test_merge_gives_sorted_keys_and_their_prefixes(n):
    rng = np.random.default_rng(n)
    runs, every = [], []
    for r in range(n):
        rows = np.unique(rng.integers(1, 4, (rng.integers(1, 60), 6), dtype=np.uint8), axis=0)
        every += [(x.tobytes(), r) for x in rows]
        runs.append(decoded(*front_coded(rows), 6))
    out = list(merged([*runs]))
    assert [k for _, k, _ in out] == sorted(k for k, _ in every) and sorted((k, r) for _, k, r in out) == sorted(every)
    for (_, a, _), (shared, b, _) in zip(out, out[1:]):
        assert shared == next((i for i in range(6) if a[i] != b[i]), 6)


def test_buckets_grow_in_number_with_the_blocks(spark):
    assert passage_dedup.bucket_count(spark.range(3)) == 16
    assert passage_dedup.bucket_count(spark.range(100)) == 100

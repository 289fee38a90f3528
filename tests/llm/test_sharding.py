import zlib
from collections import Counter

import numpy as np
import pytest

from sylvan.llm import sharding


@pytest.mark.parametrize("count", [1, 2, 3, 7, 8, 9, 100, 1023, 5000])
def test_one_to_one_and_back(count):
    numbers = np.arange(count)
    places = sharding.permuted(numbers, count)
    assert sorted(places) == list(range(count))
    assert (sharding.permuted(places, count, backwards=True) == numbers).all()
    assert count < 100 or (places != numbers).mean() > 0.9
    assert count < 100 or (sharding.permuted(numbers, count, seed=1) != places).mean() > 0.9


def test_neighbours_are_spread():
    places = sharding.permuted(np.arange(100_000), 100_000)
    assert abs(np.corrcoef(np.arange(100_000), places)[0, 1]) < 0.02
    steps = np.abs(np.diff(places)) / 100_000
    assert abs(steps.mean() - 1 / 3) < 0.01


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_shards_are_level_and_the_same_on_any_partitioning(docs_of):
    rows = [(i, f"text {i}") for i in range(200)] + [(None, "same text")] * 150 + [(5, None), (6, ""), (None, None)]
    docs = docs_of(rows).selectExpr("doc_id", "text", "'x' AS shard", "'y' AS slot", "'z' AS row_number", "1 AS _place", "2 AS _copy")
    made = sharding.sharded(docs, ["doc_id", "text"], 7)
    got = made.select("row_number", "doc_id", "text", "shard", "slot").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    slots = {k: sorted(r.slot for r in got if r.shard == k) for k in range(7)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for r in got:
        assert sharding.row_number_at(r.shard, r.slot, len(rows), 7) == r.row_number
    places = lambda d: Counter(map(tuple, sharding.sharded(d, ["doc_id", "text"], 7).select("doc_id", "text", "shard", "slot").collect()))
    assert places(docs) == places(docs.repartition(9))


def test_written_shards_keep_their_order(spark, docs_of, tmp_path):
    path = str(tmp_path / "shards")
    sharding.write_shards(docs_of([(i, "long " * (i % 50 * 1000)) for i in range(120)]), ["doc_id"], path, 5)
    back = spark.read.parquet(path)
    assert back.count() == 120
    one = [r.slot for r in spark.read.parquet(f"{path}/shard=3").coalesce(1).collect()]
    assert sorted(one) == list(range(24))


def test_empty_table(docs_of):
    assert sharding.sharded(docs_of([(1, "a")]).limit(0), ["doc_id"]).collect() == []


def test_stored_documents(spark, small_dir):
    got = {r.doc_id: r for r in sharding.document_shards(spark, small_dir).collect()}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    assert len(got) == len(docs)
    for d in docs:
        body = (d.text or "").encode()
        assert (got[d.doc_id].size, got[d.doc_id].text_crc32) == (len(body) + 16, zlib.crc32(body))

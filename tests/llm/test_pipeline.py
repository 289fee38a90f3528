from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] != sizes[4]


def test_run_packs_everything(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    used = {r.sequence_id for r in rows}
    assert rows and sum(r.length for r in rows) > 0.98 * 2048 * (len(used) - 1)


def test_stages_take_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).collect() == []


CLASHING = ("_id", "id", "doc", "rest", "n_lines", "n_dropped", "_repeats", "repeats", "kept", "copy", "size", "body")


def test_stages_keep_clashing_columns_and_take_odd_rows(spark, small_dir, docs_of, prose):
    """Made-up documents: null ids and texts, repeated rows, a very long text, and columns named as the stages' own."""
    text = {i: prose(60, i) for i in range(30)}
    shared = "a line that many of these documents have"
    rows = [(i, f"{t}\n{shared}", "en", f"s{i % 3}") for i, t in text.items()]
    rows += [rows[3], rows[3], (None, None), (None, text[1], None, "s1"), (40, None), (41, ""), (42, prose(200_000, 9)), (43, text[5] + " end")]
    docs = docs_of(rows).select("*", *(F.concat(F.lit(f"{c} of "), F.coalesce("doc_id", F.lit(-1))).alias(c) for c in CLASHING))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        given = docs.count()
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns[-len(CLASHING):] == list(CLASHING) and 0 < docs.count() <= 2 * given, name
        for r in docs.collect():
            assert all(r[c] == f"{c} of {-1 if r.doc_id is None else r.doc_id}" for c in CLASHING), name
            assert name != "line dedup" or r.doc_id == 29 or shared not in (r.text or "")
    ids = {r.doc_id for r in docs.collect()}
    assert not {5, 43} <= ids and 42 in ids and 41 not in ids
    assert corpus_pipeline.pack_sequences(spark, docs, small_dir).count() >= len(ids)

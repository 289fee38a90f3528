import numpy as np

from sylvan.llm import language_id


def test_held_out_accuracy(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, medium_dir).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL").collect()
    assert len(rows) > 150 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(docs_of, prose):
    train = docs_of([(1, prose(200), "aa"), (2, prose(200, letters="uvwxyz"), "bb"), (3, None, "cc"), (4, "text", None), (5, "12", "dd")])
    profiles = language_id.prototypes(train)
    assert [*profiles] == ["aa", "bb"]
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "abc"), (5, "UVW xyz"), (None, "漢字"), (6, "uvwxyz yxw " * 30_000), (5, "UVW xyz")]
    got = {(r.doc_id, r.lang_pred) for r in language_id.identified(docs_of(rows, extra=True), profiles).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (5, "bb"), (6, "bb")} <= got and len(got) == 7


def test_no_profiles_and_empty_table(docs_of):
    assert language_id.prototypes(docs_of([(1, "a b", None)])) == {}
    assert [r.lang_pred for r in language_id.identified(docs_of([(1, "a b")]), {}).collect()] == ["und"]
    assert language_id.identified(docs_of([(1, "a")]).limit(0), {"aa": np.ones(8)}).collect() == []


def test_ngram_vectors_depend_on_letter_order():
    ab, ba = language_id.bundled(["ab", "ba"], 2048)
    assert abs(ab @ ba) / np.linalg.norm(ab) / np.linalg.norm(ba) < 0.1

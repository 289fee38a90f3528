import numpy as np
import pyarrow as pa

from sylvan.llm import language_model as lm


def ids_of(docs):
    return [r.ids for r in lm.token_rows(docs).orderBy("doc_id").collect()]


def test_windows_hold_both_sides(docs_of):
    texts = ids_of(docs_of(["one two three four", "é"]))
    stream, places = lm.stream_of(texts)
    tokens = np.frombuffer(b"".join(texts), np.uint16)
    assert stream[places].tolist() == tokens.tolist()
    around = stream[places[:, None] + lm.OFFSETS].tolist()
    assert around[0] == [lm.BOUND, lm.BOUND, *tokens[1:3]] and around[3] == [*tokens[1:3], lm.BOUND, lm.BOUND]


def test_every_character_is_told_apart(docs_of):
    apart = [chr(0x4E00 + 128 * i) for i in range(100)]  # equal in their low seven bits
    assert len({*ids_of(docs_of(apart))}) == 100


def test_training_masks_every_token(docs_of, prose, monkeypatch):
    """Steps follow the length of the text, also where it repeats itself."""
    monkeypatch.setattr(lm, "SLICE", 10_000)
    ids = ids_of(docs_of([prose(200)] * 60))
    batch, masked = pa.record_batch({"ids": ids}), []

    class Network:
        def train(self, stream, places, rate, random):
            masked.append(len(places))
            return len(places)

    for k in range(3):
        assert lm.train_part([batch], Network(), k, 3, 0, 0.05, 1) == sum(map(len, ids)) // 2
    assert sum(masked) == sum(map(len, ids)) // 2


def test_network_learns_to_predict(spark, docs_of, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    network = lm.fit(docs)
    rows = lm.scored(docs, network).collect()
    assert len(rows) == docs.count()
    mean = sum(r.log_likelihood for r in rows) / sum(r.n_chars for r in rows)
    assert mean > -2  # always guessing by frequency gives about -2.3
    text = next(r.text for r in docs.where("lang = 'en' AND length(text) > 1000").collect())
    mixed = "".join(np.random.default_rng(1).permutation([*text]))
    own, shuffled = (r.per_char for r in lm.scored(docs_of([text, mixed]), network).orderBy("doc_id").collect())
    assert own > shuffled + 1


def test_scores_are_sums_over_masked_tokens(docs_of):
    network = lm.WindowNetwork()
    texts = [None, "", "a", "some words", "some words", "漢字 \x00", "ab" * 100_000]
    docs = docs_of(texts, extra=True)
    got = {r.doc_id: r for r in lm.scored(docs, network).collect()}
    assert (got[0].log_likelihood, got[0].per_char, got[1].n_chars) == (0, None, 0)
    for i, ids in enumerate(ids_of(docs)[2:], 2):
        assert got[i].n_chars == len(texts[i])
        assert np.isclose(got[i].log_likelihood, network.log_probabilities(*lm.stream_of([ids])).sum(), rtol=1e-5)


def test_probabilities_sum_to_one():
    around = np.tile(np.array([5, 6, 0, 7, 8], dtype=np.uint16), lm.BASE**lm.DIGITS)
    around[2::5] = np.arange(lm.BASE**lm.DIGITS)
    total = np.exp(lm.WindowNetwork().log_probabilities(around, np.arange(2, len(around), 5))).sum()
    assert np.isclose(total, 1, rtol=1e-4)


def test_gradient_lowers_the_loss(docs_of):
    stream, places = lm.stream_of(ids_of(docs_of([("one two three " * 4 + "one two four ") * 20])))
    network, random = lm.WindowNetwork(), np.random.default_rng(1)
    before = network.log_probabilities(stream, places).mean()
    for _ in range(150):
        network.train(stream, places, 0.05, random)
    assert network.log_probabilities(stream, places).mean() > max(before, -0.2)


def test_empty_table(docs_of):
    none = docs_of([(1, "a")]).limit(0)
    assert lm.scored(none, lm.fit(none)).collect() == []

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sylvan.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


ODD = ["", " ", "a  b", "a   b \n c", " lead", "trail ", "it's John's'x' 12,3.. a.,b <|endoftext|> é 漢字 \x00   x", "\n\n a\n b", "a \nb", "can't.! won't?"]


def test_words_encode_as_whole_texts(tokenizer, prose):
    texts = [*ODD, prose(500), prose(500).replace(" ", "\n ").title()]
    rng = random.Random(1)
    texts += ["".join(rng.choices("  .,'\n\tab1é", k=60)) for _ in range(300)]
    own = packing.ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), most_words=50)
    for _ in range(2):
        for text in texts:
            assert np.frombuffer(own.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_pieces_round_trip_and_fill_sequences(docs_of, tokenizer, prose):
    rows = [(i, prose(random.Random(i).randint(1, 300), i)) for i in range(150)]
    rows += [(200, prose(5000)), (201, None), (202, ""), (203, prose(40)), (203, prose(40)), (None, "x")]
    got = packing.packed_documents(docs_of(rows, extra=True)).collect()
    ids = defaultdict(list)
    for i, text in rows:
        ids[i].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == ids.keys()
    for i, found in by_doc.items():
        assert sum(r.length for r in found) == sum(map(len, ids[i]))
        assert len(found) == sum(-(-len(x) // packing.CAPACITY) for x in ids[i])
        for r in found:
            part = np.array(ids[i][0][r.start : r.start + r.length], "<u4").tobytes()
            assert zlib.crc32(part) == r.ids_crc32 and (r.piece == 0 or r.length == packing.CAPACITY)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert len(by_sequence) <= -(-sum(r.length for r in got) // packing.CAPACITY) + 1


def test_no_more_sequences_than_best_fit():
    rng = random.Random(3)
    for _ in range(20):
        items = [rng.randint(1, 60) for _ in range(80)]
        counts = np.bincount(items, minlength=101)
        plan = packing.fillings(counts, 100)
        used = np.zeros(101, dtype=int)
        for times, filling in plan:
            assert sum(x * n for x, n in filling) <= 100
            for x, n in filling:
                used[x] += times * n
        assert (used == counts).all()
        rooms = []
        for x in sorted(items, reverse=True):
            fits = [r for r in rooms if r >= x]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 100) - x)
        assert sum(times for times, _ in plan) <= len(rooms)


def test_fillings_waste_the_least():
    rng = random.Random(5)
    for _ in range(300):
        room = rng.randint(50, 400)
        counts = np.bincount(rng.choices(range(10, room), k=rng.randint(3, 25)), minlength=room + 1)
        sums = 1  # bit n is set where some pieces sum to n
        for length, n in enumerate(counts):
            for _ in range(n):
                sums |= sums << length
        least = min(room - n for n in range(room + 1) if sums >> n & 1)
        filling = packing.completion(counts, room)
        assert all(n <= counts[length] for length, n in filling)
        assert room - sum(length * n for length, n in filling) == least


def test_dominated_fillings_are_skipped():
    # After 8 + 7 + 4, the search has no need to look at 8 + 6 + 4, where the spare 7 would fit in place of the 6.
    counts = np.bincount([8, 7, 7, 6, 4], minlength=21)
    assert packing.completion(counts, 20, most_steps=6) == [(7, 2), (6, 1)]


def test_empty_table(docs_of):
    assert packing.packed_documents(docs_of([(1, "a")]).limit(0)).collect() == []

import hashlib
import random
from collections import defaultdict

import pytest

from sylvan.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """(cost, letters) by trying all edits; ``rows`` are (initial, fault)."""
    nxt = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    best = {q: (0, "") if q in ("", "a") else None for q in ("", "s", "u", "a")}
    forced = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best):
        out = dict(best)
        for _ in range(3):
            for q in out:
                if out[forced[q]] is not None:
                    found = (out[forced[q]][0] + 3, "I" + out[forced[q]][1])
                    out[q] = min(x for x in (out[q], found) if x)
        return out

    best = with_inserts(best)
    for initial, fault in reversed(rows):
        here = {}
        for q in best:
            ways = [(4, "D", q)]
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                ways += [(3 + more, "R", forced[q])]
                ways += [(more, "K", nxt[q, initial])] if (q, initial) in nxt else []
            ways = [(c + best[to][0], e + best[to][1]) for c, e, to in ways if best[to]]
            here[q] = min(ways) if ways else None
        best = with_inserts(here)
    return best[""]


def expected(rows):
    """The report of one conversation's (turn, role, text) rows, computed row by row."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, marked = set(), []
    for _, role, text in rows:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role[:1], fault))
    cost, letters = cheapest(marked)
    out, left, state = [], list(rows), ""
    for e in letters:
        row = None if e == "I" else left.pop(0)
        if e != "D":
            role = row[1] if e == "K" else "assistant" if state == "u" else "user"
            state = role[:1]
            out.append(f"{role}:{row[2] if row else ''}")
    turns = {t for t, _, _ in rows if t is not None}
    faults = [f for _, f in marked]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
        faults.count("truncated"), sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])),
        cost, letters, hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


def check(spark, rows, partitions=4):
    spark_rows = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' AS step", "1 AS _symbol", "'y' AS edit").repartition(partitions)
    got = {r[0]: tuple(r)[1:] for r in repair.repair_report(repair.repaired(spark_rows)).collect()}
    convs = defaultdict(list)
    for c, *row in rows:
        convs[c].append(tuple(row))
    assert got == {c: expected(v) for c, v in convs.items()}


def test_edits_equal_exhaustive_search(spark):
    rng = random.Random(3)
    roles, texts = ("system", "user", "assistant", "tool", "", None), ("Made up.", "Cut off", " \n", "", None, "Made up too! \t", "So?")
    rows = [
        (c if c else None, rng.choice([None, *range(9)]), rng.choice(roles[: 3 + 3 * (c % 3 == 0)]), rng.choice(texts))
        for c in range(400) for _ in range(rng.randint(1, 9))
    ]
    check(spark, rows)


def test_conversation_longer_than_a_partition(spark):
    """Made-up chats of which one holds most rows, with long runs of one role, so that it spans all partitions."""
    rng = random.Random(5)
    roles = [r for _ in range(60) for r in [rng.choice(["user", "assistant", "system"])] * rng.randint(1, 40)]
    rows = [(7, i, role, f"Line {rng.randint(0, 900)}" + rng.choice([".", "!", ""])) for i, role in enumerate(roles)]
    check(spark, rows + [(6, 1, "user", "Hm."), (8, 1, "assistant", "Well.")])


def test_runs_equal_single_steps():
    symbols = bytes([6, 6, 6, 6, 6, 9, 9, 4, 4, 4, 8, 8, 8, 8, 8, 8, 8])
    whole = repair.transition(symbols)
    step = repair.transition(b"")
    for s in symbols:
        step = repair._times(step, repair._power(s, 0))
    assert (whole == step).all()


@pytest.mark.parametrize("partitions", [1, 3])
def test_empty_table_and_very_long_text(spark, partitions):
    check(spark, [], partitions)
    check(spark, [(1, 1, "user", "long " * 100_000 + "."), (1, 2, "assistant", "ok.")], partitions)

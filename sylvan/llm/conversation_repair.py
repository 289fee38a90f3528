"""Repairing the structure of conversations at the least cost.

A conversation should read ``(system)? (user assistant)+`` or be empty. Each row may be kept,
given another role or deleted, and empty turns may be inserted; blank and repeated rows must go.
The cheapest edits come from a dynamic program over four states (nothing yet, after system, after
user, after assistant). Equal consecutive rows, by role and fault, form a run; a run's transition
in min-plus algebra is raised to its length through cached binary powers. The choices are then
unrolled into one edit per row.

As transitions combine in any grouping, a conversation longer than a partition is handled in
pieces: each piece's transition is computed where it lies, and only those small tables are combined.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.llm.common import LEAST_LONG, WHITE, id_or_least, whole_groups
from sylvan.llm.turns import CONV, Edge, edges
from sylvan.operators.ordering import PART, range_sorted

#: Costs of the edits Keep, Rerole, Delete and Insert, and of a truncated row that stays.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
FAULTS = ("", "blank", "duplicate", "truncated")
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a row of each role, by state before; None where the role may not follow.
AFTER_ROLE = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None), "?": (None,) * 4}
#: The state after a row inserted or given a new role: user, or assistant after user.
FORCED = (USER, USER, ASSISTANT, USER)
ROLES = "?sua"
NEVER = 1 << 60


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Min-plus product: the cheapest way through ``a`` and then ``b``."""
    return np.minimum((a[:, :, None] + b[None, :, :]).min(axis=1), NEVER)


def _table(moves) -> np.ndarray:
    out = np.full((4, 4), NEVER, dtype=np.int64)
    for before, after, cost in moves:
        out[before, after] = min(out[before, after], cost)
    return out


_INSERT = _table([(q, q, 0) for q in range(4)] + [(q, FORCED[q], COSTS["I"]) for q in range(4)])
_INSERTS = _times(_times(_INSERT, _INSERT), _INSERT)
#: Cost from each state at the end of a conversation.
END = tuple(int(min(row[START], row[ASSISTANT])) for row in _INSERTS)


def _row_moves(symbol: int):
    """(edit, before, after, cost) for each edit of a row; a symbol is a role's place in ``ROLES`` times 4 plus a fault's in ``FAULTS``."""
    role, fault = ROLES[symbol // 4], FAULTS[symbol % 4]
    for q in range(4):
        yield "D", q, q, COSTS["D"]
        if fault in ("", "truncated"):
            extra = TRUNCATED_COST if fault else 0
            if AFTER_ROLE[role][q] is not None:
                yield "K", q, AFTER_ROLE[role][q], COSTS["K"] + extra
            yield "R", q, FORCED[q], COSTS["R"] + extra


@lru_cache(maxsize=None)
def _power(symbol: int, k: int) -> np.ndarray:
    """The transition of 2**k rows with one symbol, insertions before each included."""
    if k:
        half = _power(symbol, k - 1)
        return _times(half, half)
    return _times(_INSERTS, _table((q, to, cost) for _, q, to, cost in _row_moves(symbol)))


@lru_cache(maxsize=None)
def _choices(symbol: int) -> tuple:
    """For each state, the edits of a row in the order of their letters: (letter, state after, cost)."""
    return tuple(tuple(sorted((e, to, c) for e, q, to, c in _row_moves(symbol) if q == state)) for state in range(4))


def transition(symbols: bytes) -> np.ndarray:
    """The cheapest cost between any two states over a piece of a conversation."""
    out = _table((q, q, 0) for q in range(4))
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        for k in range(length.bit_length()):
            if length >> k & 1:
                out = _times(out, _power(symbol, k))
    return out


def _costs_ahead(symbols: bytes, after: tuple) -> np.ndarray:
    """The cost from each state before each row to the end, ``after`` being that behind the last row."""
    out = np.empty((len(symbols) + 1, 4), dtype=np.int64)
    out[-1] = after
    end = len(symbols)
    for symbol, run in groupby(reversed(symbols)):
        length = sum(1 for _ in run)
        ahead = out[end - length : end + 1][::-1]  # ahead[r]: r rows of the run are left
        have, k = 1, 0
        while have <= length:
            take = min(have, length + 1 - have)
            ahead[have : have + take] = np.minimum((_power(symbol, k)[None] + ahead[:take, None, :]).min(axis=2), NEVER)
            have, k = have * 2, k + 1
        end -= length
    return out


@lru_cache(maxsize=50_000)
def edits(symbols: bytes, after: tuple = END, state: int = START, last: bool = True) -> tuple[str, str, int]:
    """The cheapest edits of a piece: their letters, the new role's initial for each (``-``: as it was), and the last state.

    Of equally cheap ones, the letters that sort first. ``last`` tells whether the conversation ends here.
    """
    ahead = _costs_ahead(symbols, after).tolist()
    letters, roles = [], []
    for i in range(len(symbols) + last):
        while True:
            here = ahead[i][state]
            choices = () if i == len(symbols) else _choices(symbols[i])[state]
            fits = [(e, to) for e, to, cost in choices if cost + ahead[i + 1][to] == here]
            if COSTS["I"] + ahead[i][FORCED[state]] == here:
                fits.append(("I", FORCED[state]))
            if not fits:  # the end
                break
            letter, to = min(fits)
            letters.append(letter)
            roles.append("ua"[to == ASSISTANT] if letter in "IR" else "-")
            state = to
            if letter != "I":
                break
    return "".join(letters), "".join(roles), state


def _symbols(piece: pa.Table) -> bytes:
    return piece["_symbol"].to_numpy().astype(np.uint8).tobytes()


def _entries(layout: DataFrame) -> dict[tuple[int, int], tuple[int, tuple, bool]]:
    """For conversations cut by a partition's edge: the state each piece starts in, the costs behind it, and whether it is the last."""
    found = edges(layout, ["_symbol"], lambda part, piece, _: transition(_symbols(piece)))
    behind: dict[tuple[int, int], tuple] = {}
    follower: Edge | None = None
    for edge in reversed(found):
        if follower is not None and follower.first == edge.last:
            rest = behind.get((follower.part, follower.first), END)
            costs = (follower.first_summary.reshape(4, 4) + np.array(rest)[None, :]).min(axis=1)
            behind[edge.part, edge.last] = tuple(int(c) for c in np.minimum(costs, NEVER))
        follower = edge
    if not behind:
        return {}

    def ends(part: int, piece: pa.Table, is_last: bool) -> np.ndarray:
        after = behind.get((part, piece[CONV][0].as_py())) if is_last else None
        if after is None:
            return np.zeros(4, np.int64)
        ahead = _costs_ahead(_symbols(piece), after)[0]
        return np.array([edits(_symbols(piece), after, q, False)[2] if ahead[q] < NEVER else q for q in range(4)], np.int64)

    out, open_conv, state = {}, None, START
    for edge in edges(layout, ["_symbol"], ends):
        begin = state if open_conv == edge.first else START
        for conv in {edge.first, edge.last}:
            after = behind.get((edge.part, conv))
            out[edge.part, conv] = (begin if conv == edge.first else START, after or END, after is None)
        open_conv = edge.last if (edge.part, edge.last) in behind else None
        state = int(edge.last_summary[begin if edge.first == edge.last else START])
    return out


REPAIRED = "conv_id long, step long, edit string, fault string, turn long, found_role string, role string, text string"


def repaired(conversations: DataFrame) -> DataFrame:
    """One row for each edit of each conversation, in the order of ``step`` (increasing, with gaps).

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted, with an empty text). A row's
    ``fault`` is blank, duplicate (its role and text came earlier), truncated (does not end in ``.``, ``!``
    or ``?``) or empty. The repaired conversation is the rows with another edit than D. Rows are
    ordered by turn, null first, then by role and text; a null role or text counts as empty, and a null
    conv_id is a conversation of its own. Only a role's first letter tells system, user and assistant apart.
    Other columns are left out.
    """
    rows = conversations.select(
        id_or_least("conv_id").alias(CONV), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    earlier = F.row_number().over(Window.partitionBy(CONV, "role", "text").orderBy("turn"))
    body = F.rtrim("text", F.lit(WHITE))
    fault = F.when(body == "", 1).when(earlier > 1, 2).when(~F.right(body, F.lit(1)).isin(*".!?"), 3).otherwise(0)
    initial = F.array_position(F.array(*(F.lit(r) for r in ROLES[1:])), F.left("role", F.lit(1)))
    symbol = initial * 4 + fault
    layout = range_sorted(rows.withColumn("_symbol", symbol.cast("int")), [CONV, "turn", "role", "text"])
    entries = _entries(layout)

    def run(batches):
        step = 0
        for table in whole_groups(batches, [CONV]):
            part, keys, symbols = table[PART][0].as_py(), table[CONV].to_numpy(), _symbols(table)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            pieces = []
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
                state, after, last = entries.get((part, int(keys[a])), (START, END, True))
                pieces.append(edits(symbols[a:b], after, state, last))
            letters = np.frombuffer("".join(p[0] for p in pieces).encode(), "S1")
            targets = np.frombuffer("".join(p[1] for p in pieces).encode(), "S1")
            added = letters == b"I"
            source = table.take(pa.array(np.cumsum(~added) - 1, mask=added))
            role = pc.if_else(pa.array(targets == b"u"), "user", pc.if_else(pa.array(targets == b"a"), "assistant", source["role"]))
            convs = np.repeat(keys[starts], [len(p[0]) for p in pieces])
            faults = pa.array(FAULTS).take(pc.fill_null(pc.bit_wise_and(source["_symbol"], 3), 0).combine_chunks())
            out = pa.table({
                "conv_id": pa.array(convs, mask=convs == LEAST_LONG),
                "step": pa.array((part << 33) + step + np.arange(len(letters))),
                "edit": pa.array(letters.astype("U1")), "fault": faults, "turn": source["turn"],
                "found_role": source["role"], "role": role, "text": pc.fill_null(source["text"], ""),
            })
            step += len(letters)
            yield from out.to_batches()

    return layout.mapInArrow(run, REPAIRED)


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
LEGAL = {"su", "ua", "au"}


class _Report:
    """What ``repair_report`` says of one conversation, gathered row by row."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.least, self.last_turn, self.before = conv_id, 0, None, None, None
        self.faults, self.illegal, self.cost = dict.fromkeys(FAULTS, 0), 0, 0
        self.letters, self.digest, self.lines = [], hashlib.sha256(), 0

    def add(self, edit: str, fault: str, turn: int | None, found_role: str | None, role: str, text: str) -> None:
        self.letters.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            self.faults[fault] += 1
            initial = found_role[:1]
            self.illegal += self.before is not None and self.before + initial not in LEGAL
            self.before = initial
            if turn is not None and turn != self.last_turn:
                self.least = turn if self.least is None else self.least
                self.turns, self.last_turn = self.turns + 1, turn
        if edit != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.lines += 1

    def row(self) -> dict:
        gaps = self.last_turn - self.least + 1 - self.turns if self.turns else 0
        return {
            "conv_id": self.conv_id, "gaps": gaps, **{f: self.faults[f] for f in FAULTS[1:]}, "illegal": self.illegal,
            "cost": self.cost, "audit": "".join(self.letters), "repaired_sha256": self.digest.hexdigest(),
        }


def repair_report(edited: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired``: its faults, the cost and letters of its edits, and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours whose
    roles may not follow each other, both as found. The digest covers the lines ``role:text``. A
    digest needs all rows of its conversation in turn: they stream through one task, which holds a batch at a time.
    """

    def run(batches):
        open_report, columns = None, ("edit", "fault", "turn", "found_role", "role", "text")
        for batch in batches:
            closed = []
            for conv_id, *row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *columns))):
                if open_report is None or open_report.conv_id != conv_id:
                    if open_report is not None:
                        closed.append(open_report.row())
                    open_report = _Report(conv_id)
                open_report.add(*row)
            if closed:
                yield pa.RecordBatch.from_pylist(closed, schema=schema)
        if open_report is not None:
            yield pa.RecordBatch.from_pylist([open_report.row()], schema=schema)

    schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in REPORT.split(", ")])
    return edited.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(run, REPORT)

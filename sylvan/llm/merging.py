"""Sorted runs of fixed-length keys: front coding, and a merge that knows common prefixes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def front_coded(keys: np.ndarray) -> tuple[bytes, bytes]:
    """For sorted rows of bytes: how much each shares with the row before, and the bytes that follow."""
    shared = np.zeros(len(keys), dtype=np.uint8)
    differ = keys[1:] != keys[:-1]
    shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), keys.shape[1])
    return shared.tobytes(), keys[np.arange(keys.shape[1]) >= shared[:, None]].tobytes()


def decoded(shared: bytes, rest: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """The rows of a front-coded run, each with the length of the prefix it shares with the one before."""
    key, at = b"", 0
    for n in shared:
        end = at + width - n
        key = key[:n] + rest[at:end]
        at = end
        yield n, key


def merged(runs: Sequence[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs with a loser tree: shared prefix with the key before, key, and number of its run.

    Every key in the tree carries the length of the prefix it shares with the key that beat it, which is
    the last key given out wherever it matters. The longer prefix wins a match without a look at the keys;
    only at equal lengths are they compared, from there on. No known prefix is read again.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    keys: list[bytes] = [b""] * size
    over = -1  # shared length of a run that has ended, which loses every match

    def advance(run: int) -> int:
        shared, keys[run] = next(runs[run], (over, b"")) if run < len(runs) else (over, b"")
        return shared

    def match(a: int, b: int, at: int) -> tuple[int, int, int]:
        """Winner, loser and their shared length for keys that agree up to ``at``."""
        x, y = keys[a], keys[b]
        if x == y:
            return a, b, len(x)
        while x[at] == y[at]:
            at += 1
        return (a, b, at) if x[at] < y[at] else (b, a, at)

    loser, known = [0] * size, [over] * size

    def build(node: int) -> tuple[int, int]:
        if node >= size:
            return node - size, advance(node - size)
        (a, i), (b, j) = build(2 * node), build(2 * node + 1)
        if i == over or j == over:
            (a, i), (b, j) = ((a, i), (b, j)) if j == over else ((b, j), (a, i))
            loser[node], known[node] = b, j
            return a, i
        winner, loser[node], known[node] = match(a, b, 0)
        return winner, 0

    winner, shared = build(1)
    while shared != over:
        yield shared, keys[winner], winner
        shared = advance(winner)
        node = (winner + size) >> 1
        while node:
            other = known[node]
            if other > shared:
                winner, loser[node] = loser[node], winner
                shared, known[node] = other, shared
            elif other == shared != over:
                first = winner
                winner, loser[node], known[node] = match(first, loser[node], shared)
            node >>= 1

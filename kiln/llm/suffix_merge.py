"""Front-coded runs of sorted strings, and merging them without comparing known prefixes.

A run stores each string as the length of the prefix it shares with the one before and the
bytes after it. A loser tree merges runs: every waiting string knows how many bytes it shares
with the last string put out, so two strings are compared only where those lengths are equal,
and only from there on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_coded(rows: np.ndarray) -> tuple[bytes, bytes]:
    """Shared prefix lengths and remaining bytes of sorted byte rows of equal width (under 256)."""
    shared = np.zeros(len(rows), np.uint8)
    if len(rows) > 1:
        equal = rows[1:] == rows[:-1]
        shared[1:] = np.where(equal.all(1), rows.shape[1], equal.argmin(1))
    kept = np.arange(rows.shape[1]) >= shared[:, None]
    return shared.tobytes(), rows[kept].tobytes()


def _strings(shared: bytes, rest: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    last, place = b"", 0
    for length in shared:
        end = place + width - length
        last = last[:length] + rest[place:end]
        place = end
        yield length, last


def merged(runs: list[tuple[bytes, bytes]], width: int) -> Iterator[tuple[int, int, bytes]]:
    """Strings of all runs in order, each with its run's number and the length of the prefix it
    shares with the string before."""
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    sources = [_strings(*run, width) for run in runs]
    end = (-1, b"")
    waiting = [next(s, end) for s in sources] + [end] * (leaves - len(runs))
    shared, strings = [w[0] for w in waiting], [w[1] for w in waiting]
    losers = [0] * leaves

    def play(one: int, other: int) -> tuple[int, int]:
        """Winner and loser; the loser remembers the prefix it shares with the winner."""
        known, same = shared[one], shared[other]
        if known != same:
            return (one, other) if known > same else (other, one)
        if known < 0:
            return one, other
        x, y = strings[one][known:], strings[other][known:]
        if x == y:
            shared[other] = width
            return one, other
        if x[0] == y[0]:
            # The highest differing bit of the rests as numbers lies in their first differing byte.
            differing = int.from_bytes(x, "big") ^ int.from_bytes(y, "big")
            known = width - (differing.bit_length() + 7) // 8
        if x < y:
            shared[other] = known
            return one, other
        shared[one] = known
        return other, one

    winners = [0] * leaves + [*range(leaves)]
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while shared[best] >= 0:
        yield best, shared[best], strings[best]
        shared[best], strings[best] = next(sources[best], end)
        node = (best + leaves) >> 1
        while node:
            # Most meetings are decided by the known prefixes alone.
            other = losers[node]
            if shared[best] < shared[other]:
                best, losers[node] = other, best
            elif shared[best] == shared[other]:
                best, losers[node] = play(best, other)
            node >>= 1

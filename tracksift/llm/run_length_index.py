"""Run-length index of a repetitive text: which positions begin a long repeat.

The Burrows-Wheeler transform of repetitive text has few runs.  The length of the
match between a suffix and its neighbour in sorted order only has to be compared
where a run begins or ends; everywhere else it is one less than that of the
position before.  So the index keeps text positions and match lengths at run ends
only, and streams the matching statistics of the whole text from them.
"""

from __future__ import annotations

import numpy as np

CODES = 7  # characters per packed word, 9 bits each


def suffix_order(packed: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling, sorting only what is still tied.
    ``packed[i]`` holds the first CODES characters of suffix i."""
    n = len(packed)
    order = np.argsort(packed, kind="stable")
    heads = np.concatenate([[True], packed[order[1:]] != packed[order[:-1]]])
    first = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    rank = np.zeros(n + 1, np.int64)  # the slot of the first suffix tied with this one
    rank[order] = first
    rank[n] = -1
    alone = heads & np.append(heads[1:], True)
    tied, width = order[~alone], CODES
    while len(tied):
        key = rank[tied] << 32 | rank[np.minimum(tied + width, n)] + 1
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        old = key >> 32
        at = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
        slot = old + at - group
        heads = np.append(True, key[1:] != key[:-1])
        order[slot] = tied
        rank[tied] = np.maximum.accumulate(np.where(heads, slot, 0))
        tied = tied[~(heads & np.append(heads[1:], True))]
        width *= 2
    return order


def match_lengths(packed: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common prefix length of the suffixes a[k] and b[k]."""
    length = np.zeros(len(a), np.int64)
    left = np.arange(len(a))
    end = len(packed)
    while len(left):
        x, y = a[left] + length[left], b[left] + length[left]
        inside = (x < end) & (y < end)
        differ = np.where(inside, packed[np.minimum(x, end - 1)] ^ packed[np.minimum(y, end - 1)], -1)
        partly = sum(((differ >> 9 * k) == 0).astype(np.int64) for k in range(1, CODES))
        length[left] += np.where(differ == 0, CODES, partly)
        left = left[differ == 0]
    return length


class RunLengthIndex:
    """Run ends of the transform: text positions and their match lengths with the
    suffix before (at run heads) and after (at run tails)."""

    def __init__(self, text: np.ndarray):
        """``text`` holds separators (1) and characters (2 to 257)."""
        padded = np.concatenate([text, np.zeros(CODES, text.dtype)]).astype(np.int64)
        packed = np.zeros(len(text), np.int64)
        for k in range(CODES):
            packed = packed << 9 | padded[k:len(text) + k]
        order = suffix_order(packed)
        before = np.where(order > 0, padded[order - 1], -1)
        change = before[1:] != before[:-1]
        self.size = len(text)
        self.runs = int(change.sum()) + 1
        heads, tails = np.flatnonzero(change) + 1, np.flatnonzero(change)
        shared = match_lengths(packed, order[heads], order[tails])
        self.heads = np.append(order[heads], order[0]), np.append(shared, 0)
        self.tails = np.append(order[tails], order[-1]), np.append(shared, 0)

    def _stream(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        value, at = np.zeros(self.size, np.int64), np.arange(self.size)
        value[positions] = lengths + positions
        since = np.zeros(self.size, np.int64)
        since[positions] = positions
        return value[np.maximum.accumulate(since)] - at

    def matching_statistics(self) -> np.ndarray:
        """For each position, the longest match of the text from there with the text
        from any other position."""
        return np.maximum(self._stream(*self.heads), self._stream(*self.tails))


def repeated_windows(contents: list[bytes], width: int) -> list[np.ndarray]:
    """For each text, which of its windows of ``width`` bytes begin at another place
    as well, in the same or another text."""
    joined = np.frombuffer(b"\0".join([*contents, b""]), np.uint8).astype(np.int16) + 2
    ends = np.cumsum([len(c) + 1 for c in contents])
    joined[ends - 1] = 1
    longest = RunLengthIndex(joined).matching_statistics()
    return [longest[end - len(c) - 1:max(end - width, end - len(c) - 1)] >= width for c, end in zip(contents, ends)]

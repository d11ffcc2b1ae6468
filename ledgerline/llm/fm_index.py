"""Compressed full-text index over word sequences, searched backwards.

The Burrows-Wheeler transform of the texts is kept as a wavelet matrix: one
packed bit vector per bit of the alphabet, with running counts.  All searches
of a shard advance together, one word a step.
"""

from __future__ import annotations

import numpy as np

PROBE = 8


class BitVector:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.pad(bits, (0, 64 + -len(bits) % 64)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, i: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        at = i >> 6
        mask = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at] + np.bitwise_count(self.words[at] & mask)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling."""
    rank, span, n = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1, len(symbols)
    while True:
        later = np.zeros(n, np.int64)
        later[:n - span] = rank[span:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key)
        ordered = key[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        span *= 2
        if fresh[-1] == n - 1 or span >= n:
            return order


class FMIndex:
    """Texts that each belong to a document; finds the smallest document holding a sequence."""

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray):
        sizes = np.array([len(t) for t in texts])
        self.owners = np.unique(owners, return_inverse=True)[1].astype(np.int32)
        self.alphabet, coded = np.unique(np.concatenate(texts), return_inverse=True)
        ends = np.cumsum(sizes + 1) - 1
        symbols = np.empty(ends[-1] + 1, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[ends] = False
        symbols[ends] = np.arange(len(texts))  # every text ends in a symbol of its own
        symbols[inside] = coded + len(texts)
        self.starts, self.sizes, self.codes = ends - sizes, sizes, np.where(inside, symbols - len(texts) + 1, 0)
        order = suffix_order(symbols)
        last = self.codes[order - 1]
        self.first = np.searchsorted(np.sort(self.codes), np.arange(len(self.alphabet) + 2))
        self.levels, self.lowest = [], np.zeros(len(self.alphabet) + 1, np.int64)
        symbol = np.arange(len(self.alphabet) + 1)
        for bit in range(int(len(self.alphabet)).bit_length() - 1, -1, -1):
            level = BitVector((last >> bit & 1).astype(bool))
            self.levels.append((bit, level))
            up = (symbol >> bit & 1).astype(bool)
            ones = level.ones(self.lowest)
            self.lowest = np.where(up, level.zeros + ones, self.lowest - ones)
            last = np.concatenate([last[(last >> bit & 1) == 0], last[(last >> bit & 1) == 1]])
        owner = np.repeat(self.owners, sizes + 1)[order]
        self.least = [owner]  # smallest owner over ranges of 1, 2, 4, ... suffixes
        while 2 << len(self.least) - 1 <= len(owner):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _extend(self, code: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes after putting a word before what each search has matched."""
        ends = np.concatenate([lo, hi])
        both = np.concatenate([code, code])
        for bit, level in self.levels:
            ones = level.ones(ends)
            ends = np.where(both >> bit & 1, level.zeros + ones, ends - ones)
        ends += self.first[both] - self.lowest[both]
        return ends[:len(code)], ends[len(code):]

    def _owner(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Smallest owner in each range; empty ranges have a very large one."""
        out = np.full(len(lo), np.iinfo(np.int32).max, np.int32)
        level = np.zeros(len(lo), np.int64)
        some = hi > lo
        level[some] = np.log2(hi[some] - lo[some]).astype(np.int64)
        for k in np.unique(level[some]):
            at = np.flatnonzero(some & (level == k))
            out[at] = np.minimum(self.least[k][lo[at]], self.least[k][hi[at] - (1 << k)])
        return out

    def repeated(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intervals ``text, start, stop`` of at least ``length`` words that a smaller document holds.

        Together they cover every such sequence of ``length`` words.  Each
        search runs from right to left as far as a smaller document has the
        words.  Where it stops, probes of a few words from the stopping word on
        find how far to the right a match with that word can reach, and the
        next search begins there.
        """
        text = np.flatnonzero(self.sizes >= length)
        begin, end = self.starts[text], self.starts[text] + self.sizes[text]
        at, lo, hi = end.copy(), np.zeros_like(end), np.full_like(end, len(self.codes))
        # of running probes: the stopping word, and numbers of words from it that match and that don't
        stop, good, bad = np.full_like(end, -1), np.zeros_like(end), np.zeros_like(end)
        found = []
        while len(text):
            new_lo, new_hi = self._extend(self.codes[at - 1], lo, hi)
            ok = self._owner(new_lo, new_hi) < self.owners[text]
            at, lo, hi = at - ok, np.where(ok, new_lo, lo), np.where(ok, new_hi, hi)
            probing = stop >= 0
            full, failed = ok & ~probing & (at == begin), ~ok & ~probing
            report = (full | failed) & (end - at >= length)
            if report.any():
                found.append((text[report], at[report] - begin[report], end[report] - begin[report]))
            passed, blocked = probing & ok & (at == stop), probing & ~ok
            good = np.where(passed, end - stop, np.where(failed, 0, good))
            bad = np.where(blocked, end - stop, np.where(failed, np.minimum(end - at + 1, length + 1), bad))
            stop = np.where(failed, at - 1, stop)
            turn = failed | passed | blocked
            settled = turn & (bad - good <= 1)
            size = np.where(good == 0, np.minimum(PROBE, bad // 2), (good + bad) // 2)
            end = np.where(settled, stop + good, np.where(turn, stop + size, end))
            over = full | (turn & (stop + bad - 1 - begin < length))
            stop = np.where(settled, -1, stop)
            at, lo, hi = np.where(turn, end, at), np.where(turn, 0, lo), np.where(turn, len(self.codes), hi)
            if over.any():
                text, begin, end, at, lo, hi, stop, good, bad = (
                    v[~over] for v in (text, begin, end, at, lo, hi, stop, good, bad))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3

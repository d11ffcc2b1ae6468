"""Cuckoo filters over 64-bit keys: bulk insertion, lookup and deletion."""

from __future__ import annotations

import numpy as np

from .words import mix

SLOTS = 4
ROUNDS = 500


class CuckooFilter:
    """A set of keys with rare false positives and no false negatives.

    A key has a 16-bit fingerprint and two buckets, each found from the other
    with the fingerprint.  When a table is full, a larger one is added.  Each
    key must be added once and removed at most once.
    """

    def __init__(self, tables: list[bytes] = ()):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables]

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    @staticmethod
    def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        h = mix(keys.view(np.uint64))
        prints = (h >> np.uint64(48)).astype(np.uint16)
        return np.where(prints == 0, np.uint16(1), prints), (h & np.uint64(buckets - 1)).astype(np.int64)

    @staticmethod
    def _other(bucket: np.ndarray, prints: np.ndarray, buckets: int) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(buckets - 1)).astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        held = sum(t.size for t in self.tables)
        buckets = 1 << max(4, int(np.ceil(np.log2(max(2 * len(keys), held) / SLOTS + 1))))
        if self.tables and np.count_nonzero(self.tables[-1]) + len(keys) < 0.8 * self.tables[-1].size:
            if self._fill(self.tables[-1], keys):
                return
        while len(keys):
            table = np.zeros((buckets, SLOTS), np.uint16)
            if self._fill(table, keys):
                self.tables.append(table)
                return
            buckets *= 2

    def _fill(self, table: np.ndarray, keys: np.ndarray) -> bool:
        """Place all keys, or leave the table as it was."""
        trial, rng = table.copy(), np.random.default_rng(len(keys))
        prints, at = self._places(keys, len(table))
        for turn in range(ROUNDS):
            order = np.argsort(at, kind="stable")
            prints, at = prints[order], at[order]
            rank = np.arange(len(at)) - np.searchsorted(at, at)
            empty = trial[at] == 0
            fits = rank < empty.sum(axis=1)
            slot = np.argmax(np.cumsum(empty, axis=1) > rank[:, None], axis=1)
            trial[at[fits], slot[fits]] = prints[fits]
            prints, at, rank = prints[~fits], at[~fits], rank[~fits]
            if not len(at):
                table[:] = trial
                return True
            if turn:  # one key of each full bucket takes the place of another
                first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
                slot = rng.integers(0, SLOTS, len(first))
                prints[first], trial[at[first], slot] = trial[at[first], slot], prints[first]
            at = self._other(at, prints, len(table))
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            prints, at = self._places(keys, len(table))
            found |= (table[at] == prints[:, None]).any(axis=1)
            found |= (table[self._other(at, prints, len(table))] == prints[:, None]).any(axis=1)
        return found

    def remove(self, keys: np.ndarray) -> None:
        """Take keys out again.

        A fingerprint found in several tables stays, since it can't be told
        which of them has the key and which one another key; the filter then
        reports the removed key still, but never loses one that is left.
        """
        for key in keys:
            hits = []
            for table in self.tables:
                prints, at = self._places(np.array([key]), len(table))
                places = [at[0], self._other(at, prints, len(table))[0]]
                hits += [(table, b, slots[0]) for b in places if len(slots := np.flatnonzero(table[b] == prints[0]))][:1]
            if len(hits) == 1:
                table, bucket, slot = hits[0]
                table[bucket, slot] = 0

"""Misra-Gries summaries: every item that is frequent enough, in memory bounded by the threshold.

A summary holds counters of some items.  When there are too many, the same amount is taken from all counters and
those at zero go.  Each such step takes away at least ``capacity`` times that amount, so with a capacity of more than
the whole mass divided by the threshold, less than the threshold is ever taken from one item.
Summaries merge by adding their counters, in any order.
"""

from __future__ import annotations

import numpy as np


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class Summary:
    """Counters of the items of one hash partition, of which at most ``mass`` occurrences are added."""

    def __init__(self, mass: int, threshold: int):
        self._capacity, self._threshold = mass // threshold + 1, threshold
        self._keys, self._counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self._taken = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._keys, self._counts = counted(np.concatenate([self._keys, keys]), np.concatenate([self._counts, counts]))
        if len(self._keys) > self._capacity:
            least = int(np.partition(self._counts, -1 - self._capacity)[-1 - self._capacity])
            self._taken += least
            kept = self._counts > least
            self._keys, self._counts = self._keys[kept], self._counts[kept] - least

    def frequent(self) -> np.ndarray:
        """All items that may occur ``threshold`` times, among them every one that does."""
        return self._keys[self._counts + self._taken >= self._threshold]

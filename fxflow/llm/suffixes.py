"""Suffix arrays by two-stage sorting.

Only the suffixes that are smaller than their successors are sorted directly.
All others follow from them: scanning the buckets of first bytes in order, each
suffix that is already in place puts the suffix before it into its bucket.
"""

from __future__ import annotations

import numpy as np

_WORD = 8  # bytes compared at once


def _words(text: np.ndarray, spare: int) -> np.ndarray:
    """The eight bytes from each position on as one number in the order of bytes; zeros follow the end."""
    w = np.concatenate([text, np.zeros(spare + _WORD, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        w = (w[:-width] << np.uint64(8 * width)) | w[width:]
    return w


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than their successors: the next different byte decides."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(rises, np.diff(ends, prepend=-1))


def _sorted_directly(starts: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` bytes that follow; what stays equal keeps together."""
    if not len(starts):
        return starts
    order = starts[np.argsort(words[starts], kind="stable")]
    key = words[order]
    first = np.concatenate([[True], key[1:] != key[:-1]])
    places = np.arange(len(order))
    groups = np.maximum.accumulate(np.where(first, places, 0))
    for at in range(_WORD, depth, _WORD):
        alone = first & np.append(first[1:], True)
        tied = ~alone
        places, groups = places[tied], groups[tied]
        if not len(places):
            break
        key = words[order[places] + at]
        first = np.concatenate([[True], groups[1:] != groups[:-1]])
        differs = np.append(False, ~first[1:] & (key[1:] != key[:-1]))
        if differs.any():
            # Only groups in which the next bytes differ are sorted again.
            number = np.cumsum(first) - 1
            split = np.zeros(number[-1] + 1, dtype=bool)
            split[number[differs]] = True
            part = np.flatnonzero(split[number])
            perm = part[np.lexsort((key[part], groups[part]))]
            key[part], order[places[part]] = key[perm], order[places[perm]]
            first[1:] |= key[1:] != key[:-1]
            groups = np.maximum.accumulate(np.where(first, places, 0))
    return order


def suffix_array(text: np.ndarray, depth: int, words: np.ndarray | None = None) -> np.ndarray:
    """All suffixes of ``text`` (bytes) in the order of at least their first ``depth`` bytes."""
    n = len(text)
    if not n:
        return np.empty(0, dtype=np.int64)
    words = _words(text, depth) if words is None else words
    small = _smaller_than_next(text)
    direct = _sorted_directly(np.flatnonzero(small), words, depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))  # it precedes the empty suffix, the smallest
    whole = []

    def induce(placed: np.ndarray, bucket: int) -> np.ndarray:
        """Put the larger predecessors into their buckets; returns those of this bucket itself."""
        before = placed[placed > 0] - 1
        before = before[~small[before]]
        head = text[before]
        by_head = np.argsort(head, kind="stable")
        before, head = before[by_head], head[by_head]
        bounds = np.flatnonzero(np.diff(head)) + 1
        own = np.empty(0, dtype=np.int64)
        for part in np.split(before, bounds) if len(before) else ():
            if text[part[0]] == bucket:
                own = part
            else:
                induced[text[part[0]]].append(part)
        return own

    for bucket in range(256):
        new = np.concatenate(induced[bucket]) if induced[bucket] else np.empty(0, dtype=np.int64)
        while len(new):  # runs of one byte induce within their own bucket
            whole.append(new)
            new = induce(new, bucket)
        new = direct[cuts[bucket]:cuts[bucket + 1]]
        if len(new):
            whole.append(new)
            induce(new, bucket)
    return np.concatenate(whole)


def common_prefixes(order: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares at least ``depth`` bytes with the one before it."""
    alike = np.zeros(len(order), dtype=bool)
    at = np.arange(1, len(order))
    for offset in [*range(0, depth - _WORD, _WORD), depth - _WORD]:
        at = at[words[order[at] + offset] == words[order[at - 1] + offset]]
    alike[at] = True
    return alike


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the positions marked in ``starts`` begin a string of ``length`` bytes that another of them begins too."""
    words = _words(text, length)
    order = suffix_array(text, length, words)
    order = order[starts[order]]
    alike = common_prefixes(order, words, length)
    found = np.zeros(len(text), dtype=bool)
    later = np.flatnonzero(alike)
    found[order[later]] = True
    found[order[later - 1]] = True
    return found

"""Integer sequences as directly addressable codes.

A number is split into chunks of eight bits, the lowest first.  Level 0 holds the first chunk of
every number; a bitmap says which numbers go on, and level 1 holds the next chunk of just those,
and so on.  Small numbers so take one byte.  Counts of the bits set before every block of a bitmap
(its rank directory) say where in the next level a number goes on, so any number, or any run of
them, is read without decoding what stands before it.

Layout, all little-endian: ``levels``, then for each level its length, the chunks, the bitmap and the rank directory.
"""

from __future__ import annotations

import struct
from collections.abc import Callable

import numpy as np

_BLOCK = 512  # bits for each entry of a rank directory
_CHUNK = 8


def encode(numbers: np.ndarray) -> bytes:
    """The codes of an array of unsigned numbers."""
    rest, levels = numbers.astype(np.uint64), []
    while len(rest) or not levels:
        more = rest >> np.uint64(_CHUNK)
        goes_on = more > 0
        blocks = -(-len(rest) // _BLOCK)
        bits = np.zeros(blocks * _BLOCK, dtype=bool)
        bits[:len(rest)] = goes_on
        ranks = np.concatenate([[0], np.cumsum(bits.reshape(blocks, _BLOCK).sum(axis=1))])
        levels.append(struct.pack("<Q", len(rest)) + (rest & np.uint64(255)).astype(np.uint8).tobytes()
                      + np.packbits(bits, bitorder="little").tobytes() + ranks.astype("<u8").tobytes())
        rest = more[goes_on]
    return b"".join([struct.pack("<Q", len(levels)), *levels])


class Codes:
    """Numbers of ``encode`` in any store of bytes; ``read(offset, n)`` returns ``n`` bytes of them."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read, self._levels, at = read, [], 8
        for _ in range(struct.unpack("<Q", read(0, 8))[0]):
            n = struct.unpack("<Q", read(at, 8))[0]
            blocks = -(-n // _BLOCK)
            chunks = at + 8
            bitmap = chunks + n
            ranks = bitmap + blocks * _BLOCK // 8
            at = ranks + 8 * (blocks + 1)
            self._levels.append((chunks, bitmap, ranks, n))

    def __len__(self) -> int:
        return self._levels[0][3]

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        return int(self.run(place, place + 1)[0])

    def run(self, first: int, end: int) -> np.ndarray:
        """The numbers from ``first`` up to ``end``."""
        numbers = np.zeros(end - first, dtype=np.uint64)
        places = np.arange(end - first)
        for level, (chunks, bitmap, ranks, _) in enumerate(self._levels):
            if first == end:
                break
            numbers[places] |= np.frombuffer(self._read(chunks + first, end - first), np.uint8).astype(np.uint64) << np.uint64(_CHUNK * level)
            block = first // _BLOCK
            begin = block * _BLOCK
            bits = np.unpackbits(np.frombuffer(self._read(bitmap + begin // 8, -(-end // 8) - begin // 8), np.uint8),
                                 count=end - begin, bitorder="little").astype(bool)
            before = struct.unpack("<Q", self._read(ranks + 8 * block, 8))[0] + int(bits[:first - begin].sum())
            goes_on = bits[first - begin:]
            places = places[goes_on]
            first, end = before, before + len(places)
        return numbers

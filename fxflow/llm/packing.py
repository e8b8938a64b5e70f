"""Packing of documents into training sequences by length patterns.

Only the histogram of lengths decides the plan.  Patterns of two or three
lengths that fill a sequence exactly are fitted to it by non-negative least
squares, rounded to whole repeats, and what remains is packed best-fit.  The
plan then says which place the n-th document of each length takes.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxflow.llm.common import map_keeping_ids, stored, table, text_or_empty
from fxflow.llm.tokens import default_vocabulary, encoder

_RANKED_PARTS = 16
_FIT_ROUNDS = 150


def _pieces(vocabulary: str, capacity: int):
    """A function for mapInPandas: documents to their pieces' lengths and checksums."""
    end = b"\0\0\0\0"

    def cut(ids: bytes) -> Iterator[tuple[int, int, bytes]]:
        total = len(ids) // 4
        start, length = 0, total % capacity or capacity
        while start < total:
            yield start, length, ids[4 * start:4 * (start + length)]
            start, length = start + length, capacity

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            rows = [(doc, n, start, length, zlib.crc32(ids))
                    for doc, text in zip(batch["doc_id"], batch["text"])
                    for n, (start, length, ids) in enumerate(cut(encode(text) + end))]
            found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield found.astype({"doc_id": batch["doc_id"].dtype})
    return run


def _fitted(histogram: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Repeat counts of patterns that fill a sequence with two or three documents."""
    capacity = len(histogram) - 1
    used = np.flatnonzero(histogram[:capacity])
    a, b = (x.ravel() for x in np.meshgrid(used, used, indexing="ij"))
    c = capacity - a - b
    keep = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[keep], b[keep], c[keep]
    keep = (c == 0) | (histogram[c] > 0)
    a, b, c = a[keep], b[keep], c[keep]
    if not len(a):
        return []
    goal = histogram.astype(float)
    goal[0] = 0
    # Multiplicative steps stay non-negative and lower the squared error in each round.
    repeats = np.ones(len(a))
    wanted = goal[a] + goal[b] + goal[c]
    for _ in range(_FIT_ROUNDS):
        made = sum(np.bincount(x, repeats, capacity + 1) for x in (a, b, c))
        made[0] = 0
        repeats *= wanted / np.maximum(made[a] + made[b] + made[c], 1e-9)
    upto = np.floor(np.cumsum(repeats) + 0.5).astype(np.int64)
    left, plan = histogram.copy(), []
    for k in np.flatnonzero(np.diff(upto, prepend=0)):
        lengths = tuple(int(x) for x in (a[k], b[k], c[k]) if x)
        n = int(upto[k] - (upto[k - 1] if k else 0))
        n = min([n, *(int(left[x]) // lengths.count(x) for x in lengths)])
        if n:
            plan.append((n, lengths))
            for x in lengths:
                left[x] -= n
    return plan


def _best_fit(left: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Longest first, each into the fullest sequence with room, whole groups of equal ones at a time."""
    capacity = len(left) - 1
    spaces: list[int] = []
    open_groups: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def put(space: int, n: int, lengths: tuple[int, ...]) -> None:
        if space not in open_groups:
            open_groups[space] = []
            insort(spaces, space)
        open_groups[space].append((n, lengths))

    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                fit = capacity // length
                if n >= fit:
                    put(capacity - fit * length, n // fit, (length,) * fit)
                if n % fit:
                    put(capacity - n % fit * length, 1, (length,) * (n % fit))
                break
            space = spaces[at]
            count, lengths = open_groups[space].pop()
            if not open_groups[space]:
                del open_groups[space], spaces[at]
            fit = min(space // length, n)
            filled = min(count, n // fit)
            put(space - fit * length, filled, lengths + (length,) * fit)
            if count > filled:
                put(space, count - filled, lengths)
            n -= filled * fit
    return [group for groups in open_groups.values() for group in groups]


def packing_plan(histogram: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences to fill with which lengths; ``histogram[n]`` documents have length n."""
    plan = _fitted(histogram)
    left = histogram.copy()
    for n, lengths in plan:
        for x in lengths:
            left[x] -= n
    return plan + _best_fit(left)


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: each covers the ranks up to the next."""
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for n, lengths in plan:
        offset = 0
        for x in lengths:
            rows.append((x, rank.get(x, 0), sequence, offset))
            rank[x] = rank.get(x, 0) + n
            offset += x
        sequence += n
    found = np.array(rows, dtype=np.int64).reshape(-1, 4)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


_RANK_BITS = 50  # room for ranks; lengths stand above them in one 64-bit key


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    A document's tokens are those of its whole text and a closing 0; a null text
    is empty.  Longer documents are cut into full pieces, of which the first may be
    shorter.  One row per piece: ``piece``, ``start`` (tokens before it), ``length``,
    ``ids_crc32`` (little-endian 32-bit ids), ``sequence_id`` and ``offset`` (its
    place there).  Repeated rows are packed each; an empty table gives no rows;
    other columns are ignored.

    What reaches the driver are counts by length, and what goes back is a plan of
    as many rows as there are different patterns, whatever the number of documents.
    """
    spark = docs.sparkSession
    pieces = stored(map_keeping_ids(
        docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")), _pieces(vocabulary, capacity),
        "piece int, start long, length long, ids_crc32 long", "doc_id"), "document-pieces")
    # Ranks within a length are counted in several parts, so that one common length is no task's burden.
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_RANKED_PARTS)).cast("int"))
    counts = np.zeros((capacity + 1, _RANKED_PARTS), dtype=np.int64)
    for length, part, n in parted.groupBy("length", "part").count().collect():
        counts[length, part] = n
    firsts = np.cumsum(counts, axis=1) - counts
    places = _places(packing_plan(counts.sum(axis=1)))
    shared = spark.sparkContext.broadcast((firsts, (places[:, 0] << _RANK_BITS) + places[:, 1], places[:, 1:]))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        firsts, keys, places = shared.value
        for batch in batches:
            length = batch["length"].to_numpy()
            rank = firsts[length, batch.pop("part").to_numpy()] + batch.pop("nth").to_numpy() - 1
            first_rank, sequence, offset = places[np.searchsorted(keys, (length << _RANK_BITS) + rank, "right") - 1].T
            yield batch.assign(sequence_id=sequence + rank - first_rank, offset=offset)

    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    return map_keeping_ids(
        parted.withColumn("nth", nth), place, "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        "doc_id").withColumnRenamed("doc_id", id_col)


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), default_vocabulary())

"""Near-duplicate documents by a MinHash LSH forest.

Every distinct text gets a place in several tries: its MinHash values, level by
level.  Sorted, each trie lists texts with the longest shared prefixes side by
side.  Prefixes are shortened to the depth at which a pair as similar as asked
for meets in some trie with the target recall; texts that share such a prefix and
stand close together are candidates.  In a crowd of similar texts not every pair can
stand close, so candidates that are half alike only form loose groups; within each of these
the exact Jaccard similarity of every pair decides, block by block.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflow.llm.common import broadcast_if_small, stored, table, text_or_empty

_LEVELS = 12  # of each trie
_PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hash of a piece between blanks without its outer punctuation; 0 if nothing is left."""

    max_pieces = 300_000

    def __missing__(self, piece: str) -> int:
        word = piece.strip(_PUNCTUATION)
        found = xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) | 1 if word else 0
        if len(self) < self.max_pieces and len(piece) < 50:
            self[piece] = found
        return found


def shingles(text: str, hashes: _WordHashes, n: int) -> np.ndarray:
    """The distinct ``n``-word shingles as sorted 32-bit hashes; a shorter text is one shingle."""
    w = np.fromiter(map(hashes.__getitem__, text.lower().split()), dtype=np.uint64)
    w = w[w != 0]
    n = min(n, len(w))
    if not n:
        return np.empty(0, dtype=np.uint32)
    h = w[:len(w) - n + 1]
    for k in range(1, n):
        h = (h ^ (h >> np.uint64(31))) * _MIX + w[k:len(w) - n + 1 + k]
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return np.unique((h >> np.uint64(32)).astype(np.uint32))


def prefix_depth(trees: int, similarity: float, recall: float) -> int:
    """The longest prefix that texts of this similarity share in some trie with this chance."""
    depth = _LEVELS
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def _forest(trees: int, depth: int, n: int):
    """A function for mapInPandas: texts to a key of their shingles and their places in the tries."""
    rng = np.random.default_rng(5)
    factors = (rng.integers(0, 1 << 32, (trees * _LEVELS, 1), dtype=np.uint32) | np.uint32(1))
    shifts = rng.integers(0, 1 << 32, (trees * _LEVELS, 1), dtype=np.uint32)

    def place(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        least = np.full(trees * _LEVELS, 0xFFFFFFFF, dtype=np.uint32)
        for low in range(0, len(found), 2048):
            least = np.minimum(least, (factors * found[low:low + 2048] + shifts).min(axis=1))
        levels = least.reshape(trees, _LEVELS).astype(np.uint64)
        node = np.arange(1, trees + 1, dtype=np.uint64)
        for k in range(depth):
            node = (node ^ (node >> np.uint64(31))) * _MIX + levels[:, k]
        node = (node ^ (node >> np.uint64(32))) * _MIX
        below = np.zeros(trees, dtype=np.uint64)
        for k in range(depth, _LEVELS):
            below = (below << np.uint64(8)) | (levels[:, k] & np.uint64(255))
        return node.astype(np.int64), (below & np.uint64(0x7FFFFFFFFFFFFFFF)).astype(np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                found = shingles(text, hashes, n)
                rows.append((doc, xxhash.xxh3_128_digest(found.tobytes()), *place(found)))
            yield pd.DataFrame(rows, columns=["doc", "key", "nodes", "below"])
    return run


def _neighbours(reach: int):
    """A function for mapInPandas: sorted places to pairs that share a node and stand close."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            node, text = rows["node"].to_numpy(), rows["text"].to_numpy()
            known = 0 if rest is None else len(rest)
            for k in range(1, reach + 1):
                same = np.flatnonzero(node[k:] == node[:-k]) if len(node) > k else np.empty(0, dtype=int)
                same = same[same + k >= known]  # the others were paired with the last batch
                a, b = text[same], text[same + k]
                yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})[a != b]
            rest = rows.iloc[-reach:]
    return run


def _similar(threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = np.frombuffer(x, dtype=np.uint32), np.frombuffer(y, dtype=np.uint32)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= threshold * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]
    return run


def _links_between(similarity: float):
    """A function for applyInPandas: two blocks of a group to each text's number of links and its ties.

    Ties connect what links connect, but there are fewer of them than texts.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("text")
        left, right = rows[rows["block"] == rows["low"]], rows[rows["block"] == rows["high"]]
        within = rows["low"].iat[0] == rows["high"].iat[0]
        names = np.unique(rows["text"])
        counts, ties, part = np.zeros(len(names), dtype=np.int64), [[] for _ in names], np.arange(len(names))
        if len(left) and len(right):
            sets = [np.frombuffer(s, dtype=np.uint32) for s in right["set"]]
            sizes = np.array([len(s) for s in sets])
            starts = np.cumsum(sizes) - sizes
            known, codes = np.unique(np.concatenate(sets), return_inverse=True)
            held = np.zeros(len(known), dtype=np.int32)
            others, first = np.unique(right["text"], return_index=True)  # an id may have several texts
            others = np.searchsorted(names, others)
            for text, own in itertools.groupby(zip(left["text"], left["set"]), lambda row: row[0]):
                me, linked = np.searchsorted(names, text), np.zeros(len(others), dtype=bool)
                for one in (np.frombuffer(s, dtype=np.uint32) for _, s in own):
                    at = np.searchsorted(known, one)
                    at = at[known[np.minimum(at, len(known) - 1)] == one]
                    held[at] = 1
                    shared = np.add.reduceat(held[codes], starts)
                    held[at] = 0
                    linked |= np.logical_or.reduceat(shared >= similarity * (len(one) + sizes - shared), first)
                found = others[linked & (others != me)]
                counts[me] += len(found)
                if not within:
                    counts[found] += 1
                parts = np.setdiff1d(part[found], part[me])
                if len(parts):
                    ties[me] = names[parts].tolist()
                    part[np.isin(part, parts)] = part[me]
        return pd.DataFrame({"text": names, "n_links": counts, "ties": ties})
    return run


def links_in_groups(members: DataFrame, similarity: float, block_bytes: int = 1 << 20) -> DataFrame:
    """How many others of its group each text is linked to, and ties that connect what links do.

    ``members`` has a ``text``, its ``group`` and its ``set`` of shingles.  A group is dealt into blocks
    of about ``block_bytes``, and every two blocks meet in one task's memory.  Only counts and
    ties leave it, never all pairs; a text has one row for each meeting.
    """
    blocks = stored(members.groupBy("group").agg(
        F.ceil(F.sum(F.length("set")) / block_bytes).cast("int").alias("blocks")), "group-blocks")
    dealt = members.join(broadcast_if_small(blocks), "group").select(
        "group", "text", "set", F.pmod(F.xxhash64("text"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = dealt.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       "block", "text", "set")
    return met.groupBy("group", "low", "high").applyInPandas(
        _links_between(similarity), "text long, n_links long, ties array<long>")


def connected_classes(links: DataFrame) -> DataFrame:
    """The smallest id that links lead to, for every id that has one (columns ``id`` and ``class``).

    Links (``a``, ``b``) are moved towards smaller ids until each class is a star:
    first every id's larger neighbours, then all of its smaller ones are tied to
    the smallest.
    """
    edges, before = stored(links.select("a", "b").distinct(), "links"), None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        edges = edges.where("a != b")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a")
        edges = stored(moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
                       .where("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("class"))
        before = now


def near_duplicates(docs: DataFrame, similarity: float = 0.8, n: int = 5, trees: int = 24, recall: float = 0.999,
                    reach: int = 1, loose: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the class of near-duplicates it belongs to.

    ``class_id`` is the smallest id of all documents that links connect with it;
    ``text_id`` the smallest id with the same shingles; ``n_links`` how many
    different texts its own is linked to, by a verified Jaccard similarity of
    ``n``-word shingles of at least ``similarity``.  Texts at most ``reach`` places apart in a
    trie are candidates.  Those that are ``loose`` alike form groups, in which every pair is compared.

    Ids are integers.  Null and empty texts count as copies of each other, a text
    of fewer than ``n`` words is one shingle.  Rows without an id are left out; rows that
    repeat an id count as one document with all their texts; other columns are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), text_or_empty(text_col).alias("text"))
    depth = prefix_depth(trees, similarity, recall)
    places = stored(texts.mapInPandas(
        _forest(trees, depth, n), "doc long, key binary, nodes array<long>, below array<long>"), "forest-places")
    distinct = stored(places.groupBy("key").agg(
        F.min("doc").alias("text"), F.min_by(F.struct("nodes", "below"), "doc").alias("at")), "forest-texts")

    tries = distinct.select("text", F.explode(F.arrays_zip("at.nodes", "at.below")).alias("place")).select(
        F.col("place.nodes").alias("node"), F.col("place.below").alias("below"), "text")
    # Equal places are ordered differently in each trie, so that large groups mix.
    order = ["node", "below", F.xxhash64("node", "text")]
    in_order = tries.repartitionByRange(*order).sortWithinPartitions(*order)
    pairs = stored(in_order.select("node", "text").mapInPandas(_neighbours(reach), "a long, b long").distinct(),
                   "candidate-pairs")

    wanted = broadcast_if_small(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "candidates"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "set": [shingles(t, hashes, n).tobytes() for t in batch["text"]]})

    found = stored(texts.join(wanted, "doc").mapInPandas(sets, "doc long, set binary"), "candidate-sets")
    half_alike = (pairs.join(found.toDF("a", "set_a"), "a").join(found.toDF("b", "set_b"), "b")
                  .mapInPandas(_similar(min(loose, similarity)), "a long, b long"))
    groups = connected_classes(half_alike).toDF("text", "group")
    groups = groups.union(groups.select("group", "group").distinct())
    members = groups.join(found.toDF("text", "set").where(F.length("set") > 0).distinct(), "text")
    links = stored(links_in_groups(members, similarity), "near-links")
    counts = links.groupBy("text").agg(F.sum("n_links").alias("n_links"))
    classes = connected_classes(links.select(F.col("text").alias("a"), F.explode("ties").alias("b"))).toDF("text", "class")
    by_text = broadcast_if_small(stored(
        distinct.select("key", "text").join(counts, "text", "left").join(classes, "text", "left")
        .select("key", "text", F.coalesce("class", "text").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")),
        "text-classes"))
    return places.select("doc", "key").join(by_text, "key").select(
        F.col("doc").alias(id_col), F.col("class").alias("class_id"), F.col("text").alias("text_id"), "n_links")


def document_classes(spark, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(table(spark, folder, "documents"))

"""Removal of long strings that occur more than once in a corpus, byte for byte.

Every string of ``length`` bytes holds an anchor: the piece of ``_PIECE`` bytes
with the smallest hash in it.  Equal strings have equal anchors, so texts need to be
compared only where they share one; passages whose anchor occurs once are never written.  The strings around an anchor form a
passage.  Passages that are equal as a whole are repeated as a whole; those that
share only their anchor are gathered by it, and a suffix array of them tells from
neighbouring suffixes which strings occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxflow.llm.bitmaps import bitmap, marked
from fxflow.llm.common import broadcast_if_small, map_keeping_ids, stored, table, text_or_empty
from fxflow.llm.frequent_items import counted
from fxflow.llm.suffixes import repeated_starts

_PIECE = 64
_PLACE_BITS = 24
_BLOCK = 1 << 22  # bytes of a text that are handled at once
_GATHERED_BYTES = 1 << 20  # of passages that are sorted at once, which takes about eighty times their size
_GATHERED_PASSAGES = 40_000  # sharing an anchor; more of them are compared by their strings' digests
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_END = b"\xff"  # in no UTF-8 text


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``_PIECE`` bytes from each position on."""
    h = data.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < _PIECE:
        h = h[:-width] * _A + (h[width:] ^ (h[width:] >> np.uint64(29))) * _B
        width *= 2
    return (h ^ (h >> np.uint64(32))) * _A


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: first and last start, and the anchor's hash."""
    if len(data) < length:
        return (np.empty(0, dtype=np.int64),) * 3
    hashes = _piece_hashes(data)
    least = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - _PIECE + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    place = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return first, np.append(first[1:], len(place)) - 1, hashes[place[first]].astype(np.int64)


def _blocks(text: str, length: int) -> Iterator[tuple[int, bytes]]:
    """A text's bytes in blocks that together hold each string of ``length`` bytes once, with their places."""
    data = text.encode("utf-8")
    for start in range(0, max(1, len(data) - length + 1), _BLOCK):
        yield start, data[start:start + _BLOCK + length - 1]


def _count_anchors(length: int):
    """A function for mapInPandas: how often each anchor occurs."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 2000):
                found = [anchors(np.frombuffer(block, np.uint8), length)[2]
                         for text in batch["text"].iloc[low:low + 2000] for _, block in _blocks(text, length)]
                keys, counts = counted(np.concatenate(found))
                yield pd.DataFrame({"anchor": keys, "n": counts})
    return run


def _passages(length: int, repeated):
    """A function for mapInPandas: passages whose anchor may be repeated, with digests of the anchor and of themselves."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                parts = []
                for doc, mark, text in batch.iloc[low:low + 500].itertuples(index=False):
                    for start, block in _blocks(text, length):
                        first, last, anchor = anchors(np.frombuffer(block, np.uint8), length)
                        kept = marked(repeated.value, anchor.view(np.uint64))
                        first, last, anchor = first[kept], last[kept], anchor[kept]
                        whole = [xxhash.xxh3_64_intdigest(block[a:b + length]) for a, b in zip(first, last)]
                        parts.append((doc, mark, first + start, last + start, anchor, np.array(whole, np.uint64).astype(np.int64)))
                n = [len(p[2]) for p in parts]
                yield pd.DataFrame({
                    "doc": np.repeat([p[0] for p in parts], n), "mark": np.repeat([p[1] for p in parts], n),
                    **{name: np.concatenate([p[k] for p in parts])
                       for k, name in enumerate(("first", "last", "anchor", "whole"), 2)}})
    return run


def _cut_out(length: int):
    """A function for mapInPandas: the bytes of passages named in their text's row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                rows = []
                for doc, mark, text, wanted in batch.iloc[low:low + 500].itertuples(index=False):
                    data = text.encode("utf-8")
                    rows += [(doc, mark, p["first"], p["anchor"], p["single"], data[p["first"]:p["last"] + length])
                             for p in wanted]
                yield pd.DataFrame(rows, columns=["doc", "mark", "first", "anchor", "single", "data"])
    return run


def _spans(doc, mark, first: np.ndarray, found: np.ndarray, length: int) -> list[tuple]:
    """Covered spans of a passage whose strings are repeated where ``found`` says so."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.view(np.int8), [0]])))
    return [(doc, mark, int(first + a), int(first + b - 1 + length)) for a, b in zip(edges[::2], edges[1::2])]


def _compare(length: int):
    """A function for mapInPandas: passages in order of their anchors to the repeated spans of single ones."""
    def spans(rows: list[tuple]) -> pd.DataFrame:
        text = np.frombuffer(b"".join(r.data + _END for r in rows), np.uint8)
        sizes = np.array([len(r.data) + 1 for r in rows])
        at = np.cumsum(sizes) - sizes
        marks = np.zeros(len(text) + 1, dtype=np.int64)
        np.add.at(marks, at, 1)
        np.add.at(marks, at + sizes - length, -1)
        found = repeated_starts(text, np.cumsum(marks[:-1]) > 0, length)
        out = [s for r, a, n in zip(rows, at, sizes) if r.single and found[a:a + n].any()
               for s in _spans(r.doc, r.mark, r.first, found[a:a + n], length)]
        return pd.DataFrame(out, columns=["doc", "mark", "start", "end"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if size >= _GATHERED_BYTES and row.anchor != rows[-1].anchor:  # an anchor's passages stay together
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row.data)
        if rows:
            yield spans(rows)
    return run


def _strings(length: int):
    """A function for mapInPandas: a digest of every string of passages whose anchor is very common."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                n = len(r.data) - length + 1
                yield pd.DataFrame({"doc": r.doc, "mark": r.mark, "start": r.first + np.arange(n), "single": r.single,
                                    "string": [xxhash.xxh3_128_digest(r.data[i:i + length]) for i in range(n)]})
    return run


def _row_key(id_col: str, text_col: str) -> list[Column]:
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("doc"), F.xxhash64(text_or_empty(text_col)).alias("mark")]


def _joined(spans: DataFrame) -> DataFrame:
    """The spans of each text, with those that overlap or touch joined into one; a long repeated string has one for every passage in it."""
    in_text = Window.partitionBy("doc", "mark").orderBy("start", "end")
    covered = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    # Equal rows of a text without an id have the same spans: they are dropped before those of a text meet.
    return (spans.distinct().withColumn("opens", F.when(F.col("start") <= covered, 0).otherwise(1))
            .withColumn("run", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("doc", "mark", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))


def repeated_spans(docs: DataFrame, length: int = 200, gathered: int = _GATHERED_PASSAGES, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Spans of every text that are covered by strings of ``length`` bytes which also start elsewhere.

    One row per text that has any: ``doc`` (its id, 0 for null) and ``mark`` (a hash of it),
    with ``spans``, which neither overlap nor touch.  ``length`` is at least 128.
    """
    texts = docs.select(*_row_key(id_col, text_col), text_or_empty(text_col).alias("text"))
    repeated = stored(texts.select("text").mapInPandas(_count_anchors(length), "anchor long, n long")
                      .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    # The bitmap grows with the anchors up to a fixed size; a fuller one only lets more passages through.
    bits = min(30, max(20, (16 * repeated.count()).bit_length()))
    repeated = docs.sparkSession.sparkContext.broadcast(bitmap(repeated, F.col("anchor"), bits))
    passages = stored(texts.mapInPandas(
        _passages(length, repeated), "doc long, mark long, first long, last long, anchor long, whole long"), "passages")

    # Equal passages are counted where they are read, so a very common one costs a row per task.
    distinct = stored(passages.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "mark", "first", "last")).alias("at")), "distinct-passages")
    copied = distinct.where("n > 1").select("anchor", "whole")
    copied_spans = passages.join(copied, ["anchor", "whole"], "left_semi").select(
        "doc", "mark", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    # One of each passage that shares its anchor with different ones.
    shared = stored(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("passages")).where("passages > 1"), "shared-anchors")
    wanted = (distinct.join(shared, "anchor").select("at.*", "anchor", (F.col("n") == 1).alias("single"))
              .groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "last", "anchor", "single")).alias("wanted")))
    wanted = broadcast_if_small(stored(wanted, "wanted-passages"), lists="wanted")
    cut = stored(texts.join(wanted, ["doc", "mark"]).select("doc", "mark", "text", "wanted").dropDuplicates(["doc", "mark"])
                 .mapInPandas(_cut_out(length), "doc long, mark long, first long, anchor long, single boolean, data binary"),
                 "cut-passages")

    common = shared.where(F.col("passages") > gathered).select("anchor")
    few = cut.join(F.broadcast(common), "anchor", "left_anti") if common.head(1) else cut
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small tables, much work: not to be merged
    compared = few.repartition(parts, "anchor").sortWithinPartitions("anchor").mapInPandas(
        _compare(length), "doc long, mark long, start long, end long")
    found = copied_spans.union(compared)
    if common.head(1):
        strings = stored(cut.join(F.broadcast(common), "anchor", "left_semi").mapInPandas(
            _strings(length), "doc long, mark long, start long, single boolean, string binary"), "common-strings")
        twice = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
        found = found.union(strings.where("single").join(twice, "string", "left_semi")
                            .select("doc", "mark", "start", (F.col("start") + length).alias("end")))
    return stored(_joined(found).groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")


def _kept(data: bytes, spans) -> tuple[bytes, int]:
    """What is left of a text outside the spans, and how many runs were removed."""
    parts, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not runs:
            parts.append(data[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*parts, data[at:]]), runs


def _with_spans(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``docs`` with the columns ``__doc``, ``__mark`` and ``__spans``."""
    spans = broadcast_if_small(repeated_spans(docs, length, id_col=id_col, text_col=text_col).toDF("__doc", "__mark", "__spans"),
                               lists="__spans")
    doc, mark = _row_key(id_col, text_col)
    return docs.withColumns({"__doc": doc, "__mark": mark}).join(spans, ["__doc", "__mark"], "left")


def removal_digests(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What removing repeated strings leaves of each text.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256``.  A null text is empty; of repeated rows every one is removed where it is
    long enough; rows without an id are handled like others; other columns are ignored.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = text.encode("utf-8")
                kept, runs = _kept(data, () if spans is None else spans)
                rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            found = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"], index=batch.index)
            yield batch[["id"]].join(found)

    texts = _with_spans(docs.select(id_col, text_col), id_col, text_col, length).select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"), F.col("__spans").alias("spans"))
    return map_keeping_ids(texts, digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
                           "id").withColumnRenamed("id", id_col)


def without_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated strings taken out of their texts; characters cut in half go too."""
    @F.pandas_udf("string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else _kept(t.encode("utf-8"), s)[0].decode("utf-8", "ignore")
                          for t, s in zip(texts, spans)], dtype=object)

    marked = _with_spans(docs, id_col, text_col, length)
    cut = F.when(F.col("__spans").isNotNull(), F.col(text_col))  # the function gets all rows, but no text that stays whole
    return marked.withColumn(text_col, F.when(F.col("__spans").isNull(), F.col(text_col))
                             .otherwise(kept(cut, "__spans"))).select(docs.columns)


def document_repeats(spark, folder: str) -> DataFrame:
    """All documents without strings of 200 bytes that occur more than once."""
    return removal_digests(table(spark, folder, "documents"))

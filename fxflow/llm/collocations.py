"""Phrases whose words keep company more often than chance would have it.

Three passes over the texts.  The first counts words: a phrase is as rare as its rarest word at least.  The second adds
hashed phrases of frequent words to Misra-Gries summaries, one for each range of hashes, which keep every frequent phrase
and few others; pairs of words go first, since longer phrases consist of them.  The third counts those exactly, by their text.  Between passes only bitmaps of fixed size go to
the tasks; a hash that meets another one by chance costs time there, but changes no result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxflow.llm.bitmaps import bitmap, marked
from fxflow.llm.common import stored, table
from fxflow.llm.frequent_items import Summary, counted

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_TO_BREAK = bytes.maketrans(_BREAKS + b"\t", b"\n" * len(_BREAKS) + b" ")
_HASH_SEED = 42  # of Spark's xxhash64
_SUMMARY_MASS = 1 << 24  # occurrences of phrases for each summary
_HELD_ITEMS = 300_000  # counted in a task before they are passed on
_CHUNK = 1 << 22  # bytes of text, or keys, handled at once
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _texts(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where(
        F.length("text") > 0)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of texts of one language, in order; an element that is a line break ends a piece, empty ones mean nothing."""
    def words(texts: list[bytes]) -> list[bytes]:
        return b"\n".join(texts).lower().translate(_TO_BREAK).replace(b"\n", b" \n ").split(b" ")

    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: Counter[str] = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            data = text.as_py()
            held.setdefault(lang, []).append(data)
            sizes[lang] += len(data)
            if sizes[lang] >= _CHUNK:
                yield lang, words(held.pop(lang))
                sizes[lang] = 0
        for lang, texts in held.items():
            yield lang, words(texts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each word, and of all words under null."""
    def emitted(lang: str, tally: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(tally), pa.string()), "word": pa.array([w and w.decode("utf-8") for w in tally], pa.string()),
            "n": pa.array(tally.values(), pa.int64())})

    tallies: dict[str, Counter] = {}
    for lang, words in _chunks(batches):
        own = Counter(words)
        own.pop(b"", None)
        own.pop(b"\n", None)
        own[None] = own.total()
        tallies.setdefault(lang, Counter()).update(own)
        if len(tallies[lang]) > _HELD_ITEMS:
            yield emitted(lang, tallies.pop(lang))
    for lang, tally in tallies.items():
        yield emitted(lang, tally)


# --- hashed phrases ----------------------------------------------------------

class _WordHashes(dict):
    """Hashes of words; 0 for those that are not in the bitmap of frequent words, and for ends of pieces."""

    max_words, max_bytes = 500_000, 40

    def __init__(self, frequent: np.ndarray):
        super().__init__({b"\n": 0})
        self._frequent = frequent

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word, seed=_HASH_SEED)
        slot = code & (len(self._frequent) * 8 - 1)
        code = (code | 1) if self._frequent[slot >> 3] >> (slot & 7) & 1 else 0
        if len(self) < self.max_words and len(word) <= self.max_bytes:
            self[word] = code
        return code


class _Phrases:
    """Finds phrases of frequent words, and of frequent pairs of words if their bitmap is given."""

    def __init__(self, words: np.ndarray, pairs: np.ndarray | None = None):
        self._words, self._pairs = _WordHashes(words), pairs

    def __call__(self, lang: str, words: list[bytes], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length from 2 on, where phrases start within pieces, and their hashes."""
        codes = np.fromiter(map(self._words.__getitem__, words), np.uint64, len(words))
        keys = codes * _A
        hashes = keys + np.uint64(xxhash.xxh64_intdigest(lang.encode()))
        starts = np.flatnonzero((codes[:-1] != 0) & (codes[1:] != 0))
        linked = np.zeros(len(words) + longest, dtype=bool)  # words that go on with the next one
        for length in range(2, longest + 1):
            hashes = (hashes[starts] if length == 2 else hashes) ^ np.uint64(length)
            hashes = (hashes ^ (hashes >> np.uint64(29))) * _B + keys[starts + length - 1]
            found = hashes ^ (hashes >> np.uint64(32))
            if length == 2:
                if self._pairs is not None:
                    frequent = marked(self._pairs, found)
                    starts, hashes, found = starts[frequent], hashes[frequent], found[frequent]
                linked[starts] = True
            yield length, starts, found
            longer = linked[starts + length - 1]
            starts, hashes = starts[longer], hashes[longer]


def _hash_phrases(frequent, pairs, longest: int, parts: int):
    """A function for mapInArrow: counted hashes of phrases, cut into ranges of hashes.

    Without ``pairs`` these are pairs of words, with it longer phrases.  The counts are summaries too small to lose
    anything yet; ``mass`` is what they count.
    """
    width = (1 << 64) // parts + 1
    bounds = np.array([part * width for part in range(1, parts)], dtype=np.uint64)

    def block(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = counted(np.concatenate(held))
        cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
        filled = [(part, a, b) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.RecordBatch.from_pydict({
            "part": pa.array([p for p, _, _ in filled], pa.int64()),
            "mass": pa.array([int(counts[a:b].sum()) for _, a, b in filled], pa.int64()),
            "keys": pa.array([keys[a:b].tobytes() for _, a, b in filled], pa.binary()),
            "counts": pa.array([counts[a:b].astype("<u4").tobytes() for _, a, b in filled], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, held, size = _Phrases(frequent.value, pairs and pairs.value), [], 0
        for lang, words in _chunks(batches):
            for length, _, keys in phrases(lang, list(filter(None, words)), longest):
                if length > 2 or pairs is None:
                    held.append(keys)
                    size += len(keys)
            if size >= _CHUNK:
                yield block(held)
                held, size = [], 0
        if size:
            yield block(held)
    return run


def _summarise(threshold: int):
    """A function for mapInArrow: merges counted hashes, in order of their parts, to those that may be frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary, held, size = None, None, [], 0

        def merge() -> None:
            nonlocal held, size
            if held:
                summary.merge(*(np.concatenate(a) for a in zip(*held)))
            held, size = [], 0

        def found() -> pa.RecordBatch:
            merge()
            return pa.RecordBatch.from_pydict({"hash": summary.frequent()})

        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    if summary:
                        yield found()
                    part, summary = row["part"], Summary(row["part_mass"], threshold)
                held.append((np.frombuffer(row["keys"], np.int64), np.frombuffer(row["counts"], "<u4").astype(np.int64)))
                size += len(held[-1][0])
                if size >= _CHUNK:
                    merge()
        if summary:
            yield found()
    return run


def _frequent_hashes(texts: DataFrame, frequent, pairs, longest: int, mass: int, threshold: int) -> np.ndarray:
    """A bitmap of the hashes of all phrases that occur ``threshold`` times, and of few others.

    ``mass`` is the most phrases that there can be; it decides how many summaries share them.
    """
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(mass / _SUMMARY_MASS))
    blocks = texts.mapInArrow(_hash_phrases(frequent, pairs, longest, parts), "part long, mass long, keys binary, counts binary")
    found = blocks.withColumn("part_mass", F.sum("mass").over(Window.partitionBy("part"))).mapInArrow(_summarise(threshold), "hash long")
    return bitmap(found, F.col("hash"))


def _count_phrases(frequent, pairs, longer, longest: int, parts: int):
    """A function for mapInArrow: counts of phrases, by their text, whose hashes are in the bitmaps.

    They are dealt to ``parts`` and joined by line breaks, which no phrase holds.
    """
    def emitted(lang: str, tally: Counter) -> pa.RecordBatch:
        dealt: dict[int, list[bytes]] = {}
        for phrase in tally:
            dealt.setdefault(xxhash.xxh64_intdigest(phrase) % parts, []).append(phrase)
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(dealt), pa.string()), "part": pa.array(dealt, pa.int64()),
            "phrases": pa.array([b"\n".join(p) for p in dealt.values()], pa.binary()),
            "counts": pa.array([np.array([tally[x] for x in p], "<i8").tobytes() for p in dealt.values()], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, tallies = _Phrases(frequent.value, pairs.value), {}
        for lang, words in _chunks(batches):
            words, own = list(filter(None, words)), tallies.setdefault(lang, Counter())
            for length, starts, keys in phrases(lang, words, longest):
                hit = starts if length == 2 else starts[marked(longer.value, keys)]
                own.update(b" ".join(words[i:i + length]) for i in hit.tolist())
            if len(own) > _HELD_ITEMS:
                yield emitted(lang, tallies.pop(lang))
        for lang, own in tallies.items():
            yield emitted(lang, own)
    return run


def _add_counts(threshold: int):
    """A function for mapInArrow: adds counts up, in order of language and part, to phrases that are frequent."""
    def frequent(lang: str, tally: Counter) -> pa.RecordBatch:
        kept = {p.decode("utf-8"): n for p, n in tally.items() if n >= threshold}
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(kept), pa.string()), "phrase": pa.array(kept, pa.string()), "n": pa.array(kept.values(), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, tally = None, Counter()
        for batch in batches:
            for row in batch.to_pylist():
                if (row["lang"], row["part"]) != group:
                    if group:
                        yield frequent(group[0], tally)
                    group, tally = (row["lang"], row["part"]), Counter()
                for phrase, n in zip(row["phrases"].split(b"\n"), np.frombuffer(row["counts"], "<i8").tolist()):
                    tally[phrase] += n
        if group:
            yield frequent(group[0], tally)
    return run


# --- counts and scores -------------------------------------------------------

def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, lang_col: str = "lang",
                     text_col: str = "text") -> DataFrame:
    """Every word and phrase of up to ``max_words`` words that occurs ``min_count`` times in its language.

    Returns ``lang``, ``phrase`` (words with one blank between), ``words`` (how many) and ``n``; the row
    without a phrase counts all words of the language.
    """
    spark, texts = docs.sparkSession, _texts(docs, lang_col, text_col)
    words = stored(texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= min_count)), "frequent-words")
    total = words.where("word is null").agg(F.sum("n")).first()[0] or 0
    frequent = bitmap(words.where("word is not null"), F.xxhash64("word"))

    share = spark.sparkContext.broadcast
    frequent = share(frequent)
    pairs = share(_frequent_hashes(texts, frequent, None, 2, total, min_count))
    longer = share(_frequent_hashes(texts, frequent, pairs, max_words, total * (max_words - 2), min_count))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / _SUMMARY_MASS))
    phrases = (texts.mapInArrow(_count_phrases(frequent, pairs, longer, max_words, parts),
                                "lang string, part long, phrases binary, counts binary")
               .repartition("lang", "part").sortWithinPartitions("lang", "part")
               .mapInArrow(_add_counts(min_count), "lang string, phrase string, n long"))
    return stored(phrases.withColumn("words", F.size(F.split("phrase", " "))).unionByName(
        words.select("lang", F.col("word").alias("phrase"), "n", F.when(F.col("word").isNotNull(), 1).alias("words"))),
        "frequent-phrases")


def _maximal(phrases: DataFrame) -> DataFrame:
    """Phrases that do occur outside of longer ones.

    A phrase within a longer one of equal count is also within one that is longer by just one word.
    """
    parts = F.split("phrase", " ")
    shorter = F.explode(F.array(F.slice(parts, F.lit(1), F.size(parts) - 1), F.slice(parts, F.lit(2), F.size(parts) - 1)))
    within = (phrases.where("words > 2").select("lang", shorter.alias("part"), "n")
              .groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("n").alias("longer")))
    return phrases.join(within, ["lang", "phrase"], "left").where("longer is null or longer < n").drop("longer")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much oftener their parts meet than by chance.

    A phrase is cut in two where that is least surprising: ``a`` occurrences of the phrase, ``l`` and ``r`` of its
    parts and ``n`` words in all give the score ``floor(1000 * a * n / (l * r))``.  Phrases that occur only within
    a longer one are left out.  A null language is ``und``, a null text is empty; repeated rows count each time.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    counts = frequent_phrases(docs, min_count, max_words, lang_col, text_col)
    parts = F.split("phrase", " ")
    cuts = (_maximal(counts.where("words > 1")).withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "cut",
                    F.array_join(F.slice(parts, F.lit(1), F.col("cut")), " ").alias("first"),
                    F.array_join(F.slice(parts, F.col("cut") + 1, F.col("words") - F.col("cut")), " ").alias("rest")))
    known = counts.where("phrase is not null")
    whole = counts.where("phrase is null").select("lang", F.col("n").cast("decimal(17,0)").alias("n"))
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(F.broadcast(whole), "lang")
              .withColumn("score", F.expr("(1000 * cast(a as decimal(17,0)) * n) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")))
    lowest = (scored.groupBy("lang", "phrase", "a", F.col("n").cast("long").alias("n"))
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "n", "best.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 collocations of each language of the documents."""
    return collocations(table(spark, folder, "documents"))

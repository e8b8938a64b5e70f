"""Benchmark items inside training documents, by MinHash containment.

Items are partitioned by their number of word shingles, because a sketch that
fits a long item says nothing of a short one.  Items shorter than a shingle are one shingle
of their own length, and have a partition for each length.  An item's sketch are its smallest
shingle hashes; documents keep the shingles that are small enough to be in a sketch of
some partition.  Since the sketch is a uniform sample of the item, a document that
contains most of the item, however long it is itself, holds part of the sketch.
Those pairs are then verified by exact shingle containment.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxflow.llm.common import UNSPACED, broadcast_if_small, stored, table, text_or_empty

_SKETCH = 8  # of an item contained to 4/5, all eight are missing once in 390,000


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty(text_col)), F.lit(rf"[\p{{L}}\p{{N}}&&[^{UNSPACED}]]+|[{UNSPACED}]"), F.lit(0))


def _starts(words: Column, n: int) -> Column:
    """The places in ``words`` at which ``n`` words stand; null if there are fewer."""
    return F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n))


def _shingle(words: Column, at: Column, n: int) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(n)])


def _shingle_set(words: Column, n: int) -> Column:
    return F.array_distinct(F.transform(_starts(words, n), lambda at: _shingle(words, at, n)))


def _sets_by_width(words: Column, widths: Iterable[int]) -> Column:
    """The shingles of as many words as the column ``width`` says, one of ``widths``."""
    return F.coalesce(*[F.when(F.col("width") == k, _shingle_set(words, k)) for k in widths])


def _partitions(shingle: Column, bounds: dict[int, int]) -> Column:
    """The partitions in whose sketches a shingle may be: those whose largest one it does not exceed."""
    return F.array_compact(F.array(*[F.when(shingle <= bound, F.lit(k)) for k, bound in bounds.items()]).cast("array<int>"))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, n: int = 5, id_col: str = "doc_id",
                    item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``threshold`` of the ``n``-word shingles.

    Returns the ids, ``shingles`` (distinct ones of the item), ``shared`` and
    ``containment``.  Words are runs of letters and digits in lower case, or single characters of
    scripts without blanks.  An item of fewer words is one shingle of all of them; texts
    without words match nothing; rows without an id are left
    out; rows that repeat an id are each searched, and their best match counts; other
    columns are ignored.
    """
    wanted = stored(
        items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), _words(text_col).alias("words"))
        .withColumn("width", F.least(F.size("words"), F.lit(n))).where("width > 0")
        .select("item", "width", _sets_by_width(F.col("words"), range(1, n + 1)).alias("item_set"))
        .withColumn("partition", F.when(F.col("width") < n, F.col("width") - n)
                    .otherwise(F.floor(F.log2(F.size("item_set")))).cast("int")), "item-shingles")
    sketches = broadcast_if_small(stored(
        wanted.select("item", "partition", F.explode(F.slice(F.sort_array("item_set"), 1, _SKETCH)).alias("shingle")),
        "item-sketches"))
    bounds = dict(map(tuple, sketches.groupBy("partition").agg(F.max("shingle")).collect()))
    by_width: dict[int, dict[int, int]] = {n: {}}
    for k, bound in bounds.items():
        by_width.setdefault(min(n, n + k), {})[k] = bound

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), _words(text_col).alias("words"))

    def small_shingles(width: int, bounds: dict[int, int]) -> DataFrame:
        small = F.col("shingle") <= max(bounds.values()) if bounds else F.lit(False)
        return (texts.select("doc", "words", F.explode(_starts(F.col("words"), width)).alias("at"))
                .select("doc", _shingle(F.col("words"), F.col("at"), width).alias("shingle")).where(small)
                .select("doc", "shingle", F.explode(_partitions(F.col("shingle"), bounds)).alias("partition")))

    shingles = reduce(DataFrame.union, [small_shingles(*part) for part in by_width.items()])
    candidates = broadcast_if_small(stored(
        shingles.join(sketches, ["partition", "shingle"]).select("doc", "item").distinct(), "contained-candidates"))

    share = F.size(F.array_intersect("item_set", "doc_set"))
    matched = (texts.join(candidates, "doc").join(broadcast_if_small(wanted), "item")
               .withColumn("doc_set", _sets_by_width(F.col("words"), by_width))
               .select("doc", "item", F.size("item_set").alias("shingles"), share.alias("shared"))
               .where(F.col("shared") >= F.col("shingles") * F.lit(threshold)))
    return (matched.groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col))
            .agg(F.max("shingles").alias("shingles"), F.max("shared").alias("shared"))
            .withColumn("containment", F.col("shared") / F.col("shingles")))


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

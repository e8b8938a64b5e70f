"""Shards of near-equal size by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie together.  A
sample, drawn with chances proportional to size, gives the quantile boundaries
of many small ranges.  A text that fills more than its share of a range gets a
range of its own.  These texts are dealt out first, largest first, each whole to
the shard with the most room.  All other ranges then fill the room that is left:
their exact sizes say where in the whole order each begins, and so to which shard
each record belongs.  Overfull ranges are subdivided, so no task ever orders more
than a small part of the records.
"""

from __future__ import annotations

import heapq
import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxflow.llm.common import stored, table, text_or_empty

_ROWS_PER_RANGE = 1_000_000
_OVERFILL = 1.01  # how far a text may fill a shard beyond its share before the text is divided


def _hash(*cols: Column) -> Column:
    """A hash from 0 to 2^63 - 1: its neighbours can be named without overflow."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 1)


def _count_up_to(cuts: list[int], key: Column) -> Column:
    """How many of the sorted ``cuts`` are at most ``key``, by binary search."""
    if not cuts:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(cuts).bit_length()))]
    array = F.lit(cuts)
    return F.aggregate(
        F.lit(steps), F.lit(0),
        lambda at, step: F.when((at + step <= len(cuts)) & (F.get(array, at + step - 1) <= key), at + step).otherwise(at))


def _boundaries(records: DataFrame, total: int, ranges: int, samples_per_range: int) -> list[int]:
    """Quantile boundaries of the keys, by size, from about ``ranges * samples_per_range`` records."""
    each = total / (ranges * samples_per_range)
    chance = _hash("row", F.lit("draw")) / F.lit(2.0 ** 63)
    drawn = (records.where(chance < F.col("size") / each)
             .groupBy("key").agg(F.sum(F.greatest("size", F.lit(each))).alias("weight")))
    upto = F.sum("weight").over(Window.orderBy("key"))
    weighed = drawn.select("key", "weight", upto.alias("upto"))
    step = F.lit(float(samples_per_range) * each)
    crossed = F.floor(F.col("upto") / step) > F.floor((F.col("upto") - F.col("weight")) / step)
    return [r[0] for r in weighed.where(crossed).select("key").orderBy("key").collect()]


def _deal(texts: list[tuple[int, int]], total: int, shards: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Give texts, as (range, size), whole to shards with room for them.

    Returns (range, shard) for these, and where the other records, laid end to end, pass from one shard to the next.
    """
    share, homes = total / shards, []
    loads = [(0, shard) for shard in range(shards)]
    for size, place in sorted(((size, place) for place, size in texts), reverse=True):
        load, shard = loads[0]
        if load + size <= share * _OVERFILL:
            heapq.heapreplace(loads, (load + size, shard))
            homes.append((place, shard))
    rooms = [max(share - load, 0) for load, _ in sorted(loads, key=lambda at: at[1])]
    scale = (total - sum(load for load, _ in loads)) / (sum(rooms) or 1)
    return homes, [round(end * scale) for end in itertools.accumulate(rooms)][:-1]


def balanced_shards(docs: DataFrame, shards: int = 8, ranges_per_shard: int = 64, samples_per_range: int = 32,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per record with its shard; the shards' bytes are near equal.

    Columns: the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law`` (``bytes``), ``shard`` from 0, ``slot`` (the place in the shard,
    gapless from 0) and ``grown_shard`` (always null under this law).

    Records with equal texts share a shard.  Only where no shard has room for all
    of them, so that the shards would not stay near equal, are they divided.  A null
    text counts as empty.  Repeated rows get a slot each, rows with a null id too; an
    empty table gives an empty result, and other columns are ignored.
    """
    text = text_or_empty(text_col)
    records = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), _hash(text).alias("key"),
        F.monotonically_increasing_id().alias("row")), "shard-records")
    rows, total = records.agg(F.count(F.lit(1)), F.sum("size")).first()
    total = total or 1
    ranges = shards * max(ranges_per_shard, math.ceil(rows / (shards * _ROWS_PER_RANGE)))
    cuts = _boundaries(records, total, ranges, samples_per_range)

    # Even ranges lie between two boundaries, odd ones hold just a boundary's own text.
    upto = _count_up_to(cuts, F.col("key"))
    at_cut = F.coalesce(F.get(F.lit(cuts or [-1]), F.col("upto") - 1) == F.col("key"), F.lit(False))
    ranged = records.withColumn("upto", upto).withColumn("range", F.col("upto") * 2 - at_cut.cast("int")).drop("upto")

    # Overfull ranges are subdivided: by record where one text fills them, else by text.
    room = 1.5 * total / ranges
    sizes = stored(ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
                   .withColumn("parts", F.ceil(F.col("bytes") / F.lit(room)).cast("int")), "shard-ranges")
    one_text = (F.col("range") % 2 == 1) & (F.col("parts") > 1)
    # At most one text for each boundary.
    homes, ends = _deal([tuple(r) for r in sizes.where(one_text).select("range", "bytes").collect()], total, shards)
    places, shard_of = (F.lit([home[i] for home in homes]).cast("array<int>") for i in (0, 1))
    homes_of = (docs.sparkSession.range(1).select(F.posexplode(places).alias("i", "range"))
                .select("range", F.get(shard_of, "i").alias("home")))
    parts = sizes.join(F.broadcast(homes_of), "range", "left").drop("bytes")
    cells = (ranged.join(F.broadcast(parts), "range")  # at most two rows for each boundary
             .withColumn("order", F.when(one_text, _hash("row", F.lit("part"))).otherwise(F.col("key")))
             .withColumn("part", F.pmod(F.xxhash64("order"), F.col("parts")).cast("int")))

    # Where each cell starts among the records without a home, then each record's text within its cell.
    by_cell = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.groupBy("range", "part").agg(F.sum(F.when(F.col("home").isNull(), F.col("size")).otherwise(0)).alias("bytes"))
              .select("range", "part", F.coalesce(F.sum("bytes").over(by_cell), F.lit(0)).alias("start")))
    before = F.sum("size").over(
        Window.partitionBy("range", "part").orderBy("order").rangeBetween(Window.unboundedPreceding, -1))
    at = F.col("start") + F.coalesce(F.col("before"), F.lit(0))
    placed = stored(
        cells.withColumn("before", before).join(F.broadcast(starts), ["range", "part"])
        .select("id", "row", "size", "text_crc32", "range", "part", "order",
                F.coalesce("home", _count_up_to(ends, at)).cast("int").alias("shard")),
        "shard-places")

    by_shard = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (placed.groupBy("shard", "range", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "range", "part", F.coalesce(F.sum("n").over(by_shard), F.lit(0)).alias("first")))
    nth = F.row_number().over(Window.partitionBy("range", "part", "shard").orderBy("order", "id", "row"))
    return (placed.withColumn("nth", nth).join(F.broadcast(firsts), ["shard", "range", "part"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("first") + F.col("nth") - 1).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return balanced_shards(table(spark, folder, "documents"))

"""Distribution statistics that stay distributed for very large groups.

Exact medians never gather a group's values into one task: approximate
quantile sketches (mergeable, computed with map-side partial aggregation)
bracket the middle rank, and only the values inside that bracket, grouped
into (value, count) pairs, are ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxflow.operators.joins import bounded_broadcast

# Sketch accuracy for the bracket: rank error at most n / ACCURACY.
ACCURACY = 10_000
_MARGIN = 3.0 / ACCURACY


def exact_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median and mean of ``value`` per ``keys`` (nulls ignored).

    1. Per group: count, mean, and sketch quantiles just below and above 0.5.
    2. Per group: rows below the lower bound are counted, values within the
       bracket are collapsed to (value, count).
    3. A cumulative count over the bracketed distinct values finds the middle
       rank(s).  Groups whose bracket misses the middle (not expected from
       the sketch's error bound) fall back to an unbounded bracket, so the
       result is exact in every case.

    The per-group tables hold one row per group and are broadcast when
    their size is proven small, so the value rows are never shuffled by
    group (a hot group would otherwise land in one task).
    """
    v = F.col(value)
    d = df.where(v.isNotNull()).select(*keys, v.alias("_v"))
    stats = (d.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("amounts"), F.avg("_v").alias("mean_eur"),
                  F.percentile_approx("_v", [max(0.0, 0.5 - _MARGIN), min(1.0, 0.5 + _MARGIN)],
                                      ACCURACY).alias("_b"))
             .select(*keys, "amounts", "mean_eur", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")))
    stats = bounded_broadcast(stats)
    j = d.join(stats, _null_safe(d, stats, keys)).select(d["*"], "_lo", "_hi")
    counts = (j.groupBy(*keys).agg(F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"),
                                     F.count(F.when(F.col("_v") <= F.col("_hi"), 1)).alias("_upto")))
    k1 = F.floor((F.col("amounts") + 1) / 2)      # lower middle rank, 1-based
    k2 = F.floor(F.col("amounts") / 2) + 1        # upper middle rank
    checked = (stats.join(counts, _null_safe(stats, counts, keys)).select(stats["*"], "_below", "_upto")
               .withColumn("_ok", (F.col("_below") < k1) & (F.col("_upto") >= k2)))
    checked = bounded_broadcast(checked)
    j2 = d.join(checked, _null_safe(d, checked, keys)).select(d["*"], *[c for c in checked.columns if c not in keys])
    band = j2.where(~F.col("_ok") | ((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))))
    vc = (band.groupBy(*keys, "_v", "_ok", "_below", "amounts", "mean_eur")
          .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0))
    vc = vc.withColumn("_cum", base + F.sum("_n").over(w))
    # The k-th smallest value is the first distinct value whose cumulative count reaches k.
    picked = (vc.groupBy(*keys, "amounts", "mean_eur")
              .agg(F.min(F.when(F.col("_cum") >= k1, F.col("_v"))).alias("_m1"),
                   F.min(F.when(F.col("_cum") >= k2, F.col("_v"))).alias("_m2")))
    return picked.select(*keys, "amounts", ((F.col("_m1") + F.col("_m2")) / 2).alias("median_eur"), "mean_eur")


def _null_safe(a: DataFrame, b: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    return cond


def approx_quantiles(df: DataFrame, keys: list[str], value: str, qs: list[float],
                     accuracy: int = ACCURACY) -> DataFrame:
    """Sketch quantiles per group, one row per group and q (rank error <= n/accuracy)."""
    v = F.col(value)
    agg = (df.where(v.isNotNull()).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(v, qs, accuracy).alias("_qv")))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_qv").alias("v"))
    return (agg.select(*keys, "n", F.explode(pairs).alias("_p"))
            .select(*keys, F.col("_p.q").alias("q"), "n", F.col("_p.v").alias("quantile_value")))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their exact row counts.

    Counting per key is one aggregation with map-side combining, so a key
    holding a third of all rows costs one partial row per task.  The grand
    total is a single number taken from the same per-key table.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("estimated_rows")).persist()
    total = per_key.agg(F.sum("estimated_rows")).first()[0] or 0
    return (per_key.where(F.col(key).isNotNull() & (F.col("estimated_rows") >= F.lit(total * min_share)))
            .select(key, "estimated_rows"))

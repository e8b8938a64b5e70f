"""Whitening of embeddings from exact sums, whatever the order and number of tasks.

Components become whole numbers.  Each task packs them bit by bit: one plane for each dimension and bit, with one
bit a row, 64 rows to a word.  The rows set in two planes at once, counted by AND and population count and weighted
by both bits' values, add up to the exact products of any two dimensions.  They are centred as whole numbers
too, so nothing is rounded before the eigenvectors are computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflow.llm.common import stored, table

_SCALE, _OFFSET = 1024, 100_000
_ROWS = 1 << 16  # packed at once
_MAX_BITS = 50  # sums over 2^26 rows a task stay within 38 digits


def _usable(name: str) -> Column:
    """Vectors without missing or non-finite components."""
    x = F.col(name)
    return x.isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def _codes(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Whole numbers of the vectors' components, one row a vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    return np.floor(values * _SCALE).astype(np.int64) + _OFFSET


def cross_products(codes: np.ndarray) -> np.ndarray:
    """Exact products ``codes.T @ codes`` of non-negative whole numbers, from their bit planes."""
    rows, dims = codes.shape
    bits = [max(1, int(top).bit_length()) for top in codes.max(axis=0)]
    planes = np.zeros((sum(bits), -(-rows // 64) * 8), np.uint8)
    owners = np.repeat(np.arange(dims), bits)
    shifts = np.concatenate([np.arange(b) for b in bits])
    for k, (dim, shift) in enumerate(zip(owners, shifts)):
        packed = np.packbits((codes[:, dim] >> shift & 1).astype(bool))
        planes[k, :len(packed)] = packed
    words = planes.view(np.uint64)
    counts = np.zeros((len(words), len(words)), dtype=np.int64)
    for k in range(len(words)):
        counts[k, k:] = np.bitwise_count(words[k] & words[k:]).sum(axis=1, dtype=np.int64)
    counts += np.triu(counts, 1).T
    weights = np.array([1 << int(s) for s in shifts], dtype=object)  # whole numbers of any size
    weighted = counts.astype(object) * weights * weights[:, None]
    first = np.cumsum([0, *bits[:-1]])
    return np.add.reduceat(np.add.reduceat(weighted, first, axis=0), first, axis=1)


def _products(lows: list[int]):
    """A function for mapInArrow: sums of the shifted numbers and of their products, by pairs of dimensions.

    A number shifted to start at 0 is one more dimension, always 1: its products are the sums.
    """
    dims = len(lows)
    upper = np.triu_indices(dims + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block, held = np.zeros((dims + 1, dims + 1), dtype=object), [], 0

        def add() -> None:
            nonlocal total, block, held
            codes = np.concatenate(block) - np.array(lows)
            total = total + cross_products(np.hstack([codes, np.ones((len(codes), 1), np.int64)]))
            block, held = [], 0

        for batch in batches:
            block.append(_codes(batch["vector"], dims))
            held += batch.num_rows
            if held >= _ROWS:
                add()
        if held:
            add()
        if total[-1, -1]:
            yield pa.RecordBatch.from_pydict({
                "i": upper[0], "j": upper[1], "product": pa.array([str(v) for v in total[upper]])})
    return run


@dataclass
class Whitening:
    """What is learned of ``n`` vectors: exact sums, and the components by falling eigenvalue."""

    n: int
    sums: list[int]
    trace: float
    eigenvalues: np.ndarray
    components: np.ndarray  # one unit eigenvector a row


def _vectors(embeddings: DataFrame, vector_col: str) -> DataFrame:
    return embeddings.where(_usable(vector_col)).select(F.col(vector_col).alias("vector"))


def learn_whitening(embeddings: DataFrame, vector_col: str = "embedding") -> Whitening | None:
    """Exact sums and covariance of all usable vectors, and its eigenvectors; None if there are no such vectors.

    Vectors that are null, empty or hold null or non-finite components are left out; repeated rows count each
    time.  Raises ValueError if the vectors differ in length or a component spreads over more than 10^12.
    """
    vectors = _vectors(embeddings, vector_col)
    bounds = (vectors.select(F.size("vector").alias("dims"), F.posexplode("vector").alias("dim", "value"))
              .groupBy("dims", "dim").agg(F.min("value").alias("low"), F.max("value").alias("high")).collect())
    if not bounds:
        return None
    dims = len(bounds)
    if {b.dims for b in bounds} != {dims}:
        raise ValueError(f"vectors differ in length: {sorted({b.dims for b in bounds})}")
    ends = [[math.floor(_SCALE * x) + _OFFSET for x in (b.low, b.high)] for b in sorted(bounds, key=lambda b: b.dim)]
    if max(high - low for low, high in ends) >> _MAX_BITS or max(abs(x) for e in ends for x in e) >> 62:
        raise ValueError("components spread too widely for exact sums")
    lows = [low for low, _ in ends]
    sums = (vectors.mapInArrow(_products(lows), "i long, j long, product string")
            .groupBy("i", "j").agg(F.sum(F.col("product").cast("decimal(38,0)")).cast("string").alias("s")).collect())
    products = np.zeros((dims + 1, dims + 1), dtype=object)
    for r in sums:
        products[r.i, r.j] = products[r.j, r.i] = int(r.s)
    n, shifted = products[-1, -1], products[-1, :-1]
    centred = n * products[:-1, :-1] - np.multiply.outer(shifted, shifted)  # n^2 times the covariance
    covariance = np.array([[v / (n * n) for v in row] for row in centred])
    values, vectors_ = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")
    trace = sum(centred.diagonal()) / (n * n)
    return Whitening(n, [s + n * low for s, low in zip(shifted, lows)], trace,
                     np.maximum(values[order], 0.0), vectors_[:, order].T)


def _whiten(model: Whitening, count: int):
    """A function for mapInArrow: exact deviations and the first ``count`` whitened components."""
    dims = len(model.sums)
    means = [divmod(s, model.n) for s in model.sums]
    whole, part = np.array([m for m, _ in means]), np.array([r / model.n for _, r in means])
    # Directions in which the vectors do not spread, but for rounding, cannot be brought to unit variance.
    spread = model.eigenvalues[:count] > 1e-12 * model.eigenvalues[0]
    scale = np.where(spread, np.sqrt(np.where(spread, model.eigenvalues[:count], 1.0)), np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _codes(batch["vector"], dims)
            away = codes - whole
            top = (int(np.abs(away).max(initial=0)) + 1) * model.n
            exact = np.int64 if dims * top * top < 1 << 63 else object
            deviation = ((away.astype(exact) * model.n - np.array([r for _, r in means], dtype=exact)) ** 2).sum(axis=1)
            whitened = (away - part) @ model.components[:count].T / scale
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "deviation": pa.array([str(d) for d in deviation]),
                "whitened": pa.array([[None if v != v else v for v in row] for row in whitened.tolist()], pa.list_(pa.float64()))})
    return run


def whiten(embeddings: DataFrame, model: Whitening, components: int = 8, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every usable vector's ``deviation`` and ``whitened`` components, with its id.

    ``deviation`` is the exact squared distance from the mean, times the square of the number of vectors fitted.
    A component in which the fitted vectors do not spread is null.
    """
    id_type = embeddings.schema[id_col].dataType.simpleString()
    rows = embeddings.where(_usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    return (rows.mapInArrow(_whiten(model, components), f"id {id_type}, deviation string, whitened array<double>")
            .select(F.col("id").alias(id_col), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened"))


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """How far the covariance of ``whitened`` is from the identity, at its worst entry; null components are left out."""
    values = whitened.select(*[F.get("whitened", k).alias(f"w{k}") for k in range(components)])
    means = values.agg(*[F.avg(c).alias(c) for c in values.columns]).first()
    centred = {k: F.col(f"w{k}") - means[k] for k in range(components) if means[k] is not None}
    if not centred:
        return None
    off = [F.abs(F.avg(a * b) - float(i == j)) for i, a in centred.items() for j, b in centred.items() if i <= j]
    return max(values.agg(*off).first())


def whitened_components(embeddings: DataFrame, components: int = 8, id_col: str = "vec_id",
                        vector_col: str = "embedding") -> DataFrame:
    """One row for each usable vector and component, with the shares of variance that the components explain.

    Returns the id, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``.  Without usable vectors there are no rows.
    """
    id_type = embeddings.schema[id_col].dataType.simpleString()
    model = learn_whitening(embeddings, vector_col)
    if model is None:
        return embeddings.sparkSession.createDataFrame(
            [], f"{id_col} {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
                "identity_error double")
    count = min(components, len(model.sums))
    rows = stored(whiten(embeddings, model, count, id_col, vector_col), "whitened")
    explained = [float(v / model.trace) if model.trace else None for v in model.eigenvalues[:count]]
    return rows.select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        id_col, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(v).cast("double") for v in explained]), "place").alias("explained"),
        F.lit(identity_error(rows, count)).cast("double").alias("identity_error"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings whitened to eight components; a deviation beyond 64 bits is null here."""
    return whitened_components(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))

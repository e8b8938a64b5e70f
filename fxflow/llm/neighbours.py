"""Approximate nearest neighbours by robust-pruned directed graphs.

Distinct vectors are dealt into shards.  Each shard is indexed by a graph in
which greedy searches propose a vector's neighbours and pruning keeps those
that no kept neighbour already leads to, with some slack, so that long edges
stay.  Every query runs a beam search in every shard, and the shards' nearest
are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxflow.llm.common import stored, table

_BATCH = 512
_EXPANDED = 4  # beam entries whose edges one step follows


class ProximityGraph:
    """A graph over the rows of ``vectors``, with at most ``degree`` edges each."""

    def __init__(self, vectors: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.2):
        self.x = vectors.astype(np.float32)
        self.squares = (self.x ** 2).sum(1)
        self.degree, self.beam, self.slack = degree, beam, slack
        n = len(vectors)
        self.edges = np.full((n, degree), -1, dtype=np.int32)
        order = np.random.default_rng(0).permutation(n)
        middle = int(np.argmin(self._far(self.x.mean(0)[None], np.arange(n)[None])[0]))
        self.entry = np.array([middle, *order[:8]])
        # Batches double, so that most vectors are searched for in a graph of many.
        order, at = np.concatenate([[middle], order[order != middle]]), 1
        while at < n:
            batch = order[at:at + min(at, _BATCH)]
            self._insert(batch, order[:at])
            at += len(batch)

    def _far(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distances of each query to the vectors named in its row; infinite for -1."""
        products = np.einsum("bd,bkd->bk", queries, self.x[ids])
        return np.where(ids >= 0, np.maximum((queries ** 2).sum(1)[:, None] + self.squares[ids] - 2 * products, 0), np.inf)

    def search(self, queries: np.ndarray, beam: int, entry: np.ndarray | None = None) -> np.ndarray:
        """The nearest vectors that a beam search finds, nearest first; -1 where there are fewer."""
        queries = queries.astype(np.float32)
        b = len(queries)
        rows = np.arange(b)[:, None]
        entry = np.unique(self.entry if entry is None else entry)
        ids = np.full((b, beam), -1, dtype=np.int64)
        ids[:, :len(entry)] = entry[:beam]
        far = self._far(queries, ids)
        seen = np.zeros((b, len(self.x) + 1), dtype=bool)  # the last column takes the -1
        seen[rows, ids] = True
        seen[:, -1] = True
        done = ids < 0
        while not done.all():
            waiting = np.where(done, np.inf, far)
            chosen = np.argpartition(waiting, _EXPANDED - 1, axis=1)[:, :_EXPANDED]
            from_ids = np.where(done[rows, chosen], -1, ids[rows, chosen])
            done[rows, chosen] = True
            new = np.where(from_ids[:, :, None] >= 0, self.edges[from_ids], -1).reshape(b, -1).astype(np.int64)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            ids, far = np.hstack([ids, new]), np.hstack([far, self._far(queries, new)])
            done = np.hstack([done, new < 0])
            best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
            ids, far, done = ids[rows, best], far[rows, best], done[rows, best]
            done |= np.isinf(far)
        return ids[rows, np.argsort(far, axis=1, kind="stable")]

    def _prune(self, points: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Diverse near neighbours of each point out of those proposed in its row."""
        proposed = np.sort(np.where(proposed == points[:, None], -1, proposed), axis=1)
        proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
        far = self._far(self.x[points], proposed)
        order = np.argsort(far, axis=1, kind="stable")
        rows = np.arange(len(points))
        proposed, far = proposed[rows[:, None], order], far[rows[:, None], order]
        y = self.x[proposed]
        between = self.squares[proposed][:, :, None] + self.squares[proposed][:, None] - 2 * (y @ y.transpose(0, 2, 1))
        open_, kept = ~np.isinf(far), np.full((len(points), self.degree), -1, dtype=np.int32)
        for k in range(self.degree):
            nearest = open_.argmax(1)
            found = open_[rows, nearest]
            if not found.any():
                break
            kept[found, k] = proposed[rows, nearest][found]
            open_ &= self.slack ** 2 * between[rows, nearest] > far
            open_[rows, nearest] = False
        return kept

    def _insert(self, batch: np.ndarray, present: np.ndarray) -> None:
        found = self.search(self.x[batch], self.beam, np.append(self.entry[:1], present[:1]))
        self.edges[batch] = self._prune(batch, found)
        # Edges back: each new neighbour is proposed to the vectors it points to.
        source, target = np.repeat(batch, self.degree), self.edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        points, first, n = np.unique(target, return_index=True, return_counts=True)
        width = n.max(initial=0)
        for low in range(0, len(points), _BATCH):
            part = slice(low, low + _BATCH)
            places = first[part, None] + np.arange(min(width, n[part].max()))
            back = np.where(np.arange(places.shape[1]) < n[part, None], source[np.minimum(places, len(source) - 1)], -1)
            self.edges[points[part]] = self._prune(points[part], np.hstack([self.edges[points[part]], back]))


def _usable(column: str) -> Column:
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(math.inf)))
    return F.col(column).isNotNull() & finite & F.exists(column, lambda v: v != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 5000,
                       query_block: int = 50_000, beam: int = 96, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors that the graphs find for each query, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``, the distance in double
    precision; ties go to smaller ids.  Equal vectors are indexed once, with the ids
    that can be among the nearest, so a vector repeated very often costs no more than
    another.  Rows without an id, and vectors that are null, zero, not finite or not of
    the commonest length, take no part.  Other columns are ignored.
    """
    columns = [F.col(id_col).alias("id"), F.col(vector_col).alias("vector")]
    rows = vectors.select(columns).where(F.col("id").isNotNull() & _usable("vector"))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    rows = rows.where(F.size("vector") == length)
    asked = queries.select(columns).where(F.col("id").isNotNull() & _usable("vector") & (F.size("vector") == length))

    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = stored(rows.withColumn("nth", nth).where(F.col("nth") <= k + 1)  # a query may be one of them
                    .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    asked = stored(asked, "query-vectors")
    shards = max(1, math.ceil(points.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / query_block))
    # Each block of queries meets each shard once.
    dealt = points.withColumns({"shard": F.pmod(F.xxhash64("vector"), F.lit(shards)),
                                "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    sent = asked.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"),
                              "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))})

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(asked):
            x = np.stack(points["vector"].to_list()).astype(np.float64)
            graph = ProximityGraph(x)
            for low in range(0, len(asked), _BATCH):
                part = asked.iloc[low:low + _BATCH]
                q = np.stack(part["vector"].to_list()).astype(np.float64)
                for query, own, near in zip(q, part["id"], graph.search(q, beam)):
                    near = near[near >= 0]
                    scores = np.sqrt(((x[near] - query) ** 2).sum(1))
                    each = sorted((s, i) for s, at in zip(scores, near) for i in points["ids"].iat[at] if i != own)
                    found += [(own, i, s) for s, i in each[:k]]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    near = (dealt.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block"))
            .applyInPandas(search, f"query_id {id_type}, id {id_type}, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (near.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, among all of them."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))

"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words' beginnings, hashed.  In long words, which may be several
joined ones, every later place counts too; scripts without blanks also count by
pairs of characters.  Linear weights alone would judge each term for itself; the factors add a weight for every pair
of terms that a text holds together, learnt without a parameter per pair.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxflow.llm.common import UNSPACED, table, text_or_empty

_WORD = re.compile(r"\w+")
_UNSPACED = re.compile(f"[{UNSPACED}]{{2,}}")
_BUCKETS = 1 << 20
_SHORT, _LONG = 5, 8  # characters of a word that make its two terms


def _buckets_of(word: str) -> tuple[int, ...]:
    """The hashed terms of a word."""
    terms = {word[:_SHORT], word[:_LONG]}
    if len(word) > _LONG:
        terms.update(word[i:i + _SHORT] for i in range(1, len(word) - _SHORT + 1))
    if not word.isascii():
        terms.update(run[i:i + 2] for run in _UNSPACED.findall(word) for i in range(len(run) - 1))
    return tuple({zlib.crc32(t.encode("utf-8", "replace")) % _BUCKETS for t in terms})


class _Terms(dict):
    """Word to its terms' places among the chosen ones; words that are not too long are remembered up to a bound."""

    max_words = 250_000

    def __init__(self, place_of: dict[int, int] | None = None):
        super().__init__()
        self._place_of = place_of

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = _buckets_of(word)
        if self._place_of is not None:
            found = tuple(self._place_of[b] for b in found if b in self._place_of)
        if len(self) < self.max_words and len(word) < 50:
            self[word] = found
        return found

    def of(self, text: str) -> list[int]:
        """The distinct terms of a text, in order."""
        found = [terms for terms in map(self.__getitem__, set(_WORD.findall(text.lower()))) if terms]
        return sorted({t for terms in found for t in terms})


@dataclass
class FactorizationMachine:
    """Score of a set of terms: bias, a weight per term, and products of factors per pair."""

    buckets: np.ndarray  # the chosen terms
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, sets: list[list[int]]) -> np.ndarray:
        """Probabilities for texts given as places of their chosen terms."""
        out = np.full(len(sets), self.bias)
        for i, places in enumerate(sets):
            if places:
                v = self.factors[places]
                out[i] += self.weights[places].sum() + 0.5 * (v.sum(0) ** 2 - (v ** 2).sum(0)).sum()
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(sets: list[np.ndarray], labels: np.ndarray, terms: int = 1024, size: int = 8, rounds: int = 200,
        step: float = 0.02, decay: float = 1e-4) -> FactorizationMachine:
    """Fit to texts given as hashed terms, as if both labels were equally common."""
    labels = labels.astype(float)
    n = np.maximum([np.sum(labels == 0), np.sum(labels == 1)], 1)
    counts = np.zeros((2, _BUCKETS))
    for s, y in zip(sets, labels):
        counts[int(y), s] += 1
    rates = counts / n[:, None]
    mean = counts.sum(0) / n.sum()
    contrast = np.abs(rates[1] - rates[0]) / np.sqrt(mean * (1 - mean) * (1 / n).sum() + 1 / n.min() ** 2)
    chosen = np.sort(np.argsort(-contrast, kind="stable")[:terms])
    place = np.full(_BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(sets), len(chosen)), np.float32)
    for row, s in zip(x, sets):
        at = place[s]
        row[at[at >= 0]] = 1

    # One column for the weights, the others for the factors, so that each round takes three products.
    rng = np.random.default_rng(0)
    p = rng.normal(0, 0.02, (len(chosen), size + 1)).astype(np.float32)
    p[:, 0] = 0
    bias, m1, m2 = -0.01, np.zeros_like(p), np.zeros_like(p)
    target = labels.astype(np.float32)
    importance = (0.5 / n[labels.astype(int)]).astype(np.float32)  # both labels weigh the same while fitting
    for t in range(1, rounds + 1):
        sums = x @ p
        z = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - x @ (p[:, 1:] ** 2).sum(1))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - target) * importance
        scaled = sums * error[:, None]
        scaled[:, 0] = error
        slope = x.T @ scaled
        slope[:, 1:] -= p[:, 1:] * slope[:, :1]
        slope += decay * p
        m1, m2 = 0.9 * m1 + 0.1 * slope, 0.99 * m2 + 0.01 * slope ** 2
        p -= step * (m1 / (1 - 0.9 ** t)) / (np.sqrt(m2 / (1 - 0.99 ** t)) + 1e-9)
        bias -= error.sum()
    return FactorizationMachine(chosen, float(bias), p[:, 0], p[:, 1:])


def is_held_out(id_col: str) -> Column:
    """One row in five, by its id, from which labels are never learnt."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_per_label: int = 4000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> FactorizationMachine:
    """Fit on at most ``sample_per_label`` texts of each label, chosen by a hash of the id.

    Held-out rows, rows without id or label and texts without a label are left out.
    Without any labels, every score is one half or less.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1) & ~is_held_out(id_col)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    draw = [known.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(sample_per_label) for y in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    drawn = texts.join(F.broadcast(draw[0].union(draw[1])), "id")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = _Terms()
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "terms": [terms.of(t) for t in batch["text"]]})

    rows = drawn.select("label", "text").mapInPandas(hashed, "label int, terms array<int>").toPandas()
    return fit([np.asarray(t, dtype=np.int64) for t in rows["terms"]], rows["label"].to_numpy(dtype=int))


def toxicity_score(model: FactorizationMachine, text_col: str = "text") -> Column:
    """The score of each whole text, from 0 to 1; a null text is scored as an empty one."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = _Terms({int(b): i for i, b in enumerate(model.buckets)})
        for texts in batches:
            yield pd.Series(model.score([terms.of(t) for t in texts]))
    return score(text_or_empty(text_col))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Scores of all documents, by a model of their labels."""
    docs = table(spark, folder, "documents")
    score = toxicity_score(learn_toxicity(docs, table(spark, folder, "labels")))
    return (docs.select("doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))

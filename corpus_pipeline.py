"""Documents to packed training sequences, in five stages.

Toxic documents go; of near-duplicates one stays; long repeated strings are cut out;
documents that hold benchmark items go; what is left is packed.  Each stage reads what the one
before it has written, so a run can be taken up again after any of them.

Ids may be missing or repeated, so the first stage gives every row a key, and later ones decide
about rows by it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflow.llm.common import broadcast_if_small, small_batches, stored, table
from fxflow.llm.decontamination import contained_items
from fxflow.llm.near_duplicates import near_duplicates
from fxflow.llm.packing import pack_documents
from fxflow.llm.repeats import without_repeats
from fxflow.llm.tokens import default_vocabulary
from fxflow.llm.toxicity import learn_toxicity, toxicity_score


_KEY = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored key for every row, if they have none yet."""
    return docs if _KEY in docs.columns else stored(docs.withColumn(_KEY, F.monotonically_increasing_id()), "keyed-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject, with row keys; rejected is a score of one half or more."""
    score = toxicity_score(learn_toxicity(docs, table(spark, folder, "labels")))
    return docs.where(score < 0.5).select(docs.columns).withColumn(_KEY, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate class: one with the smallest id, or without any if all ids are missing."""
    keyed = _keyed(docs)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", _KEY)
    first = (near_duplicates(keyed, id_col=_KEY).join(keyed.select(_KEY, "doc_id"), _KEY)
             .groupBy("class_id").agg(F.min(rank)[_KEY].alias(_KEY)))
    return keyed.join(broadcast_if_small(stored(first.select(_KEY), "kept-documents")), _KEY, "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their texts without strings of 200 bytes that occur more than once."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _keyed(docs)
    leaks = contained_items(keyed, table(spark, folder, "benchmark"), id_col=_KEY).select(_KEY).distinct()
    return keyed.join(broadcast_if_small(stored(leaks, "removed-documents")), _KEY, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents in sequences of 2048 tokens."""
    return pack_documents(docs, default_vocabulary())


def _written(name: str, stage: Callable[[SparkSession, DataFrame, str], DataFrame]):
    """``stage`` with its result written before it returns, while texts go to Python in small batches."""
    @wraps(stage)
    def write(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        with small_batches(spark):
            return stored(stage(spark, docs, folder), f"pipeline-{name}")
    return write


STAGES = [(name, _written(name, stage)) for name, stage in [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-strings", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns what the last one wrote."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stage(spark, docs, folder)
    return docs

"""From raw documents to packed training sequences, in five stages.

Each stage is ``stage(spark, docs, root) -> DataFrame``.  It works on all that
the stage before it kept, and its result is written as a table before the next
one reads it, so a lost executor never sets the pipeline back by more than a
stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vantage.llm import mixing, packing, secret_scan, simhash, toxicity
from vantage.session import materialize

#: Documents scored this high or higher are left out.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score, learned from the ``labels`` table, is low."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.learn(docs, labels), into="__score")
    return scored.where(scored["__score"] < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose 3-word-shingle fingerprints differ in at most 3 bits."""
    return simhash.keep_one(docs, words=3, distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets that look live taken out of their texts."""
    return secret_scan.redact(docs, repository="doc_id", owner="source")


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, those of small languages repeated until the languages' weights are met."""
    return mixing.repeat(docs, domain="lang")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 1024 tokens."""
    return packing.pack(docs, length=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)

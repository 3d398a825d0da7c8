"""The corpus and embedding jobs over a folder of Parquet tables.

Each job is ``job(spark, root) -> DataFrame``; it applies one operation of this
subpackage to its whole table and derives the columns that it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm import (
    collocations,
    licenses,
    mixing,
    ngram_score,
    packing,
    resampling,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    vector_dedup,
    vector_search,
)
from vantage.llm import training_order as training_order_files


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return simhash.near_duplicates(_table(spark, root, "documents"), words=3, distance=3)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels.

    Documents whose crc32 of the id leaves 2 when divided by 4 are held out of
    the learning, so the score's quality can be measured on them.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    matcher = toxicity.learn(docs.where(~held_out), _table(spark, root, "labels").select("doc_id", "toxic"))
    scored = toxicity.score(docs, matcher)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document with their spans, and which of them look live.

    ``base_sha256`` condenses the spans of the assignment, access-key and hex
    patterns; ``spans`` lists those of all patterns.  Documents count as
    repositories and sources as owners.
    """
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    found = secret_scan.scan(docs, repository="doc_id", owner="source")
    spans = lambda rows: F.array_join(F.transform(rows, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    of_kinds = lambda *kinds: F.filter("found", lambda f: f["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in secret_scan.BASE_KINDS),
        F.sha2(spans(of_kinds(*secret_scan.BASE_KINDS)), 256).alias("base_sha256"),
        spans(F.col("found")).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, labels and freedom-of-use score of every document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return licenses.scan(docs).select("doc_id", "licence.*")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few sequences of at most 1024 tokens as possible, a row for each piece."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return packing.pack(docs, length=1024, end_id=2)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often to show each document so that small languages gain weight, with its share in each language."""
    docs = _table(spark, root, "documents").select("doc_id", "lang", "text")
    return mixing.mix(docs, domain="lang").drop("text")


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more."""
    return vector_dedup.near_duplicates(_table(spark, root, "embeddings"), least=0.93)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows by inner product of every embedding whose id is divisible by 20."""
    return vector_search.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them.

    Documents whose crc32 of the id leaves 1 when divided by 5 are held out of
    the learning, so the model can be compared with plain word counts on them.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return ngram_score.score(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens written in a shuffled training order, with the place of each 1024-token sequence."""
    return training_order_files.write(_table(spark, root, "documents").select("doc_id", "text"), length=1024, seed=1).drop("folder")


def frequent_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of two to four words in each language, each seen 30 times or more."""
    return collocations.collocations(_table(spark, root, "documents"), least=30, top=2000)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the tenth drawn by it."""
    docs = _table(spark, root, "documents")
    return resampling.draw(resampling.weigh(docs, _table(spark, root, "benchmark")), percent=10, least_words=20, seed=2024)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among 16 shards, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    return sharding.place(docs, "doc_id", shards=16).withColumn("grown_shard", sharding.shard_of(F.col("doc_id"), 17))

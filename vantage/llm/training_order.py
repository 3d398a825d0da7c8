"""Tokenized sequences written in training order as files of fixed stride.

A keyed Feistel permutation gives every sequence its slot in the training order
without a table or a sort of random numbers; results outside the number of
sequences are permuted again until they fall inside.  Slots are cut into ranges,
each written as one file by one task.  All records are equally long, so a reader
finds any slot by arithmetic and resumes wherever it stopped.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.llm.tokens import Encoder, read_ranks
from vantage.session import materialize, shuffles_removed, work_dir

ROUNDS = 6
#: The ranges are written in so many parts, so that only one part of the tokens is in a shuffle at a time.
PARTS = 4


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot below ``size`` of each index below ``size``; no two share one."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 2**63, ROUNDS, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return left << np.uint64(half) | right

    slots = once(index.astype(np.uint64))
    while (outside := slots >= size).any():
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def sequences(docs: DataFrame, length: int, end_id: int, text: str, key: str, tokenizer_dir: str | None) -> DataFrame:
    """The token stream of each task in sequences of ``length``; ``nth`` counts them within a task (``part``).

    The last sequence of a task is filled up with ``end_id``.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    key_kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        encoder, pack = Encoder.shared(ranks.value), zstandard.ZstdCompressor(level=1).compress
        waiting, owners, held, nth, part = [], [], 0, 0, 0

        def take(final: bool) -> pd.DataFrame:
            nonlocal waiting, owners, held, nth
            stream = np.concatenate(waiting) if waiting else np.zeros(0, np.uint16)
            ends = np.cumsum([len(w) for w in waiting])
            count = -(-held // length) if final else held // length
            rows = []
            for i in range(count):
                piece = stream[i * length : (i + 1) * length]
                first, last = np.searchsorted(ends, [i * length, i * length + len(piece) - 1], side="right")
                filled = np.append(piece, np.full(length - len(piece), end_id, np.uint16)).astype("<u2").tobytes()
                rows.append((part, nth, len(piece), zlib.crc32(filled), owners[first : last + 1], pack(filled)))
                nth += 1
            rest = stream[count * length :]
            held = len(rest)
            waiting, owners = ([rest], owners[-1:]) if held else ([], [])
            return pd.DataFrame(rows, columns=["part", "nth", "n_tokens", "crc32", "docs", "tokens"])

        for pdf in batches:
            for doc, part, value in zip(pdf["key"], pdf["part"], pdf["text"]):
                waiting.append(np.append(encoder.encode(value), end_id).astype(np.uint16))
                owners.append(None if pd.isna(doc) else doc)
                held += len(waiting[-1])
                if held >= 1000 * length:
                    yield from _left_over(take(False))
        yield from _left_over(take(True))

    source = docs.select(F.col(key).alias("key"), F.spark_partition_id().cast("long").alias("part"), F.col(text).alias("text"))
    return source.mapInPandas(
        cut, f"part long, nth long, n_tokens int, crc32 long, docs array<{key_kind}>, tokens binary"
    )


def _left_over(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if len(rows):
        yield rows


def write(
    docs: DataFrame,
    folder: str | None = None,
    length: int = 1024,
    seed: int = 1,
    per_file: int = 32_768,
    end_id: int = 2,
    text: str = "text",
    key: str = "doc_id",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' tokens in training order and return where each sequence went.

    Documents follow each other in the stream, each closed by ``end_id``, so
    only the last sequence of a task holds filling.  A record is ``length``
    little-endian unsigned 16-bit ids and a line feed.  Range ``r`` of
    ``per_file`` slots is the single file in ``folder/range=r``; a new folder
    below the shared one is used if none is given.

    Returns for each sequence ``slot``, ``range``, ``position`` (its first byte
    in the file), ``n_tokens`` without filling, ``crc32`` of its ids, ``docs``
    (keys of the documents in it) and ``folder``.  Null and empty texts are a
    single end, repeated rows are written as often as they occur, and no rows
    write no files.
    """
    spark = docs.sparkSession
    folder = folder or f"{work_dir(spark, 'training_order')}/{uuid.uuid4().hex}"
    made = materialize(sequences(docs, length, end_id, text, key, tokenizer_dir))
    counted = made.groupBy("part").agg(F.count("*").alias("n"))
    total = made.count()
    # one row for each task
    begins = counted.select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("begin")
    )

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), total, seed))

    @F.pandas_udf("binary")
    def opened(packed: pd.Series) -> pd.Series:
        import zstandard

        return packed.map(zstandard.ZstdDecompressor().decompress)

    placed = made.join(F.broadcast(begins), "part").withColumn("slot", slot(F.col("begin") + F.col("nth"))).withColumn(
        "range", F.floor(F.col("slot") / per_file)
    )
    ranges = -(-total // per_file)
    at_once = max(1, -(-ranges // PARTS))
    with shuffles_removed(spark):
        for first in range(0, ranges, at_once):
            (
                placed.where(F.col("range").between(first, first + at_once - 1))
                .select("range", "slot", "tokens")
                .repartition(min(at_once, ranges - first), "range")
                .sortWithinPartitions("range", "slot")
                .select("range", opened("tokens").cast("string").alias("record"))
                .write.mode("append" if first else "error")
                .partitionBy("range")
                .option("compression", "none")
                .text(folder)
            )
    return placed.select(
        "slot",
        "range",
        (F.col("slot") % per_file * (2 * length + 1)).alias("position"),
        "n_tokens",
        "crc32",
        "docs",
        F.lit(folder).alias("folder"),
    )


def read(spark: SparkSession, folder: str, length: int, first: int, last: int, per_file: int = 32_768) -> DataFrame:
    """``slot`` and token ``ids`` of the sequences from slot ``first`` to ``last``, from their files alone."""
    stride = 2 * length + 1

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for number, content in zip(pdf["range"], pdf["content"]):
                begin = int(number) * per_file
                slots = range(max(first, begin), min(last + 1, begin + len(content) // stride))
                yield pd.DataFrame({
                    "slot": list(slots),
                    "ids": [np.frombuffer(content, "<u2", length, (s - begin) * stride).astype(np.int32) for s in slots],
                })

    files = spark.read.format("binaryFile").option("basePath", folder).load(folder)
    wanted = files.where(F.col("range").between(first // per_file, last // per_file))
    return wanted.select(F.col("range").cast("long").alias("range"), "content").mapInPandas(records, "slot long, ids array<int>")

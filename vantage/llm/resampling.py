"""Importance resampling: draw the documents whose words look most like a target's.

Words are hashed into buckets.  A bucket's *gain* is the log-ratio of its share
in the target and in the documents, in whole thousandths, and a document's
weight is the mean gain of its words.  Adding noise from a Gumbel distribution
and keeping the highest sums draws without replacement in proportion to the
exponential of the weights.

Sums are exact.  A document's bucket counts are cut into bit planes, one bit for
each bucket, as are the gains; the ones common to a count plane and a gain plane
are counted and shifted by the planes' places, so no product is ever formed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.numbering import number
from vantage.llm.wordstream import byte_table, pieces
from vantage.session import materialize

BUCKETS = 10_000
#: Words whose bucket a task remembers at most; then it begins anew.
REMEMBERED = 1 << 20

#: Everything but letters, digits and non-ASCII characters parts words.
_WORDS = byte_table({bytes(c for c in range(128) if not chr(c).isalnum()): b" "})


class _Buckets(dict):
    """The bucket of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = bucket = crc32(word) % BUCKETS
        return bucket


def _counts(text: bytes, buckets: _Buckets) -> np.ndarray:
    """How many of a text's words fall into each bucket."""
    total = np.zeros(BUCKETS, np.int64)
    for piece in pieces(text.translate(_WORDS)):
        words = piece.split()
        total += np.bincount(np.fromiter(map(buckets.__getitem__, words), np.int64, len(words)), minlength=BUCKETS)
    return total


def planes(values: np.ndarray) -> np.ndarray:
    """The bits of non-negative whole numbers: one row for each binary place, packed into 64-bit words."""
    places = np.arange(max(1, int(values.max(initial=0)).bit_length()))
    bits = np.zeros((len(places), -(-len(values) // 64) * 64), np.uint8)
    bits[:, : len(values)] = values >> places[:, None] & 1
    return np.packbits(bits, axis=1).view(np.uint64)


class Gains:
    """Signed gains as bit planes, those of the positive and of the negative ones."""

    def __init__(self, gains: np.ndarray):
        up, down = planes(np.maximum(gains, 0)), planes(np.maximum(-gains, 0))
        self.planes = np.concatenate([up, down])
        self.worth = np.concatenate([1 << np.arange(len(up)), -(1 << np.arange(len(down)))])

    def total(self, counts: np.ndarray) -> int:
        """The exact sum of count times gain over all buckets."""
        total = 0
        for place, plane in enumerate(planes(counts)):
            common = np.bitwise_count(self.planes & plane).sum(axis=1, dtype=np.int64)
            total += int(common @ self.worth) << place
        return total


def bucket_counts(texts: DataFrame, text: str) -> np.ndarray:
    """Words in each bucket over all ``texts``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = _Buckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += _counts(value.as_py() or b"", buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col(text).cast("binary")).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.collect():  # a row for each bucket at most
        total[bucket] = n
    return total


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Each bucket's log-ratio of shares in thousandths, rounded down, with one word added to every bucket."""
    t, s = float(target.sum()) + len(target), float(source.sum()) + len(source)
    return np.array([math.floor(1000 * math.log((a + 1.0) * s / ((b + 1.0) * t))) for a, b in zip(target.tolist(), source.tolist())])


def weigh(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_features`` (words) and ``weight`` of every document.

    The weight is the mean gain of a document's words, rounded down; null, empty
    and wordless texts have no words and weight 0.  ``target`` holds its texts in
    a column of the same name; if it or ``docs`` is empty, so are its counts.
    Repeated rows and null keys stay as they are.
    """
    table = Gains(gains(bucket_counts(target, text), bucket_counts(docs, text)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in batches:
            words, weights = [], []
            for value in batch.column(1):
                counts = _counts(value.as_py() or b"", buckets)
                words.append(int(counts.sum()))
                weights.append(table.total(counts) // max(1, words[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(weights, pa.int64())], ["key", "n_features", "weight"]
            )

    kind = docs.select(key).schema[0].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(weighed, f"key {kind}, n_features long, weight long").withColumnRenamed("key", key)


def draw(weighed: DataFrame, percent: int, least_words: int, seed: int, key: str = "doc_id") -> DataFrame:
    """Add ``score`` (weight plus noise) and ``rank``, from 1, of the documents drawn; others have no rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    rounded down.  The noise depends on ``seed`` and the key alone, so it is the
    same however the table is cut; a null key counts as an empty one.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    long_enough = F.col("n_features") >= least_words
    drawn = percent * scored.where(long_enough).count() // 100
    placed = number(scored, [], [long_enough.desc(), F.col("score").desc(), F.col(key)], "rank")
    return placed.withColumn("rank", F.when(long_enough & (F.col("rank") < drawn), F.col("rank") + 1))

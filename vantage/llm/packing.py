"""Packing of tokenized documents into sequences of fixed length by minimum bin slack.

How well pieces fit together depends on their lengths alone, and there are no
more lengths than tokens in a sequence.  So the plan is made on the counts of
the lengths, whatever the size of the corpus: again and again, dynamic
programming over a bitset of reachable sums finds the fullest combination of
the lengths that are left, which is then used until one of them runs out.  Each
piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from vantage.llm.tokens import Encoder, read_ranks
from vantage.session import materialize

#: A use of some lengths together: how many sequences, and (length, pieces of it in each).
Pattern = tuple[int, list[tuple[int, int]]]


def fullest(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """The combination of available lengths with the largest sum up to ``room``, large lengths first."""
    reachable, after = 1, []
    keep = (1 << (room + 1)) - 1
    lengths = sorted((n for n, c in counts.items() if c and n <= room), reverse=True)
    for length in lengths:
        after.append(reachable)
        left, step = min(counts[length], room // length), 1
        while left:  # powers of two make up every number of pieces
            step = min(step, left)
            reachable |= (reachable << (length * step)) & keep
            left, step = left - step, step * 2
        if reachable >> room & 1:
            lengths = lengths[: len(after)]
            break
    total, chosen = reachable.bit_length() - 1, []
    for length, before in zip(reversed(lengths), reversed(after)):
        used = 0
        while not before >> total & 1:
            total, used = total - length, used + 1
        if used:
            chosen.append((length, used))
    return chosen


def plan(counts: dict[int, int], room: int) -> list[Pattern]:
    """Patterns that use up all pieces; each begins with the longest piece that is left.

    There are at most about as many patterns as lengths times the pieces that
    fit into one sequence, as each use of a pattern exhausts a length or leaves
    less of it than a sequence takes.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    patterns: list[Pattern] = []
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        uses = dict(fullest(rest, room - longest))
        uses[longest] = uses.get(longest, 0) + 1
        times = min(left[n] // u for n, u in uses.items())
        patterns.append((times, sorted(uses.items(), reverse=True)))
        for n, u in uses.items():
            left[n] -= u * times
            if not left[n]:
                del left[n]
    return patterns


def places(patterns: list[Pattern], first_sequence: int) -> list[tuple[int, int, int, int, int, int]]:
    """For each use of a length in a pattern: length, first and last rank, pieces in a sequence, first sequence, offset."""
    rows, ranks, sequence = [], {}, first_sequence
    for times, uses in patterns:
        offset = 0
        for length, used in uses:
            low = ranks.get(length, 0)
            rows.append((length, low, low + used * times, used, sequence, offset))
            ranks[length] = low + used * times
            offset += length * used
        sequence += times
    return rows


def pieces(docs: DataFrame, length: int, end_id: int, text: str, key: str, tokenizer_dir: str | None, with_ids: bool) -> DataFrame:
    """Pieces of the tokenized documents; ``nth`` counts those of one length within a task (``part``)."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder.shared(ranks.value)
        seen = np.zeros(length + 1, np.int64)
        for pdf in batches:
            rows = []
            for doc, part, value in zip(pdf["key"], pdf["part"], pdf["text"]):
                ids = np.append(encoder.encode(value), np.uint32(end_id)).astype("<u4")
                start, end, number = 0, len(ids) % length or length, 0
                while start < len(ids):
                    piece = ids[start:end]
                    row = (doc, number, start, len(piece), zlib.crc32(piece.tobytes()), part, int(seen[len(piece)]))
                    rows.append((*row, piece.astype(np.int64)) if with_ids else row)
                    seen[len(piece)] += 1
                    start, end, number = end, end + length, number + 1
            made = pd.DataFrame(rows, columns=names)
            made["key"] = made["key"].astype("Int64") if key_type.typeName() == "long" else made["key"]
            yield made

    key_type = docs.schema[key].dataType
    fields = [StructField("key", key_type), StructField("piece", LongType())]
    fields += [StructField(n, LongType()) for n in ("start", "length", "ids_crc32", "part", "nth")]
    fields += [StructField("ids", ArrayType(LongType()))] if with_ids else []
    names = [f.name for f in fields]
    source = docs.select(F.col(key).alias("key"), F.spark_partition_id().cast("long").alias("part"), F.col(text).alias("text"))
    return source.mapInPandas(cut, StructType(fields))


def pack(
    docs: DataFrame,
    length: int = 1024,
    end_id: int = 2,
    text: str = "text",
    key: str = "doc_id",
    tokenizer_dir: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Place every document's tokens, closed by ``end_id``, in sequences of at most ``length`` tokens.

    A document that fits stays whole; a longer one is cut into full pieces with
    the shorter one first.  Returns for each piece ``key``, ``piece``,
    ``start`` in its document, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in its sequence, and the token ``ids`` if asked for.  Null and
    empty texts are a single end token.  Repeated rows are packed as often as
    they occur and no rows give no sequences.

    ``tokenizer_dir`` holds the vocabulary files (``TOKENIZER_DIR`` by default).
    """
    spark = docs.sparkSession
    made = materialize(pieces(docs, length, end_id, text, key, tokenizer_dir, with_ids))
    counted = materialize(made.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placed = places(plan(counts, length), 0)
    # ranks run over all tasks: those of a task begin where the earlier tasks' pieces of that length end
    begins = counted.withColumn(
        "before", F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("length", "part", F.coalesce("before", F.lit(0)).alias("before"))
    table = spark.createDataFrame(
        placed or [(0, 0, 0, 1, 0, 0)], "length long, low long, high long, used long, first long, offset long"
    )
    ranked = made.join(begins, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth")).drop("part", "nth", "before")
    rank = F.col("rank") - F.col("low")
    return (
        ranked.join(F.broadcast(table.withColumnRenamed("length", "__length")), (F.col("length") == F.col("__length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
        .select(
            F.col("key").alias(key),
            F.col("piece").cast("int").alias("piece"),
            "start",
            "length",
            "ids_crc32",
            (F.col("first") + F.floor(rank / F.col("used"))).alias("sequence_id"),
            (F.col("offset") + rank % F.col("used") * F.col("length")).alias("offset"),
            *(["ids"] if with_ids else []),
        )
    )

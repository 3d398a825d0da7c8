"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Every bit position gets a code of ``distance + 1`` bits.  A mask keeps the
positions whose code has odd overlap with one of the ``2 ** (distance + 1) - 1``
non-zero vectors.  Whatever ``distance`` positions differ, some vector has even
overlap with all their codes, so its mask hides every difference: any two
fingerprints within the distance agree under at least one mask, with certainty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.components import components, local_links
from vantage.session import materialize

BITS = 64

#: Buckets with more fingerprints are split again by masks over the bits they do not share yet.
BUCKET_ROWS = 4096


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a null text or one without words."""
    import xxhash

    # bytes lower and split by ASCII rules only
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    n = len(found) - words + 1
    shingles = [b" ".join(found)] if n < 1 else map(b" ".join, zip(*(found[i : n + i] for i in range(words))))
    hashed = xxhash.xxh64_intdigest
    values = np.array([hashed(s, 42) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(values), 16384):
        piece = values[part : part + 16384]
        ones += np.unpackbits(piece.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(values), bitorder="little").view("<u8")[0])


def covering_masks(distance: int, positions: list[int]) -> list[int]:
    """Masks over ``positions`` one of which hides any ``distance`` of them."""
    codes = {p: i % (2 ** (distance + 1) - 1) + 1 for i, p in enumerate(positions)}
    return [
        sum(1 << p for p in positions if (codes[p] & v).bit_count() % 2) for v in range(1, 2 ** (distance + 1))
    ]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _masked(fingerprints: DataFrame, distance: int) -> DataFrame:
    """A row for each fingerprint and mask: ``mask``, ``bucket``, ``fp``."""
    masks = covering_masks(distance, list(range(BITS)))
    table = F.explode(F.array(*(F.struct(F.lit(_signed(m)).alias("mask")) for m in masks))).alias("m")
    return fingerprints.select("fp", table).select(
        F.col("m.mask").alias("mask"), F.col("fp").bitwiseAND(F.col("m.mask")).alias("bucket"), "fp"
    )


def _split(crowded: DataFrame, distance: int) -> DataFrame:
    """The rows of crowded buckets under masks over the bits that a bucket leaves open.

    Fingerprints of one bucket differ only in those bits, so the finer buckets
    lose no pair; each holds at most 2 to the power of the still open bits.
    """
    finer = {}
    for mask in covering_masks(distance, list(range(BITS))):
        rest = [p for p in range(BITS) if not mask >> p & 1]
        finer[_signed(mask)] = [_signed(mask | m) for m in covering_masks(distance, rest)]
    choices = F.create_map(*(x for k, v in finer.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
    return crowded.select("fp", F.explode(choices[F.col("mask")]).alias("mask")).select(
        "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("bucket"), "fp"
    )


def close_links(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs within ``distance`` connect, comparing in blocks."""
    values = np.unique(fingerprints)
    left, right = [], []
    step = max(1, 4_000_000 // max(1, len(values)))
    for at in range(0, len(values), step):
        block = values[at : at + step]
        i, j = np.nonzero(np.bitwise_count(block[:, None] ^ values[None, at:]) <= distance)
        new = i < j
        a, b = local_links(block[i[new]], values[at:][j[new]])
        left.append(a)
        right.append(b)
    return local_links(np.concatenate(left), np.concatenate(right))


def _links_of(distance: int):
    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b = close_links(pdf["fp"].to_numpy(np.int64).view(np.uint64), distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return links


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``fp`` values within ``distance`` bits of each other."""
    masked = materialize(_masked(fingerprints, distance))
    sizes = masked.groupBy("mask", "bucket").count().where("count > 1")
    small = masked.join(sizes.where(F.col("count") <= BUCKET_ROWS).select("mask", "bucket"), ["mask", "bucket"])
    crowded = masked.join(sizes.where(F.col("count") > BUCKET_ROWS).select("mask", "bucket"), ["mask", "bucket"])
    buckets = small.unionByName(_split(crowded, distance))
    return buckets.groupBy("mask", "bucket").applyInPandas(_links_of(distance), "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``key``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key that links of at most ``distance``
    differing bits reach.  Rows with equal fingerprints count as one node, so
    groups of exact copies cost nothing.  Texts without words, null ones among
    them, have fingerprint 0 and group like any others.  Repeated rows stay
    repeated; a row with a null key belongs to a group but never names one
    (the group's id is null if it has no other rows).  No rows give no rows.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, words)) for t in texts], dtype="int64")

    marked = materialize(docs.select(F.col(key).alias("key"), hashed(F.col(text)).alias("fp")))
    classes = materialize(marked.groupBy("fp").agg(F.min("key").alias("first")))
    groups = components(linked_fingerprints(classes.select("fp"), distance))
    named = classes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(least, "component").select("fp", "component_id")
    return marked.join(found, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest key, with all its columns.

    Repeated rows of that document are reduced to one; rows with a null key stay
    only if nothing else in their group has a key, and then one of them does.
    """
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))
    found = near_duplicates(rows.select("__row", text), text, "__row", words, distance)
    # the smallest key of each group, then the first row that has it
    groups = rows.select("__row", F.col(key).alias("__key")).join(found, "__row")
    best = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("__key").isNull(), "__key", "__row")).alias("best")
    )
    return rows.join(best.select(F.col("best.__row").alias("__row")), "__row", "left_semi").select(*docs.columns)

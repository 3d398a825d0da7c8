"""Near-duplicate vectors by randomly rotated binary codes with error bounds.

A vector is rotated at random and kept as the signs of its coordinates and one
factor that corrects their length.  From a code and another vector follows an
unbiased estimate of the cosine together with a bound on its error; only pairs
whose estimate could reach the threshold are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.components import components, local_links
from vantage.llm.vector_search import usable
from vantage.session import materialize

#: Standard errors that an estimate may be off by; beyond it a pair is not looked at again.
ERRORS = 6.0
#: Vectors of a label that are compared in one task with as many others.
BLOCK_ROWS = 8_192
SEED = 5


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same for every task."""
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(dims, dims)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of the rotated vectors, packed, and the cosine between each vector and its code."""
    turned = vectors / np.linalg.norm(vectors, axis=1)[:, None] @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / vectors.shape[1] ** 0.5


def possible_pairs(vectors: np.ndarray, bits: np.ndarray, factors: np.ndarray, least: float) -> np.ndarray:
    """Whether the cosine of each vector and each code may be ``least`` or more."""
    dims = vectors.shape[1]
    turned = (vectors / np.linalg.norm(vectors, axis=1)[:, None] @ rotation(dims)).astype(np.float32)
    signs = np.unpackbits(bits, axis=1, count=dims).astype(np.float32) * 2 - 1
    estimates = turned @ (signs / (dims**0.5 * factors[:, None]).astype(np.float32)).T
    errors = ERRORS * np.sqrt(np.maximum(1 - factors**2, 0)) / (factors * max(1, dims - 1) ** 0.5)
    return estimates >= (least - 1e-4 - errors).astype(np.float32)[None]


def _compare(least: float):
    def compare(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        low, high = key[-2:]
        left = pdf[pdf["block"] == low]
        right = pdf[pdf["block"] == high]
        found_a, found_b, counts = [], [], {}
        if len(left) and len(right):
            x, y = (np.stack(side["v"].to_numpy()).astype(np.float64) for side in (left, right))
            nx, ny = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
            a, b = left["node"].to_numpy(), right["node"].to_numpy()
            weight_a, weight_b = left["n"].to_numpy(), right["n"].to_numpy()
            bits = np.frombuffer(b"".join(right["bits"]), np.uint8).reshape(len(right), -1)
            links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            step = max(1, 2_000_000 // len(y))
            for at in range(0, len(x), step):
                near = possible_pairs(x[at : at + step], bits, right["factor"].to_numpy(), least)
                i, j = np.nonzero(near)
                i += at
                if low == high:
                    i, j = i[a[i] < b[j]], j[a[i] < b[j]]
                for part in range(0, len(i), 500_000):
                    p, q = i[part : part + 500_000], j[part : part + 500_000]
                    real = (x[p] * y[q]).sum(axis=1) / (nx[p] * ny[q]) >= least
                    p, q = p[real], q[real]
                    np.add.at(links_a, p, weight_b[q])
                    np.add.at(links_b, q, weight_a[p])
                    u, v = local_links(a[p], b[q])
                    found_a.append(u)
                    found_b.append(v)
            for nodes, links in ((a, links_a), (b, links_b)):
                for node, n in zip(nodes[links > 0].tolist(), links[links > 0].tolist()):
                    counts[node] = counts.get(node, 0) + n
        u, v = local_links(np.concatenate(found_a), np.concatenate(found_b)) if found_a else (np.zeros(0, np.int64),) * 2
        return pd.DataFrame({
            "a": np.concatenate([u, np.fromiter(counts, np.int64, len(counts))]),
            "b": np.concatenate([v, np.fromiter(counts, np.int64, len(counts))]),
            "n": np.concatenate([np.zeros(len(u), np.int64), np.fromiter(counts.values(), np.int64, len(counts))]),
        })

    return compare


def near_duplicates(rows: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of ``least`` or more.

    Returns for each row ``key``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest key that links reach) and ``kept`` (whether
    that is the row's own).  Rows without a label and vectors that are null or
    zero, or hold null or non-finite components, link with nothing, nor do
    vectors of different lengths.  Equal vectors are compared once and counted
    as often as they occur.

    Within a label all blocks meet all blocks, so the work grows with the
    square of a label's distinct vectors, while what leaves a task does not.
    """
    numbered = materialize(
        rows.select(F.col(key).alias("key"), F.col(vector).alias("v"), F.col(label).alias("label")).withColumn(
            "usable", usable(F.col("v")) & F.col("label").isNotNull()
        )
    )
    same = numbered.where("usable").groupBy("label", "v").agg(F.count("*").alias("n"), F.min("key").alias("first"))
    distinct = same.withColumn("node", F.monotonically_increasing_id())
    kind = distinct.schema["v"].dataType.simpleString()
    label_kind = distinct.schema["label"].dataType.simpleString()
    key_kind = distinct.schema["first"].dataType.simpleString()

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, some in pdf.groupby(pdf["v"].map(len)):
                bits, factors = encode(np.stack(some["v"].to_numpy()).astype(np.float64))
                yield some.assign(bits=[b.tobytes() for b in bits], factor=factors)

    codes = materialize(
        distinct.mapInPandas(
            coded, f"label {label_kind}, v {kind}, n long, first {key_kind}, node long, bits binary, factor double"
        )
    )
    sizes = codes.groupBy("label", F.size("v").alias("dims")).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = (
        codes.withColumn("dims", F.size("v"))
        .join(sizes, ["label", "dims"])
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("label", "dims", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "n", "v", "bits", "factor")
    )
    found = materialize(
        placed.groupBy("label", "dims", "low", "high").applyInPandas(_compare(least), "a long, b long, n long")
    )
    links = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    groups = components(found.where("a <> b").select("a", "b"))
    named = (
        codes.select("label", "v", "n", "first", "node")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    told = named.join(smallest, "component").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), "component_id"
    )
    linked = numbered.where("usable").join(told, ["label", "v"]).select("key", "links", "component_id")
    alone = numbered.where("not usable").select("key", F.lit(0).cast("long").alias("links"), F.col("key").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("key").alias(key), F.col("links").alias("n_links"), "component_id",
        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"),
    )

"""Collocations: phrases that occur more often than their parts would make them.

Words are ranked by frequency and get their ranks as ids.  Neighbouring ids are
pairs, and pairs are counted in *tiles*: tile ``(a, b)`` holds the pairs whose
ids leave ``a`` and ``b`` when divided by the number of tiles in a row, so every
tile has a like share of frequent and rare words.  The frequent corner of a tile
is counted by direct address in a dense array, the rest as sorted coordinates.

Pairs that are frequent enough are then ranked and get ids themselves, and the
same step on neighbouring pair ids counts phrases of three words, and so on:
a phrase can only be frequent if both phrases one word shorter are.

The corpus is kept as blocks of ids.  A block sends each of its pairs to the
pair's tile once, with a count, and gets back the ids of the frequent ones, so
no table of words or phrases has to fit into one place.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.numbering import number
from vantage.llm.wordstream import byte_table, pieces
from vantage.session import discard, materialize

#: Words of a block, over all its languages.
BLOCK = 1 << 19
#: Tiles in a row at least, and pairs in a tile on average at most.
ROW, TILE = 16, 1 << 24
#: Ids within a tile that are counted by direct address, on either side.
DENSE = 1024
#: Texts of a language gathered before they are split into words, in bytes.
GATHERED = 1 << 20

#: Punctuation and line ends part pieces, blanks part words; a piece's end becomes a word of its own.
_TEXT = byte_table({b".,;:!?\n\x0b\x0c\r": b".", b"\t": b" "})
END = b"."


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from -1 in as many bytes as the largest needs, all first bytes before all second ones."""
    above = values.astype(np.int64) + 1
    width = max(1, -(-int(above.max(initial=0)).bit_length() // 8))
    return bytes([width]) + above.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def packed_length(block: bytes) -> int:
    return (len(block) - 1) // block[0]


def unpack(block: bytes) -> np.ndarray:
    values = np.zeros((packed_length(block), 8), np.uint8)
    values[:, : block[0]] = np.frombuffer(block, np.uint8, offset=1).reshape(block[0], -1).T
    return values.view(np.int64).ravel() - 1


def _joined(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(unpack(x.as_py()) for x in column)])


def _distinct(left: np.ndarray, right: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once, sorted, with the sum of its counts."""
    rights, place = np.unique(right, return_inverse=True)
    code = left * max(1, len(rights)) + place
    if n is None:
        code, total = np.unique(code, return_counts=True)
    else:
        order = np.argsort(code, kind="stable")
        code = code[order]
        firsts = np.flatnonzero(np.diff(code, prepend=-1))
        code, total = code[firsts], np.add.reduceat(n[order], firsts) if len(firsts) else n
    return code // max(1, len(rights)), rights[code % max(1, len(rights))], total


def _blocks(docs: DataFrame) -> DataFrame:
    """The corpus as blocks: each language's distinct words, and the text as numbers of words in that list.

    ``docs`` has ``lang`` and binary ``text``.  Ends of pieces are -1.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        seen: dict[str, defaultdict] = {}
        ids: dict[str, list[np.ndarray]] = defaultdict(list)
        waiting: dict[str, list[bytes]] = defaultdict(list)
        waits: dict[str, int] = defaultdict(int)

        def take(lang: str) -> int:
            """Split what waits of a language; texts stand apart by ends."""
            if lang not in seen:
                seen[lang] = defaultdict(None, {END: 0})
                seen[lang].default_factory = seen[lang].__len__
            taken = 0
            for piece in pieces(END.join([b"", *waiting.pop(lang, []), b""]).translate(_TEXT)):
                words = piece.replace(END, b" . ").split()
                ids[lang].append(np.fromiter(map(seen[lang].__getitem__, words), np.int32, len(words)) - np.int32(1))
                taken += len(words)
            waits.pop(lang, None)
            return taken

        def done() -> Iterator[pa.RecordBatch]:
            for lang in list(waiting):
                take(lang)
            for lang, parts in ids.items():
                found = np.concatenate(parts)
                words = [w.decode("utf-8", "replace") for w in seen[lang]][1:]
                counts = np.bincount(found[found >= 0], minlength=len(words))
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang], "block": pa.array([block], pa.int64()), "ids": [pack(found)],
                    "words": pa.array([words], pa.list_(pa.string())), "counts": pa.array([counts], pa.list_(pa.int64())),
                })

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = text.as_py()
                if not value:
                    continue
                waiting[lang].append(value)
                waits[lang] += len(value)
                if waits[lang] >= GATHERED:
                    size += take(lang)
            if size + sum(waits.values()) // 4 >= BLOCK:
                yield from done()
                block, size = block + 1, 0
                seen, ids = {}, defaultdict(list)
        yield from done()

    return docs.mapInArrow(split, "lang string, block long, ids binary, words array<string>, counts array<long>")


def _renamed(blocks: DataFrame, ranks: DataFrame) -> DataFrame:
    """Blocks with each word's number replaced by its id, -1 for words without one.

    ``ranks`` has ``lang, block, place, id`` for the words of each block that have an id.
    """

    def renamed(block: pa.Table, found: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({"lang": pa.array([], pa.string()), "block": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())})
        old = unpack(block["ids"][0].as_py())
        new = np.full(max(old.max(initial=-1) + 2, 1), -1, np.int64)  # the last place stands for ends
        new[found["place"].to_numpy()] = found["id"].to_numpy()
        return pa.table({"lang": block["lang"], "block": block["block"], "ids": [pack(new[old])]})

    return (
        blocks.select("lang", "block", "ids").groupBy("lang", "block")
        .cogroup(ranks.toDF(*ranks.columns).groupBy("lang", "block"))
        .applyInArrow(renamed, "lang string, block long, ids binary")
    )


def _sent(blocks: DataFrame, row: int) -> DataFrame:
    """The pairs of each block for each tile, with their counts; ids are those within the tile."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, block, ids in zip(*(batch.column(i) for i in range(3))):
                at = unpack(ids.as_py())
                both = np.flatnonzero((at[:-1] >= 0) & (at[1:] >= 0))
                known, place = np.unique(at, return_inverse=True)
                left, right, n = _distinct(place[both], at[both + 1])
                left = known[left]
                tile = left % row * row + right % row
                order = np.argsort(tile, kind="stable")
                tiles, firsts = np.unique(tile[order], return_index=True)
                cut = lambda values: [pack(x) for x in np.split(values[order], firsts[1:])] if len(tiles) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(tiles), pa.string()), pa.array(tiles), pa.array([block.as_py()] * len(tiles), pa.int64()),
                     *(pa.array(cut(x), pa.binary()) for x in (left // row, right // row, n))],
                    ["lang", "tile", "block", "lefts", "rights", "n"],
                )

    return blocks.mapInArrow(sent, "lang string, tile long, block long, lefts binary, rights binary, n binary")


def count_tile(left: np.ndarray, right: np.ndarray, n: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of a tile that occur ``least`` times or more, the most frequent first."""
    corner = (left < DENSE) & (right < DENSE)
    dense = np.bincount(left[corner] * DENSE + right[corner], weights=n[corner], minlength=DENSE * DENSE).astype(np.int64)
    often = np.flatnonzero(dense >= least)
    sparse = _distinct(left[~corner], right[~corner], n[~corner])
    more = sparse[2] >= least
    left, right, n = (np.concatenate(x) for x in zip((often // DENSE, often % DENSE, dense[often]), (x[more] for x in sparse)))
    order = np.lexsort((right, left, -n))
    return left[order], right[order], n[order]


def _counted(sent: DataFrame, row: int, least: int) -> DataFrame:
    """Frequent pairs of each tile with new ids (``block`` is NULL), and what each block has of them.

    A pair's id is its rank in its tile, spread over all tiles, so ids follow the
    frequencies and no two tiles give the same one.
    """

    def counted(key: tuple, found: pa.Table) -> pa.Table:
        tile = key[1].as_py()
        left, right, n = (_joined(found[c]) for c in ("lefts", "rights", "n"))
        often = count_tile(left, right, n, least)
        ids = np.arange(len(often[0])) * row * row + tile
        whole = lambda l, r: (pack(l * row + tile // row), pack(r * row + tile % row))
        out = [(None, *whole(*often[:2]), pack(ids), pack(often[2]))] if len(ids) else []
        if out:
            width = int(max(right.max(), 0)) + 1
            codes = often[0] * width + often[1]
            order = np.argsort(codes)
            sorted_codes = codes[order]
            ends = np.cumsum([packed_length(x.as_py()) for x in found["n"]])
            for block, l, r in zip(found["block"], np.split(left, ends[:-1]), np.split(right, ends[:-1])):
                mine = l * width + r
                at = np.minimum(np.searchsorted(sorted_codes, mine), len(codes) - 1)
                hit = sorted_codes[at] == mine
                if hit.any():
                    out.append((block.as_py(), *whole(l[hit], r[hit]), pack(ids[order[at[hit]]]), None))
        columns = list(zip(*out)) or [[]] * 5
        return pa.table({
            "lang": pa.array([key[0].as_py()] * len(out), pa.string()), "block": pa.array(columns[0], pa.int64()),
            **{c: pa.array(x, pa.binary()) for c, x in zip(("lefts", "rights", "ids", "n"), columns[1:])},
        })

    return sent.groupBy("lang", "tile").applyInArrow(counted, "lang string, block long, lefts binary, rights binary, ids binary, n binary")


def _paired(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks whose ids are those of the frequent pairs that begin at each place, -1 elsewhere."""

    def paired(block: pa.Table, found: pa.Table) -> pa.Table:
        if not block.num_rows or not found.num_rows:
            return pa.table({"lang": pa.array([], pa.string()), "block": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())})
        at = unpack(block["ids"][0].as_py())
        known, place = np.unique(at, return_inverse=True)
        left, right, ids = (_joined(found[c]) for c in ("lefts", "rights", "ids"))
        codes = np.searchsorted(known, left) * len(known) + np.searchsorted(known, right)
        order = np.argsort(codes)
        mine = place[:-1] * len(known) + place[1:]
        hit = np.minimum(np.searchsorted(codes[order], mine), len(codes) - 1)
        new = np.where(codes[order][hit] == mine, ids[order][hit], -1)
        return pa.table({"lang": block["lang"], "block": block["block"], "ids": [pack(new)]})

    return (
        blocks.groupBy("lang", "block").cogroup(answers.groupBy("lang", "block"))
        .applyInArrow(paired, "lang string, block long, ids binary")
    )


def _table(counted: DataFrame) -> DataFrame:
    """``lang, left, right, id, a``: a row for each frequent pair."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                columns = [pa.array(unpack(batch.column(c)[i].as_py())) for c in range(1, 5)]
                lang = pa.array([batch.column(0)[i].as_py()] * len(columns[0]), pa.string())
                yield pa.RecordBatch.from_arrays([lang, *columns], ["lang", "left", "right", "id", "a"])

    return (
        counted.where("block is null").select("lang", "lefts", "rights", "ids", "n")
        .mapInArrow(rows, "lang string, left long, right long, id long, a long")
    )


def phrases(docs: DataFrame, least: int, longest: int = 4, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words that occurs ``least`` times, and the words of each language.

    Returns ``lang, phrase, words, a`` and ``lang, n``.  Phrases stand within
    pieces that punctuation or line ends part; overlapping occurrences all
    count.  A missing language is ``und``; null and empty texts have no words.
    """
    corpus = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    blocks = materialize(_blocks(corpus))
    words = blocks.select("lang", "block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "of")).select(
        "lang", "block", "place", F.col("of.words").alias("phrase"), F.col("of.counts").alias("count")
    )
    counts = words.groupBy("lang", "phrase").agg(F.sum("count").alias("a"))
    totals = materialize(blocks.select("lang", F.explode("counts").alias("count")).groupBy("lang").agg(F.sum("count").alias("n")))
    known = materialize(number(counts.where(F.col("a") >= least), ["lang"], [F.col("a").desc(), F.col("phrase")], "id"))
    ranked = words.join(known.select("lang", "phrase", "id"), ["lang", "phrase"]).select("lang", "block", "place", "id")
    coded = materialize(_renamed(blocks, ranked))
    row = max(ROW, math.ceil(math.sqrt((totals.agg(F.sum("n")).first()[0] or 0) / TILE)))
    known = known.select("lang", "id", "phrase", "a")
    found = [known.withColumn("words", F.lit(1))]
    discard(blocks)
    for size in range(2, longest + 1):
        counted = materialize(_counted(_sent(coded, row), row, least))
        left, right = (known.select("lang", F.col("id").alias(side), F.col("phrase").alias(f"{side}_phrase")) for side in ("left", "right"))
        joined = _table(counted).join(left, ["lang", "left"]).join(right, ["lang", "right"])
        phrase = F.concat_ws(" ", "left_phrase", F.substring_index("right_phrase", " ", -1))
        known = materialize(joined.select("lang", "id", phrase.alias("phrase"), "a"))
        found.append(known.withColumn("words", F.lit(size)))
        if size < longest:
            before, coded = coded, materialize(_paired(coded, counted.where("block is not null").drop("n")))
            discard(before)
        discard(counted)
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole.select("lang", "phrase", "words", "a"), totals


def _slice(first: Column, count: Column) -> Column:
    return F.array_join(F.slice("parts", first, count), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how often their parts stand together.

    A phrase of ``a`` occurrences whose parts occur ``l`` and ``r`` times scores
    two million times ``a / (l + r)``, rounded down, for the cut that makes it
    least.  Phrases are left out if one longer frequent phrase covers
    ``covered`` percent of them.  Returns ``lang, rank, phrase, a, l, r, n,
    score``, where ``n`` counts the language's words; ties go to the more
    frequent phrase, then by the phrase's bytes.
    """
    every, totals = phrases(docs, least, longest, text, lang)
    split = every.where("words > 1").withColumn("parts", F.split("phrase", " "))
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "words", "a", "k",
        _slice(F.lit(1), F.col("k")).alias("head"), _slice(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"),
    )
    part = lambda name, n: every.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    scored = (
        cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
        .withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    spans = split.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = (
        spans.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
        .select("lang", _slice(F.col("at"), F.col("size")).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * covered)
    )
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

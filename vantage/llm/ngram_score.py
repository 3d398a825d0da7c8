"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

Word and word-pair counts sit in a Bloom filter: a count is rounded down to a
power of :data:`BASE`, and its exponent is stored as a series of marks.  Asking
for one mark after the other until one is missing gives the count back.  A
word's probability mixes its share of all words with its share of those that
followed the word before it.

The filter is cut into segments by the n-grams' hashes.  Each is as large as its
n-grams need, so none is left out, and no task holds more than one segment:
texts send their n-grams to the segments and get the counts back, packed as one
block of numbers for each piece of text and segment.

Probabilities are over the words of the learning texts and one more outcome, an
unknown word, as in the add-one-half baseline that the score can be held against.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.session import materialize

#: Counts are stored to this ratio; an exponent is written as tens and units of STRIDE.
BASE, STRIDE = 1.1, 12
#: Weight of the word before in a word's probability.
PAIR_WEIGHT = 0.4
#: Bits of the filter for each mark at least, and bits set for each; they keep wrong answers under one in a hundred.
MARK_BITS, HASHES = 12, 4
#: Bits of a segment's filter at least; with few n-grams wrong answers are rarer still.
LEAST_BITS = 2**22
#: Segments at least, and characters of text for each segment at most.
SEGMENTS, SEGMENT_CHARACTERS = 64, 2**25
#: Characters of text whose n-grams are sent together, and those that are hashed at once.
SENT, HASHED = 6_000_000, 2_000_000
#: Bits of a pair's hash beyond those that choose its segment; few of a segment's pairs then share one.
PAIR_BITS = 34

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _A
    return (x ^ (x >> np.uint64(29))) * _B


_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)

#: Hash of the end of a text, as a word of no bytes.
END = np.uint64(0)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word and for the end of each text, and the number of them in each text.

    Words are what stands between blanks, in lower case by ASCII rules.  A
    word's hash is the sum of hashes of its bytes at their places in it, so all
    words are done at once.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    line = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    blank = _BLANK[line]
    starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    begins = np.cumsum([1, *(len(p) + 1 for p in parts)])
    counts = np.diff(np.searchsorted(starts, begins)) + 1
    hashes = np.full(int(counts.sum()), END)
    if len(starts):
        inside = np.flatnonzero(~blank)
        word = np.cumsum(~blank[1:] & blank[:-1])[inside - 1] - 1
        place = inside - starts[word]
        bytes_hashed = _mix(_LOWER[line[inside]] + np.uint64(256) * (place.astype(np.uint64) + np.uint64(1)))
        owner = np.repeat(np.arange(len(parts)), counts - 1)
        firsts = np.flatnonzero(place == 0)
        hashes[np.arange(len(starts)) + owner] = np.add.reduceat(bytes_hashed, firsts)
    return hashes, counts


def pair_hashes(hashes: np.ndarray, counts: np.ndarray, bits: int = 48) -> tuple[np.ndarray, np.ndarray]:
    """The hash before each one, and a hash of both together in ``bits`` bits; texts begin after an end."""
    before = np.roll(hashes, 1)
    before[np.cumsum(counts) - counts] = END
    dropped = np.uint64(64 - bits)
    return before, _mix(before * _A + hashes) >> dropped << dropped


def pair_bits(segments: int) -> int:
    """Bits of a pair's hash, which grow with the segments, so that the share of pairs with a common one does not."""
    return min(64, PAIR_BITS + segments.bit_length() - 1)


def exponent(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(counts, 1)) / math.log(BASE) + 1e-9).astype(np.int64)


def _marks(hashes: np.ndarray, kind: int, number: int, size: int) -> Iterator[np.ndarray]:
    """The bits of a mark in a filter of ``size`` bits, one after the other."""
    inside = np.uint64(size - 1)
    mark = _mix(hashes ^ np.uint64((2 * number + kind + 1) * 0x9E3779B9))
    step = (mark >> np.uint64(32)) | np.uint64(1)
    for _ in range(HASHES):
        yield mark & inside
        mark = mark + step


def make_filter(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The packed bits of a filter that holds all n-grams with these counts."""
    level = exponent(counts)
    marks = int((level // STRIDE + level % STRIDE + 1).sum())
    size = 1 << math.ceil(math.log2(max(LEAST_BITS, MARK_BITS * marks)))
    bits = np.zeros(size, bool)
    for kind, most in ((0, level // STRIDE), (1, level % STRIDE)):
        for number in range(kind, int(most.max(initial=-1)) + 1):
            for at in _marks(hashes[most >= number], kind, number, size):
                bits[at] = True
    return np.packbits(bits, bitorder="little")


def _having(bits: np.ndarray, hashes: np.ndarray, asked: np.ndarray, kind: int, number: int) -> np.ndarray:
    """Those of the ``asked`` places whose n-gram has a mark."""
    mine, left = hashes[asked], np.arange(len(asked))
    for i in range(HASHES):  # most that lack a mark lack its first bit
        at = next(x for j, x in enumerate(_marks(mine[left], kind, number, 8 * len(bits))) if j == i)
        left = left[(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0]
    return asked[left]


def stored_levels(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Exponent of each n-gram's count, -1 if it is not in the filter."""
    level = np.full(len(hashes), -1, np.int16)
    asked = np.arange(len(hashes))
    number = 0
    while len(asked):
        asked = _having(bits, hashes, asked, 0, number)
        level[asked] = number * STRIDE
        number += 1
    asked = np.flatnonzero(level >= 0)
    for number in range(1, STRIDE):
        asked = _having(bits, hashes, asked, 1, number)
        level[asked] += 1
    return level


def level_counts(level: np.ndarray) -> np.ndarray:
    """The middle of the counts that are stored as each exponent, 0 for -1."""
    level = level.astype(np.float64)
    low, high = np.ceil(BASE**level - 1e-6), np.ceil(BASE ** (level + 1.0) - 1e-6) - 1
    return np.where(level >= 0, (low + np.maximum(low, high)) / 2, 0.0)


@dataclass
class Totals:
    """What smoothing needs to know of the learning texts: words, distinct words, and words seen once."""

    tokens: int
    words: int
    singles: int

    def single(self, count: np.ndarray) -> np.ndarray:
        """Probability of a word by its count alone; words seen once tell how often new ones come."""
        new = (self.singles + 0.5) / (self.tokens + 1)
        return np.where(count > 0, (1 - new) * count / max(1, self.tokens), new)

    def score(self, mine: np.ndarray, context: np.ndarray, together: np.ndarray) -> np.ndarray:
        """log10 of words' probabilities by the counts of each, of the one before, and of both together."""
        single = self.single(mine)
        together = np.minimum(together, np.minimum(mine, context))
        # after a known word, those that followed it have PAIR_WEIGHT among them; an unknown word never did
        share = np.where(context > 0, together / np.maximum(context, 1), single)
        return np.log10((1 - PAIR_WEIGHT) * single + PAIR_WEIGHT * share)

    def base(self, count: np.ndarray) -> np.ndarray:
        """log10 of words' probabilities by exact counts with one half added."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed texts, about SENT characters at a time, with the numbers of the first and the next text."""
    at = 0
    while at < len(texts):
        begin, sent, parts = at, 0, []
        while at < len(texts) and sent < SENT:
            first, length = at, 0
            while at < len(texts) and length < HASHED:
                length += len(texts[at] or "")
                at += 1
            sent += length
            parts.append(word_hashes(texts[first:at]))
        yield begin, at, *(np.concatenate(x) for x in zip(*parts))


def _cuts(hashes: np.ndarray, segments: int) -> np.ndarray:
    """Where each segment begins in sorted hashes; their first bits choose it."""
    firsts = np.arange(1, segments, dtype=np.uint64) << np.uint64(65 - segments.bit_length())
    return np.concatenate([[0], np.searchsorted(hashes, firsts), [len(hashes)]])


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with all their first bytes before all second ones; none take no bytes."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(planes) if planes else b""


def _unpacked(block: bytes, kind: type) -> np.ndarray:
    planes = zstandard.ZstdDecompressor().decompress(block) if block else b""
    planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes by their distances."""
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _dealt(values: np.ndarray, cuts: np.ndarray, pack=_packed) -> list[bytes]:
    return [pack(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def _joined(blocks: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpacked(b, kind) for b in blocks)])


def _joined_hashes(blocks: pd.Series | list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(np.cumsum(_unpacked(b, np.uint64)) for b in blocks)])


def _added(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once, with the sum of its counts."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    firsts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
    return hashes[firsts], np.add.reduceat(counts[order].astype(np.int64), firsts) if len(firsts) else np.zeros(0, np.int64)


def learn(docs: DataFrame, text: str, segments: int) -> DataFrame:
    """The filter of all words and word pairs of ``docs``, a row for each segment that has any.

    ``bits`` is the segment's part of the filter; ``words`` and ``counts`` are
    its words' hashes and exact counts, with their sums ``tokens`` and
    ``singles``.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, _, hashes, counts in _chunks(pdf["text"].tolist()):
                found: dict[str, object] = {"segment": np.arange(segments)}
                for name, some in (("words", hashes), ("pairs", pair_hashes(hashes, counts, pair_bits(segments))[1])):
                    each, n = np.unique(some, return_counts=True)
                    cuts = _cuts(each, segments)
                    found |= {name: _dealt(each, cuts, _packed_hashes), f"n_{name}": _dealt(n.astype(np.uint32), cuts)}
                rows = pd.DataFrame(found)
                yield rows[(rows["words"].str.len() > 0) | (rows["pairs"].str.len() > 0)]

    def built(pdf: pd.DataFrame) -> pd.DataFrame:
        words, n = _added(_joined_hashes(pdf["words"]), _joined(pdf["n_words"], np.uint32))
        pairs, m = _added(_joined_hashes(pdf["pairs"]), _joined(pdf["n_pairs"], np.uint32))
        bits = make_filter(np.concatenate([words, pairs]), np.concatenate([n, m]))
        return pd.DataFrame({
            "segment": pdf["segment"].iloc[:1], "bits": [bits.tobytes()], "words": [_packed_hashes(words)], "counts": [_packed(n)],
            "tokens": [int(n.sum())], "n_words": [len(n)], "singles": [int((n == 1).sum())],
        })

    return (
        docs.select(F.col(text).alias("text"))
        .mapInPandas(counted, "segment int, words binary, n_words binary, pairs binary, n_pairs binary")
        .groupBy("segment")
        .applyInPandas(built, "segment int, bits binary, words binary, counts binary, tokens long, n_words long, singles long")
    )


#: Columns of what pieces of text send to the segments and get back.
PIECES = (
    "segment int, words binary, pairs binary, piece long, place binary, "
    "keys array<string>, held_out array<boolean>, n_tokens array<long>"
)


def _ask(docs: DataFrame, segments: int) -> DataFrame:
    """The n-grams of each piece of ``docs``, a row for each segment, and a row with the piece's layout.

    Layouts have segments below 0, a few for all pieces, and no ``pairs``.
    """

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        piece = TaskContext.get().partitionId() << 32
        for pdf in batches:
            for begin, end, hashes, counts in _chunks(pdf["text"].tolist()):
                words, place = np.unique(hashes, return_inverse=True)
                pairs = np.unique(pair_hashes(hashes, counts, pair_bits(segments))[1])
                rows = pd.DataFrame({
                    "segment": np.arange(segments),
                    "words": _dealt(words, _cuts(words, segments), _packed_hashes),
                    "pairs": _dealt(pairs, _cuts(pairs, segments), _packed_hashes),
                })
                rows = rows[(rows["words"].str.len() > 0) | (rows["pairs"].str.len() > 0)]
                yield rows.assign(piece=piece, place=None, keys=None, held_out=None, n_tokens=None)
                yield pd.DataFrame({
                    "segment": [-1 - (piece + (piece >> 32)) % segments], "words": [_packed_hashes(words)], "pairs": [None], "piece": [piece],
                    "place": [_packed(place.astype(np.uint32))], "keys": [pdf["key"].iloc[begin:end].tolist()],
                    "held_out": [pdf["held_out"].iloc[begin:end].tolist()], "n_tokens": [counts],
                })
                piece += 1

    return docs.mapInPandas(asked, PIECES)


def _answer(asked: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """Stored exponents of the n-grams that the texts ask one segment for, and exact counts of the words.

    Layouts pass as they are.
    """
    if asked.empty or asked["segment"].iloc[0] < 0:
        return asked.assign(exact=None)
    found = asked.copy()
    for name in ("words", "pairs"):
        each = [np.cumsum(_unpacked(b, np.uint64)) for b in asked[name]]
        hashes = np.concatenate(each)
        ends = np.cumsum([0, *map(len, each)])
        levels = np.full(len(hashes), -1, np.int16)
        if len(model):
            levels = stored_levels(np.frombuffer(model["bits"].iloc[0], np.uint8), hashes)
        found[name] = _dealt(levels, ends)
        if name == "words":
            exact = np.zeros(len(hashes), np.int64)
            known = _joined_hashes(model["words"])
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                exact = np.where(known[at] == hashes, _joined(model["counts"], np.int64)[at], 0)
            found["exact"] = _dealt(exact, ends)
    return found


def score(docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every document with a model of those that are not ``held_out``.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (those that the learning texts hold), ``train_tokens``, ``base_score`` (from
    exact word counts with one half added) and ``score``, both log10
    probabilities of the whole text.  Null and empty texts are a single end.
    Rows may repeat and keys may be null.  If nothing is left to learn from, all
    tokens are unknown.
    """
    source = docs.select(
        F.col(key).cast("string").alias("key"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    characters = source.agg(F.sum(F.length("text"))).first()[0] or 0
    segments = max(SEGMENTS, 1 << math.ceil(math.log2(max(1, characters / SEGMENT_CHARACTERS))))
    model = materialize(learn(source.where("not held_out"), "text", segments))
    totals = Totals(*(int(x or 0) for x in model.agg(F.sum("tokens"), F.sum("n_words"), F.sum("singles")).first()))

    def scored(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("segment")  # the layout, then the answers in the order of the sorted hashes
        piece, answers = rows.iloc[0], rows.iloc[1:]
        place, counts = _unpacked(piece["place"], np.uint32), np.asarray(piece["n_tokens"], np.int64)
        hashes = _joined_hashes([piece["words"]])[place]
        starts = np.cumsum(counts) - counts
        own = level_counts(_joined(answers["words"], np.int16))
        exact = _joined(answers["exact"], np.int64)[place]
        mine = own[place]
        # the word before is a word of the same text or an end, whose hash is the smallest
        context = np.roll(mine, 1)
        context[starts] = own[0]
        pair = np.unique(pair_hashes(hashes, counts, pair_bits(segments))[1], return_inverse=True)[1]
        together = level_counts(_joined(answers["pairs"], np.int16))[pair]
        return pd.DataFrame({
            "key": piece["keys"], "held_out": piece["held_out"], "n_tokens": counts,
            "n_known": np.add.reduceat((exact > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(totals.base(exact), starts),
            "score": np.add.reduceat(totals.score(mine, context, together), starts),
        })

    found = (
        _ask(source, segments).groupBy("segment")
        .cogroup(model.select("segment", "bits", "words", "counts").groupBy("segment"))
        .applyInPandas(_answer, f"{PIECES}, exact binary")
        .groupBy("piece")
        .applyInPandas(scored, "key string, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    )
    return found.select(
        F.col("key").cast(docs.select(key).schema[0].dataType).alias(key),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )

"""Sharding, importance resampling and collocations against plain re-statements on small odd rows.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vantage.llm import collocations, numbering, resampling, sharding, wordstream


def odd_documents(spark, texts, langs=("en", None, "de")):
    """Rows with nulls, copies and columns named like those that the operations return."""
    rows = [(i, t, langs[i % len(langs)], 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, shard int, phrase string").repartition(3)


def plain_jump(key, shards):
    """The published algorithm, one key at a time."""
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2.0**31 / ((key >> 33) + 1)))
    return b


def test_jump_matches_the_published_algorithm():
    keys = np.array([0, 1, 2**64 - 1, *(random.Random(1).getrandbits(64) for _ in range(300))], np.uint64)
    for shards in (1, 2, 16, 17, 1000):
        assert sharding.jump(keys, shards).tolist() == [plain_jump(int(k), shards) for k in keys]


def test_an_added_shard_only_takes_rows(spark):
    ids = spark.range(5000).select(F.col("id").alias("doc_id"))
    rows = ids.select(sharding.shard_of(F.col("doc_id"), 16).alias("a"), sharding.shard_of(F.col("doc_id"), 17).alias("b")).collect()
    assert all(r.a == r.b or r.b == 16 for r in rows)
    assert 150 < sum(r.b == 16 for r in rows) < 450
    assert max(Counter(r.a for r in rows).values()) < 400


def test_slots_are_gapless_with_null_and_repeated_keys(spark):
    keys = [None] * 40 + [5] * 300 + list(range(200))
    df = spark.createDataFrame([(k, -1, "s") for k in keys], "doc_id long, slot long, text string").repartition(5)
    rows = sharding.place(df, "doc_id", 4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(keys)
    by_shard, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        by_shard[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert all(len(s) == 1 for s in shards.values())
    assert sharding.place(df.limit(0), "doc_id", 4).count() == 0


def test_slots_do_not_depend_on_the_cut(spark):
    df = spark.range(500).select(F.col("id").alias("doc_id"))
    first, second = (sharding.place(df.repartition(n), "doc_id", 4).collect() for n in (2, 7))
    assert sorted(first) == sorted(second)


def test_shards_are_written_in_slot_order(spark, scratch):
    df = spark.range(300).select(F.col("id").alias("doc_id"))
    sharding.write(df, "doc_id", 3, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(tuple, back.select("doc_id", "slot", "shard").collect())) == sorted(
        map(tuple, sharding.place(df, "doc_id", 3).select("doc_id", "slot", "shard").collect())
    )


def test_numbers_without_groups_follow_the_order(spark):
    df = spark.createDataFrame([(v,) for v in [3, 1, None, 2, 3]], "v int").repartition(4)
    rows = numbering.number(df, [], [F.col("v").desc()], "at").collect()
    assert [r.v for r in sorted(rows, key=lambda r: r["at"])] == [3, 3, 2, 1, None]


def test_pieces_of_a_text_hold_all_of_it(monkeypatch):
    monkeypatch.setattr(wordstream, "PIECE", 5)
    for text in (b"", b"one", b"a bb ccc  dddddddddddd e f", b"x" * 40):
        parts = list(wordstream.pieces(text))
        assert b"".join(parts) == text
        assert [w for p in parts for w in p.split()] == text.split()


RESAMPLED = [None, "", "  .. ", "Wort", "Äpfel, Birnen; 3 äpfel", "a_b\x7fc", "the THE the " * 900, *("common words here %d " % i * 12 for i in range(60))]


def plain_words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def test_resampling_matches_plain_sums(spark):
    target = ["rare words of the target", None, "the target 3"]
    docs = odd_documents(spark, RESAMPLED)
    weighed = resampling.weigh(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    got = {r.doc_id: r for r in resampling.draw(weighed, percent=10, least_words=20, seed=2024).collect()}
    buckets = lambda texts: Counter(zlib.crc32(w.encode()) % 10000 for t in texts for w in plain_words(t))
    s, t = buckets(RESAMPLED), buckets(target)
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    expected = {}
    for i, text in enumerate(RESAMPLED):
        words = plain_words(text)
        weight = sum(gain(zlib.crc32(w.encode()) % 10000) for w in words) // max(1, len(words))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    assert {i: (r.n_features, r.weight, r.score) for i, r in got.items()} == expected
    long_enough = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    drawn = long_enough[: 10 * len(long_enough) // 100]
    assert len(drawn) == 6
    assert {i: r.rank for i, r in got.items() if r.rank} == {i: n + 1 for n, i in enumerate(drawn)}


def test_bit_planes_give_exact_sums():
    rng = np.random.default_rng(3)
    gains, counts = rng.integers(-9000, 9000, resampling.BUCKETS), rng.integers(0, 70000, resampling.BUCKETS)
    assert resampling.Gains(gains).total(counts) == int((gains * counts).sum())
    assert resampling.Gains(gains * 0).total(counts) == 0


def test_resampling_of_empty_tables(spark):
    docs = odd_documents(spark, ["some words"])
    none = docs.limit(0)
    assert resampling.draw(resampling.weigh(none, docs), 10, 20, 1).count() == 0
    row = resampling.draw(resampling.weigh(docs, none), 10, 20, 1).first()
    assert (row.n_features, row["rank"]) == (2, None)


def plain_collocations(rows, least, covered, top):
    """Counts of all phrases by plain loops."""
    found, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                found[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        longer = Counter()
        for p in candidates:
            for inner in {p[i : i + size] for size in range(2, len(p)) for i in range(len(p) - size + 1)}:
                longer[inner] = max(longer[inner], f[p])
        scored = []
        for p in candidates:
            if not longer[p] or 100 * longer[p] < covered * f[p]:
                score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("dense, block, row", [(1024, 1 << 20, 16), (2, 200, 3)])
def test_collocations_match_plain_counts(spark, monkeypatch, dense, block, row):
    # small tiles, blocks and corners take the same rows through the other branches
    monkeypatch.setattr(collocations, "DENSE", dense)
    monkeypatch.setattr(collocations, "BLOCK", block)
    monkeypatch.setattr(collocations, "ROW", row)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(12)] + ["Ärger", "the", "THE", "\x85", "a b", "zz"]
    texts = [
        " ".join(rng.choices(vocabulary, range(18, 0, -1), k=rng.randrange(60))).replace("w3", rng.choice(["w3", "w3,", "w3\n"])) for _ in range(120)
    ]
    texts += [None, "", " . ", "once upon a time there was"] * 3 + ["once upon a time"] * 20 + ["so so so so so so so"] * 9
    rows = [(t, ("en", None, "de")[i % 3]) for i, t in enumerate(texts)]
    got = collocations.collocations(odd_documents(spark, texts), least=8, top=50)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 8, 80, 50)


def test_packed_numbers_come_back():
    for values in ([], [-1], [0, -1, 254, 255, 256], [2**40, 3], [-1, 2**62]):
        block = collocations.pack(np.array(values, np.int64))
        assert collocations.unpack(block).tolist() == values and collocations.packed_length(block) == len(values)


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(odd_documents(spark, ["a b"]).limit(0)).count() == 0
    assert collocations.collocations(odd_documents(spark, [None, "a b"])).count() == 0

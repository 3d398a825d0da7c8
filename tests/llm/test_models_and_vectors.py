"""Packing, mixing, language scores and vector operations against brute force on small odd rows."""

import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from vantage.llm import mixing, ngram_score, packing, vector_dedup, vector_search
from vantage.llm.tokens import Encoder, read_ranks


def test_ids_are_those_of_the_tokenizers_library():
    import os

    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = Encoder(read_ranks())
    for text in ["", "Hello  world\n\n it's  x", "é ñ ß 漢字   12345", "end <|endoftext|> more", " \t lead", "a" * 3000]:
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_fullest_combination_matches_all_subsets():
    chance = random.Random(3)
    for _ in range(60):
        pieces = [chance.randint(1, 20) for _ in range(9)]
        room = chance.randint(1, 60)
        best = max(sum(c) for k in range(10) for c in itertools.combinations(pieces, k) if sum(c) <= room)
        found = packing.fullest(Counter(pieces), room)
        assert sum(n * u for n, u in found) == best
        assert all(u <= Counter(pieces)[n] for n, u in found)


def test_packing_loses_no_token_and_fills_sequences(spark):
    texts = ["word " * (i * 13 % 70) for i in range(80)] + [None, "", "long " * 400]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (3, "again")], "doc_id long, text string").repartition(4)
    rows = packing.pack(docs, length=64, with_ids=True).collect()
    encoder = Encoder(read_ranks())
    wanted = Counter((k, *encoder.encode(t).tolist(), 2) for k, t in ((r["doc_id"], r["text"]) for r in docs.collect()) if k != 3)
    parts = defaultdict(list)
    for r in rows:
        assert r["length"] == len(r["ids"]) <= 64
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        if r["doc_id"] != 3:
            parts[r["doc_id"]].append((r["piece"], r["start"], r["ids"]))
    assert Counter((k, *itertools.chain.from_iterable(p[2] for p in sorted(v))) for k, v in parts.items()) == wanted
    for pieces in parts.values():
        assert [p[0] for p in sorted(pieces)] == list(range(len(pieces)))
        assert all(len(p[2]) == 64 for p in sorted(pieces)[1:])
    filled = defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(filled) <= math.ceil(sum(r["length"] for r in rows) / 64) + 2
    assert packing.pack(docs.where("false")).count() == 0


def test_mixing_meets_target_shares(spark):
    words = {"north": ["snow", "ice", "fjord", "elk"], "south": ["sand", "palm", "reef", "crab"]}
    chance = random.Random(1)
    rows = [(i, " ".join(chance.choices(words[d], k=40)), d) for i, d in enumerate(["north"] * 90 + ["south"] * 30)]
    rows += [(200, None, "north"), (201, "", None), (202, " ".join(words["north"] * 5 + words["south"] * 5), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = mixing.mix(docs, weights={"north": 0.5, "south": 0.5}).collect()
    totals = {d: sum(r["rate"] * r["tokens"] * r["shares"][d] for r in mixed) for d in words}
    assert totals["north"] == pytest.approx(totals["south"], rel=0.01)
    assert all(r["rate"] >= 1 and r["copies"] in (math.floor(r["rate"]), math.ceil(r["rate"])) for r in mixed)
    both = next(r for r in mixed if r["doc_id"] == 202)
    assert 0.2 < both["shares"]["north"] < 0.8
    repeated = mixing.repeat(docs)
    assert repeated.columns == docs.columns and repeated.select("doc_id").distinct().count() == len(rows)
    assert mixing.mix(docs.where("false")).count() == 0


def test_domains_with_much_in_common_meet_their_weights(spark):
    chance = random.Random(5)
    common, own = [f"c{i}" for i in "abcdefghijklmnop"], {d: [f"{d}{i}" for i in "abcd"] for d in ("hill", "dale", "moor")}
    rows = [(" ".join(chance.choices(common, k=32) + chance.choices(own[d], k=8)), d) for d in own for _ in range(150)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    weights = {"hill": 0.2, "dale": 0.3, "moor": 0.5}
    mixed = mixing.mix(docs, weights=weights).collect()
    totals = {d: sum(r["rate"] * r["tokens"] * r["shares"][d] for r in mixed) for d in weights}
    assert totals == pytest.approx({d: w * sum(totals.values()) for d, w in weights.items()}, rel=0.005)
    assert min(r["rate"] for r in mixed) >= 1
    alike = spark.createDataFrame([("the same words", "hill"), ("the same words", "dale")], docs.schema)
    with pytest.raises(ValueError, match="in common"):
        mixing.mix(alike, weights={"hill": 0.2, "dale": 0.8})
    assert mixing.mix(alike).count() == 2


def test_mixing_leaves_columns_of_the_same_names_alone(spark):
    rows = [("snow ice", "north", 5, "a", 0.5, 9), ("sand reef", "south", 7, "b", 0.1, 8), ("sand palm", "south", 7, "b", 0.1, 8)]
    docs = spark.createDataFrame(rows, "text string, lang string, Tokens int, shares string, rate double, copies int")
    repeated = mixing.repeat(docs)
    assert repeated.columns == docs.columns and {tuple(r) for r in repeated.collect()} == set(rows)
    assert mixing.mix(docs).columns == ["text", "lang", *mixing.ADDED]


def test_rare_domains_get_their_weight(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LEARNING_DOCUMENTS", 20)
    chance = random.Random(8)
    words = {d: [f"{d}{c}" for c in "abcdefghij"] for d in ("north", "south", "islet")}
    rows = [(" ".join(chance.choices(words[d], k=30)), d) for d in ["north"] * 1500 + ["south"] * 500 + ["islet"] * 2]
    rows += [("same words each time", "copied")] * 60 + [("", "wordless")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    weights = {"north": 0.5, "south": 0.3, "islet": 0.1, "copied": 0.1}
    mixed = mixing.mix(docs, weights=weights).collect()
    totals = {d: sum(r["rate"] * r["tokens"] * r["shares"][d] for r in mixed) for d in weights}
    assert set(mixed[0]["shares"]) == set(weights)
    assert totals == pytest.approx({d: w * sum(totals.values()) for d, w in weights.items()}, rel=0.01)
    with pytest.raises(ValueError, match="nowhere"):
        mixing.mix(docs, weights={"north": 0.5, "nowhere": 0.5})


def test_counts_come_back_from_the_filter(spark):
    hashes = np.random.default_rng(1).integers(0, 2**63, 4000, dtype=np.uint64)
    counts = np.random.default_rng(2).integers(1, 100_000, 4000)
    bits = ngram_score.make_filter(hashes, counts)
    found = lambda some: ngram_score.level_counts(ngram_score.stored_levels(bits, some))
    assert np.abs(found(hashes) / counts - 1).max() < 0.11
    assert (found(hashes + np.uint64(1)) > 0).mean() < 0.01


def test_the_filter_grows_with_its_marks():
    hashes = np.random.default_rng(1).integers(0, 2**63, 3_000_000, dtype=np.uint64)
    counts = np.where(np.arange(len(hashes)) < 100_000, 1, 3000)
    bits = ngram_score.make_filter(hashes, counts)  # 23 million marks
    assert (ngram_score.stored_levels(bits, hashes[:200_000]) >= 0).all()
    assert (ngram_score.stored_levels(bits, hashes[:200_000] + np.uint64(1)) >= 0).mean() < 0.01


def test_scores_do_not_depend_on_the_number_of_segments_or_pieces(spark, monkeypatch):
    from pyspark.sql import functions as F

    chance = random.Random(6)
    rows = [(i, " ".join(f"w{int(chance.paretovariate(0.6)) % 900}" for _ in range(50))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    scores = lambda: {r["doc_id"]: r["score"] for r in ngram_score.score(docs, F.col("doc_id") % 5 == 1).collect()}
    few = scores()
    monkeypatch.setattr(ngram_score, "SEGMENT_CHARACTERS", 600)
    monkeypatch.setattr(ngram_score, "SENT", 9000)
    monkeypatch.setattr(ngram_score, "HASHED", 2000)
    many = scores()
    # the filter's few wrong answers differ
    assert len(few) == 200 and sum(abs(few[k] - many[k]) < 1e-6 for k in few) > 150
    assert all(abs(few[k] / many[k] - 1) < 0.02 for k in few)


def test_pairs_seen_once_count(spark):
    from pyspark.sql import functions as F

    rows = [(i, f"a{i} b{i} c{i} d{i}") for i in range(40)]
    rows += [(100 + i, f"a{i} b{i} c{i} d{i}") for i in range(20)] + [(200 + i, f"d{i} c{i} b{i} a{i}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in ngram_score.score(docs, F.col("doc_id") >= 100).collect()}
    assert sum(found[100 + i] > found[200 + i] + 3 for i in range(20)) >= 18


def test_base_scores_match_their_formula_and_the_model_beats_them(spark):
    chance = random.Random(5)
    names = ["lake", "hill", "Wood", "stone", "été", "rain", "wind", "bird"]
    texts = [" ".join(chance.choices(names, weights=range(1, 9), k=60)) + f" rare{i}" for i in range(150)]
    rows = [*enumerate(texts), (500, None), (501, ""), (None, "lake hill\x0bwood"), (1, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    from pyspark.sql import functions as F

    found = ngram_score.score(docs, F.col("doc_id") % 5 == 1).collect()
    tokens = [(k, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("W", "w")), ""]) for k, t in rows]
    seen = Counter(w for k, ws in tokens if k is None or k % 5 != 1 for w in ws)
    total = sum(seen.values())
    size = total + 0.5 * (len(seen) + 1)
    want = sorted((str(k), len(ws), sum(w in seen for w in ws), round(sum(math.log10((seen[w] + 0.5) / size) for w in ws), 6)) for k, ws in tokens)
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == want
    assert {r["train_tokens"] for r in found} == {total}
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert ngram_score.score(docs.where("false"), F.lit(False)).count() == 0


def vectors(spark):
    """Random vectors with near and exact copies, odd ones among them."""
    chance = np.random.default_rng(4)
    base = chance.normal(size=(60, 16))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i % 7] + 0.05 * chance.normal(size=16)).tolist(), (i % 7) % 3) for i in range(40)]
    rows += [(200, rows[0][1], 0), (0, rows[0][1], 0), (201, rows[0][1], None), (None, rows[1][1], 1)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [None] + [1.0] * 15, 1), (303, [math.nan] + [1.0] * 15, 1), (304, [math.inf] + [1.0] * 15, 1)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)


def real(vector):
    return vector is not None and None not in vector and all(map(math.isfinite, vector)) and any(vector)


@pytest.mark.parametrize("block", [vector_dedup.BLOCK_ROWS, 9])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    rows, frame = vectors(spark)
    links = defaultdict(set)
    for i, j in itertools.combinations(range(len(rows)), 2):
        (_, a, x), (_, b, y) = rows[i], rows[j]
        if x is not None and x == y and real(a) and real(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
            links[i].add(j)
            links[j].add(i)

    def reached(i):
        seen, left = {i}, [i]
        while left:
            new = links[left.pop()] - seen
            seen |= new
            left += new
        return min((rows[k][0] for k in seen if rows[k][0] is not None), default=None)

    want = sorted((str(rows[i][0]), len(links[i]), str(reached(i))) for i in range(len(rows)))
    found = vector_dedup.near_duplicates(frame).collect()
    assert sorted((str(r["vec_id"]), r["n_links"], str(r["component_id"])) for r in found) == want
    assert vector_dedup.near_duplicates(frame.where("false")).count() == 0


def test_nearest_vectors_are_found_with_exact_scores(spark):
    from pyspark.sql import functions as F

    rows, frame = vectors(spark)
    found = defaultdict(list)
    for r in vector_search.nearest(frame, F.col("vec_id") % 5 == 0, k=4).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    usable = [(k, v) for k, v, _ in rows if real(v)]
    hits = total = 0
    for key, vector in usable:
        if key is not None and key % 5 == 0 and key != 0:
            best = sorted(((-np.dot(vector, v), k) for k, v in usable if v is not vector and k != key), key=lambda x: x[0])[:4]
            got = found[key]
            assert [s for _, s in got] == sorted((s for _, s in got), reverse=True)
            hits += sum(any(abs(s + b) < 1e-9 for _, s in got) for b, _ in best)
            total += 4
    assert hits / total >= 0.9
    assert vector_search.nearest(frame.where("false"), F.lit(True)).count() == 0


def test_copies_of_one_vector_are_found_from_both_sides(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(vector_search, "CURVES", 1)
    chance = np.random.default_rng(9)
    hot = chance.normal(size=8)
    unit = lambda v: (v / np.linalg.norm(v)).tolist()
    rows = [(i, unit(v)) for i, v in enumerate(chance.normal(size=(400, 8)))]
    rows += [(1000 + i, unit(hot)) for i in range(200)]
    rows += [(2000 + i, unit(hot + 0.003 * chance.normal(size=8))) for i in range(40)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.nearest(frame, F.col("vec_id") >= 2000, k=60).where("vec_id between 1000 and 1999")
    assert found.select("query_id").distinct().count() >= 36


def test_equal_vectors_come_back_by_their_smallest_ids(spark):
    from pyspark.sql import functions as F

    chance = np.random.default_rng(12)
    hot = chance.normal(size=8)
    rows = [(i, chance.normal(size=8).tolist()) for i in range(300)] + [(1199 - i, (4 * hot).tolist()) for i in range(200)] + [(5000, hot.tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found = vector_search.nearest(frame, F.col("vec_id") == 5000, k=20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1000, 1020))


@pytest.mark.parametrize("size", [1, 5, 21, 45, 60])
def test_small_tables_return_all_that_is_asked_for(spark, size):
    from pyspark.sql import functions as F

    chance = np.random.default_rng(size)
    frame = spark.createDataFrame([(i, chance.normal(size=6).tolist()) for i in range(size)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(frame, F.lit(True), k=20).groupBy("query_id").count().collect()
    assert len(found) == (size if size > 1 else 0) and all(r["count"] == min(20, size - 1) for r in found)


def test_probabilities_after_any_word_add_up_to_one():
    line = "a b a c a b d".split()
    follows = Counter(zip(["end", *line], [*line, "end"]))
    count = Counter([*line, "end"])
    totals = ngram_score.Totals(tokens=len(line) + 1, words=len(count), singles=sum(n == 1 for n in count.values()))
    for before in [*count, "never seen"]:
        words = [*count, "unknown"]
        scores = totals.score(
            np.array([float(count[w]) for w in words]), np.full(len(words), float(count[before])), np.array([float(follows[before, w]) for w in words])
        )
        assert (10**scores).sum() == pytest.approx(1.0)

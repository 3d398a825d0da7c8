"""Sequences written in training order come back exactly, each at its own slot."""

import os

import numpy as np
from pyspark.sql import DataFrameWriter

from vantage.llm import training_order
from vantage.llm.tokens import Encoder, read_ranks


def test_permutation_has_every_slot_once():
    for size in (1, 2, 3, 100, 1025):
        assert sorted(training_order.permute(np.arange(size), size, 7).tolist()) == list(range(size))
    assert training_order.permute(np.arange(100), 100, 7).tolist() != training_order.permute(np.arange(100), 100, 8).tolist()


def test_files_hold_every_token_once(spark, scratch):
    rows = [(i, "word " * (i * 7 % 90) + f"number {i}") for i in range(60)] + [(60, None), (61, ""), (None, "no id"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    folder = os.path.join(scratch, "order")
    placed = training_order.write(docs, folder, length=16, per_file=20).collect()
    assert sorted(r["slot"] for r in placed) == list(range(len(placed)))
    stored = {r["slot"]: r["ids"] for r in training_order.read(spark, folder, 16, 0, len(placed), per_file=20).collect()}
    assert len(stored) == len(placed)
    encoder = Encoder(read_ranks())
    wanted = sorted(t for _, text in rows for t in [*encoder.encode(text).tolist(), 2])
    assert sorted(t for r in placed for t in stored[r["slot"]][: r["n_tokens"]]) == wanted
    part = training_order.read(spark, folder, 16, 25, 41, per_file=20).collect()
    assert {r["slot"]: r["ids"] for r in part} == {s: stored[s] for s in range(25, 42) if s in stored}
    # any record can be read by its position alone
    some = next(r for r in placed if r["range"] == 1)
    (name,) = [f for f in os.listdir(f"{folder}/range=1") if f.startswith("part-")]
    with open(f"{folder}/range=1/{name}", "rb") as f:
        f.seek(some["position"])
        assert np.frombuffer(f.read(32), "<u2").tolist() == stored[some["slot"]]


def test_no_rows_write_no_files(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert training_order.write(docs, os.path.join(scratch, "none")).count() == 0


def test_ranges_are_written_in_parts(spark, scratch, monkeypatch):
    folder, text, files, cleans = os.path.join(scratch, "parts"), DataFrameWriter.text, [0], []
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)

    def counted(self, path, **options):
        text(self, path, **options)
        files.append(sum(name.startswith("range=") for name in os.listdir(path)))
        cleans.append(spark.conf.get(setting))

    monkeypatch.setattr(DataFrameWriter, "text", counted)
    docs = spark.range(90).selectExpr("id AS doc_id", "concat('number ', id) AS text")
    placed = training_order.write(docs, folder, length=4, per_file=8)
    ranges = -(-placed.count() // 8)
    assert files[-1] == ranges
    # a part leaves no shuffle files to the next
    assert max(b - a for a, b in zip(files, files[1:])) <= -(-ranges // 4)
    assert set(cleans) == {"true"} and spark.conf.get(setting) == before

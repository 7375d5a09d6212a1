"""Intermediate data: what goes to disk while duplicates are looked for, and results where many rows are alike."""

import random
import time
from pathlib import Path

import numpy as np
import pytest

from equiscan.llm import embeddings, line_dedup
from equiscan.llm.edit_distance import within_edits
from equiscan.llm.work import staged


@pytest.fixture
def written(monkeypatch):
    """All tables that the operators stage, as (result, plan)."""
    seen = []

    def noted(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        seen.append((staged(df), plan))
        return seen[-1][0]

    monkeypatch.setattr(embeddings, "staged", noted)
    monkeypatch.setattr(line_dedup, "staged", noted)
    return seen


def test_staged_tables_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def files():
        return {p for folder in folders for p in Path(folder.getPath()).rglob("shuffle_*.data")}

    before = files()
    table = staged(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
    until = time.time() + 20
    while time.time() < until and files() - before:
        time.sleep(0.2)
    assert not files() - before
    assert table.count() == 7


def test_only_lines_that_resemble_others_are_shuffled(spark, written):
    # Made-up lines of letters.
    rnd = random.Random(3)
    lines = ["".join(rnd.choices("abcdefghijklmnop ", k=120)) for _ in range(200)]
    lines[150] = lines[20][:60] + "#" + lines[20][61:]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string").repartition(3).checkpoint()
    assert [r.doc_id for r in line_dedup.drop_repeated_lines(docs).where("dropped_lines > 0").collect()] == [150]
    texts = [table.count() for table, _ in written if table.columns == ["line", "text"]]
    assert texts == [200, 2]


def test_lines_with_a_common_passage_are_told_apart_without_their_texts(spark, written):
    # Made-up lines of letters that begin alike.
    rnd = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz "
    start = "".join(rnd.choices(letters, k=60))
    lines = [start + "".join(rnd.choices(letters, k=540)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string").repartition(3).checkpoint()
    assert line_dedup.drop_repeated_lines(docs).where("dropped_lines > 0").isEmpty()
    every, compared = [table.count() for table, _ in written if table.columns == ["line", "text"]]
    assert every == 60 and compared <= 6


def test_line_dedup_chains_no_python_workers(spark, written, tmp_path):
    # Workers stay alive after their task, so tasks that need several at once fill an executor's memory for later ones.
    spark.createDataFrame([(1, "one\ntwo"), (2, "two\nthree")], "doc_id bigint, text string").write.parquet(f"{tmp_path}/docs")
    cleaned = line_dedup.drop_repeated_lines(spark.read.parquet(f"{tmp_path}/docs"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: "one\ntwo", 2: "three"}
    plans = [plan for _, plan in written] + [cleaned._jdf.queryExecution().executedPlan().toString()]
    assert not [plan for plan in plans if "ExistingRDD" in plan]


def test_many_lines_that_resemble_each_other(spark):
    # Made-up near copies of one line, some within the allowed edits of an earlier one and some not.
    rnd = random.Random(4)
    base, lines = bytes(rnd.choices(range(97, 123), k=240)), []
    for _ in range(150):
        line = bytearray(base)
        for at in rnd.sample(range(100, 240), rnd.choice([2, 6, 9, 14])):
            line[at] = rnd.choice(range(97, 123))
        lines.append(bytes(line))
    rnd.shuffle(lines)
    want = {k for k in range(150) if k and within_edits([lines[k]] * k, lines[:k], 11).any()}
    docs = spark.createDataFrame([(k, line.decode()) for k, line in enumerate(lines)], "doc_id bigint, text string").repartition(3).checkpoint()
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(docs).where("dropped_lines > 0").collect()} == want


def test_vectors_are_compared_without_a_shuffle(spark, written):
    rnd = np.random.default_rng(6)
    x = rnd.normal(size=(5000, 12))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9).sum(1) - 1
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>")
    assert {r.vec_id: r.n_links for r in embeddings.near_duplicates(vectors).collect()} == dict(enumerate(near.tolist()))
    plans = [plan for table, plan in written if table.columns == ["id", "links", "root"]]
    assert len(plans) == 1 and "Exchange hashpartitioning" not in plans[0]

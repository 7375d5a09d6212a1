"""Each pipeline stage on small made-up documents, and all of them in a row."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SUBJECTS = "the river,a farmer,our teacher,the old bridge,my neighbour,every village,the council,a small boat".split(",")
VERBS = "carries,repairs,remembers,crosses,describes,visits,builds,watches".split(",")
PLACES = "before the winter,near the market,after a long journey,with great care,in the early morning,without any help".split(",")


def prose(rng, sentences):
    return "\n".join(f"{rng.choice(SUBJECTS)} {rng.choice(VERBS)} {rng.choice(SUBJECTS)} number {rng.randrange(10**6)} {rng.choice(PLACES)}.".capitalize()
                     for _ in range(sentences))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up corpus: 60 good texts, 60 junk ones, a shared line, and a near copy; half of the texts are labelled."""
    rng = random.Random(4)
    rows = [(i, prose(rng, 8)) for i in range(60)]
    rows += [(100 + i, "".join(rng.choices("#$%{}0123456789 <>=|~^", k=400))) for i in range(60)]
    shared = "Subscribe to our newsletter for more stories like this one."
    rows[3], rows[5] = (3, rows[3][1] + "\n" + shared), (5, rows[5][1] + "\n" + shared)
    rows += [(200, rows[7][1].replace("\n", "  ")), (201, None), (202, "")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars int").coalesce(2).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i, _ in rows if i % 2 == 0 and i < 200]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_quality_keeps_good_and_drops_junk(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.good_documents(spark, docs, folder)
    assert kept.columns == docs.columns
    assert len(ids(kept) & set(range(60))) >= 57 and len(ids(kept) & set(range(100, 160))) <= 3


@pytest.mark.parametrize("counted", [True, False])
def test_shared_line_stays_once(spark, folder, counted):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumn("dropped_lines", F.lit(0)) if counted else docs.drop("n_chars")
    cleaned = pipeline.distinct_lines(spark, docs, folder)
    texts = {r.doc_id: r for r in cleaned.collect()}
    assert "newsletter" in texts[3].text and "newsletter" not in texts[5].text and len(texts) == docs.count()
    assert not counted or texts[5].n_chars == len(texts[5].text)


def test_near_copy_goes_and_the_rest_is_packed(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.distinct_documents(spark, docs, folder)
    assert {7} <= ids(kept) and 200 not in ids(kept) and set(range(60)) <= ids(kept)
    packed = pipeline.sequences(spark, kept, folder)
    assert ids(packed) == ids(kept)


def test_whole_pipeline(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    found = {r.doc_id for r in pieces}
    assert len(found & set(range(60))) >= 57 and 200 not in found and len(found & set(range(100, 160))) <= 3
    used = {}
    for r in pieces:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert max(used.values()) <= 2048

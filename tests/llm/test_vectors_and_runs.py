"""Nearest neighbours, whitening and periodic runs against brute-force versions on small rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from equiscan.llm import neighbours, periodic_runs, whitening

VECTORS = "vec_id bigint, embedding array<double>, label int, rank string"
NONE = float("nan")


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if e is None else list(map(lambda x: None if x is None else float(x), e)), 0, "x") for i, e in rows], VECTORS)


def clustered(n, width, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, width))
    return [(i, centres[i % 12] + 0.3 * rng.standard_normal(width)) for i in range(n)]


ODD = [(9001, None), (9002, []), (9003, [0] * 8), (9020, [1, NONE] + [0] * 6), (None, [1] * 8), (9040, [1, None] + [0] * 6)]


def true_nearest(rows, k):
    ids, x = np.array([i for i, _ in rows]), np.array([e for _, e in rows], float)
    out = {}
    for q in np.flatnonzero(ids % 20 == 0):
        score = (x[q] * x).sum(1)
        order = [i for i in np.lexsort((ids, -score)) if i != q][:k]
        out[int(ids[q])] = ids[order].tolist()
    return out


def found_nearest(spark, rows, k=20):
    got = neighbours.nearest(vectors(spark, rows), F.col("vec_id") % 20 == 0, k).collect()
    by_query = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(by_query[r.query_id])
    return by_query


def test_neighbours_reach_the_wanted_recall_with_exact_scores(spark):
    rows = clustered(4000, 8)
    x = dict(rows)
    expected, got = true_nearest(rows, 20), found_nearest(spark, [*rows, *ODD])
    assert got.keys() == expected.keys()
    for q, near in got.items():
        assert len(near) == 20 and near == sorted(near, key=lambda r: (-r[1], r[0]))
        assert [s for _, s in near] == pytest.approx([float(x[q] @ x[i]) for i, _ in near], abs=1e-12)
    assert np.mean([len({i for i, _ in got[q]} & set(expected[q])) / 20 for q in expected]) >= 0.9


def test_copies_ties_and_tables_smaller_than_k(spark):
    same = [(i, [1, 0, 0]) for i in range(100)]  # every query's nearest are the smallest other ids
    got = found_nearest(spark, same)
    assert [i for i, _ in got[0]] == list(range(1, 21)) and [i for i, _ in got[40]] == list(range(20))
    few = [(20, [1, 0]), (7, [0, 5]), (3, [0, 9]), (5, [2, 0])]
    assert found_nearest(spark, few) == {20: [(5, 2.0), (3, 0.0), (7, 0.0)]}
    assert found_nearest(spark, [(20, [1, 0])]) == {} and found_nearest(spark, ODD) == {} and found_nearest(spark, []) == {}


def test_vectors_are_compared_within_their_length(spark):
    assert found_nearest(spark, [(20, [1, 0]), (1, [3, 0]), (40, [1, 0, 0]), (2, [2, 0, 0])]) == {20: [(1, 3.0)], 40: [(2, 2.0)]}


@pytest.mark.parametrize("kind", ["flat", "equal pairs", "steep", "tight"])
def test_components_equal_a_direct_decomposition(kind):
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 24):
        values = {"flat": 1 + rng.random(size), "equal pairs": np.repeat(rng.random(size), 2)[:size],
                  "steep": 10.0 ** -np.arange(size), "tight": 1 + 1e-9 * rng.random(size)}[kind]
        q = np.linalg.qr(rng.standard_normal((size, size)))[0]
        a = (q * values) @ q.T
        found, axes = whitening.components_of((a + a.T) / 2, 8)
        assert found == pytest.approx(np.sort(values)[::-1][:8], abs=1e-13 * 50)
        assert np.abs(axes.T @ axes - np.eye(len(found))).max() < 1e-12 and np.abs(a @ axes - axes * found).max() < 1e-12


def test_whitened_rows_equal_a_direct_computation(spark):
    rows = [(i, np.round(e, 3) * [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]) for i, e in clustered(300, 10)]
    got = {(r.vec_id, r.component): r for r in whitening.whiten(vectors(spark, [*rows, *ODD[:2], (9003, [1.0]), (9004, [1, NONE] + [0] * 8)])).collect()}
    x = np.floor(np.array([e for _, e in rows]) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 8 * n
    for c in range(8):
        own = np.array([got[i, c + 1].whitened for i, _ in rows])
        expected = (x - sums / n) @ axes[:, c] / np.sqrt(values[c])
        assert min(np.abs(own - expected).max(), np.abs(own + expected).max()) < 1e-9
        assert got[0, c + 1].explained == pytest.approx(values[c] / values.sum())
    for k, (i, _) in enumerate(rows):
        assert got[i, 1].deviation == sum(int(v) ** 2 for v in n * x[k] - sums)
    assert got[0, 1].n == n and got[0, 1].identity_error < 1e-9


def test_nothing_to_whiten(spark):
    for rows in ([], ODD[:2], [(1, [1, 2])], [(1, [1, 2]), (2, [1, 2])]):
        assert whitening.whiten(vectors(spark, rows)).collect() == []


def runs_by_loop(words):
    """Every stretch in which words recur after q, for every q; the smallest q names a stretch."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            end = i
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(6, 4 * q):
                found.setdefault((i, end + q), q)
            i = max(end, i + 1)
    return sorted((start, end - start, q) for (start, end), q in found.items())


def test_runs_equal_a_loop_over_all_periods(spark):
    rng = random.Random(7)
    texts = ["", None, " \t\n", "one", "a " * 5, "a " * 6, "a b " * 4, "x a b a b a b a b y", "a a a a a a a a a"]
    for _ in range(400):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.6:  # made to repeat from some word on
            a = rng.randrange(len(words))
            p = rng.randrange(1, (len(words) - a) // 3 + 2)
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(len(words))]
        texts += [" ".join(words)] * rng.choice([1, 1, 2])
    texts.append("long " + "the same seven words again and again " * 3000 + "end")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, runs int")
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = runs_by_loop(words) if len(words) < 1000 else [(1, 21000, 7)]
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == expected and got[i].n_words == len(words)
        assert bytes(got[i].collapsed) == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_no_documents_have_no_runs(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []

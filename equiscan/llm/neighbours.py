"""Approximate nearest neighbours by largest inner product, through a tree of k-means centres.

A tree fitted to a bounded sample deals all vectors to leaves.  A query visits leaves
best bin first: a priority queue holds the nodes seen so far, the nearest centre is
opened next.  How many leaves are enough is measured: for some queries the true
neighbours are found among all rows, and visits widen until the leaves hold the
wanted share of them.

One more coordinate makes all vectors equally long, so that the largest inner product
is the smallest distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan.llm.work import staged

# Vectors that the tree is fitted to, at most; queries that the visits are measured with.
SAMPLE, MEASURED = 20_000, 256
# Share of true neighbours that visited leaves must hold for the measured queries.
RECALL = 0.95
# Children of a node; vectors that a leaf should hold, and sampled ones that it holds at least.
BRANCHES, LEAF, LEAF_SAMPLE = 8, 512, 16
# Bytes of vectors that a task holds on each side: larger leaves, and leaves with more queries, are dealt to several.
HELD = 2**25
# Scores computed at once.
AT_ONCE = 2**22
# Matrix products round differently from place to place, by less than this share.
SLACK = 1e-9
# Candidates kept beyond the wanted number until scores are exact.
SPARE = 8


class Tree:
    """k-means centres, split again until a node holds at most ``leaf`` rows of ``x``."""

    def __init__(self, x: np.ndarray, leaf: int):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # inner nodes from 0 up, leaves from -1 down
        self.leaves = 0
        self.root = self._grow(x, leaf, np.random.default_rng(len(x)))

    def _grow(self, x: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        groups = []
        if len(x) > leaf:
            centres = x[rng.choice(len(x), min(BRANCHES, len(x)), replace=False)]
            for _ in range(10):
                near = _nearest(x, centres)
                used = np.unique(near)
                centres = np.array([x[near == c].mean(0) for c in used])
            near = _nearest(x, centres)
            groups = [x[near == c] for c in range(len(centres))]
        if sum(len(g) > 0 for g in groups) < 2:  # small enough, or all equal
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        self.children[node] = [self._grow(g, leaf, rng) for g in groups]
        return node

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf, from 0 up, of every row."""
        out = np.zeros(len(x), np.int64)
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                near = _nearest(x[rows], self.centres[node])
                todo += [(child, rows[near == i]) for i, child in enumerate(self.children[node])]
        return out

    def best_first(self, q: np.ndarray) -> Iterator[int]:
        """Leaves for the query, that under the nearest centre seen so far first."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            for apart, child in zip(((self.centres[node] - q) ** 2).sum(1).tolist(), self.children[node], strict=True):
                heapq.heappush(queue, (apart, child))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)


def _matrix(raw: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(raw), "<f8").reshape(-1, width)


def _level(x: np.ndarray, longest: float) -> np.ndarray:
    """Rows scaled to length 1 at most, with a coordinate that fills them up to it."""
    x = x / longest
    return np.hstack([x, np.sqrt(np.maximum(0, 1 - (x**2).sum(1, keepdims=True)))])


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw = [np.array(x, "<f8") for x in batch["embedding"].to_pylist()]
        columns = [batch["id"], batch["asked"], pa.array([x.tobytes() for x in raw], pa.binary()), pa.array([float(np.linalg.norm(x)) for x in raw], pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "asked", "raw", "size"])


def _with_leaf(batches: Iterator[pa.RecordBatch], tree: Tree, width: int, longest: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaf = tree.leaf_of(_level(_matrix(batch["raw"].to_pylist(), width), longest))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["raw"], pa.array(leaf)], names=["id", "raw", "leaf"])


def _best(queries: np.ndarray, x: np.ndarray, count: int, limits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query, row, inner product) of each query's ``count`` best rows that reach its limit.

    Scores are summed in the same order wherever a pair meets, so that ties are ties.
    """
    step = max(1, AT_ONCE // len(x))
    for at in range(0, len(queries), step):
        some = queries[at : at + step]
        scores = some @ x.T
        top = np.argpartition(-scores, count - 1, axis=1)[:, :count] if count < len(x) else np.tile(np.arange(len(x)), (len(some), 1))
        q, r = np.repeat(np.arange(len(some)), top.shape[1]), top.ravel()
        good = scores[q, r] >= limits[at + q] - SLACK * np.abs(scores[q, r])
        q, r = q[good], r[good]
        yield at + q, r, np.add.reduce(some[q] * x[r], axis=1)


def _measure(batches: Iterator[pa.RecordBatch], queries: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x, leaf = _matrix(batch["raw"].to_pylist(), queries.shape[1]), batch["leaf"].to_numpy()
            for q, r, score in _best(queries, x, min(count, len(x)), np.full(len(queries), -np.inf)):
                yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(leaf[r]), pa.array(score)], names=["query", "leaf", "score"])


def _route(batches: Iterator[pa.RecordBatch], tree: Tree, width: int, longest: float, first: int, last: int) -> Iterator[pa.RecordBatch]:
    """Each query beside the leaves it visits as number ``first`` to ``last``, the latter excluded."""
    for batch in batches:
        visits = []
        for q in _matrix(batch["raw"].to_pylist(), width) / longest:
            order = tree.best_first(np.append(q, 0.0))
            visits.append([leaf for i, leaf in zip(range(last), order) if i >= first])
        yield pa.RecordBatch.from_arrays([batch["id"], batch["raw"], batch["limit"], pa.array(visits, pa.list_(pa.int64()))],
                                         names=["id", "raw", "limit", "leaves"])


def _search(queries: pd.DataFrame, rows: pd.DataFrame, width: int, count: int) -> pd.DataFrame:
    if queries.empty or rows.empty:
        return pd.DataFrame({"query": [], "id": [], "score": []}).astype({"query": "int64", "id": "int64"})
    q, x = _matrix(queries["raw"].tolist(), width), _matrix(rows["raw"].tolist(), width)
    asked, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    found = [(asked[a], ids[b], score) for a, b, score in _best(q, x, min(count, len(x)), queries["limit"].to_numpy())]
    return pd.DataFrame(dict(zip(("query", "id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def _first(rows: DataFrame, by: str, order: list[Column], count: int) -> DataFrame:
    """The first ``count`` rows of each group; others are dropped before they move."""
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("place") <= count)


def _near(coded: DataFrame, width: int, count: int, recall: float) -> DataFrame:
    """(query, id, score): for every asked vector about its ``count`` nearest of the distinct vectors of one length."""
    n, longest = coded.agg(F.count("*"), F.max("size")).first()
    by_chance = F.xxhash64("id")
    sample = _matrix([r["raw"] for r in coded.select("raw", "id").orderBy(by_chance, "id").limit(SAMPLE).collect()], width)
    tree = Tree(_level(sample, longest), max(LEAF_SAMPLE, round(len(sample) * LEAF / n)))
    index = staged(coded.mapInArrow(partial(_with_leaf, tree=tree, width=width, longest=longest), "id bigint, raw binary, leaf bigint"))
    asked = coded.where("asked").select("id", "raw")

    measured = _matrix([r["raw"] for r in asked.orderBy(by_chance, "id").limit(MEASURED).collect()], width)
    if not len(measured):
        return coded.sparkSession.createDataFrame([], "query bigint, id bigint, score double")
    true = _first(index.mapInArrow(partial(_measure, queries=measured, count=count), "query bigint, leaf bigint, score double"),
                  "query", [F.desc("score")], count).select("query", "leaf").collect()  # MEASURED * count rows at most
    place = [{leaf: i for i, leaf in enumerate(tree.best_first(np.append(q / longest, 0.0)))} for q in measured]
    needed = np.sort([place[r["query"]][r["leaf"]] + 1 for r in true])
    visits = int(needed[int(np.ceil(recall * len(needed))) - 1])

    held = max(1, HELD // (8 * width))

    def visit(queries: DataFrame, first: int, last: int) -> DataFrame:
        route = partial(_route, tree=tree, width=width, longest=longest, first=first, last=last)
        sent = staged(queries.mapInArrow(route, "id bigint, raw binary, limit double, leaves array<bigint>"))
        sent = sent.select("id", "raw", "limit", F.explode("leaves").alias("leaf"))
        # One row a leaf: bounded by the sample.
        tiles = index.groupBy("leaf").agg(F.ceil(F.count("*") / held).alias("tiles")).join(
            sent.groupBy("leaf").agg(F.ceil(F.count("*") / held).alias("shares")), "leaf")
        key = ["leaf", "tile", "share"]
        tile, share = F.pmod(by_chance, "tiles"), F.pmod(by_chance, "shares")
        left = sent.join(F.broadcast(tiles), "leaf").select("id", "raw", "limit", "leaf", share.alias("share"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))
        right = index.join(F.broadcast(tiles), "leaf").select("id", "raw", "leaf", tile.alias("tile"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
        found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
            lambda q, r: _search(q, r, width, count + SPARE), "query bigint, id bigint, score double")
        return staged(_first(found, "query", [F.desc("score"), F.asc("id")], count).drop("place"))

    # Visits widen fourfold: what the nearer leaves gave is a limit that rows of further ones must reach.
    found, reached, widest = None, 0, visits
    waiting = asked.withColumn("limit", F.lit(float("-inf")))
    while reached < widest:
        last = min(widest, max(1, 4 * reached))
        new = visit(waiting, reached, last)
        found = new if found is None else staged(_first(found.union(new), "query", [F.desc("score"), F.asc("id")], count).drop("place"))
        reached = last
        limits = found.groupBy(F.col("query").alias("id")).agg(F.when(F.count("*") >= min(count, n), F.min("score")).alias("limit"))
        waiting = asked.join(limits, "id", "left").withColumn("limit", F.coalesce("limit", F.lit(float("-inf"))))
        if reached == visits < tree.leaves:  # queries that have too few rows yet go on
            waiting = staged(waiting.where(F.col("limit") == float("-inf")))
            widest = visits if waiting.isEmpty() else tree.leaves
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): for the ``vectors(vec_id, embedding)`` rows that ``is_query`` holds for, their ``k`` nearest others.

    Nearness is the largest inner product in double precision; ties go to the
    smaller vec_id.  About the share ``recall`` of the true neighbours is found, as
    measured on the data itself; scores are exact.  Fewer than ``k`` rows come
    back only where there are fewer others.

    Vectors that are null, empty, zero, or hold null or non-finite entries take no
    part, nor do rows without vec_id.  Vectors are compared with those of their own
    length.  Equal vectors are searched once.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.coalesce(is_query, F.lit(False)).alias("asked"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = staged(rows.where(F.col("vec_id").isNotNull() & F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))))
    # No more than k + 1 equal vectors can be among a query's nearest, itself included.
    copies = _first(rows, "embedding", [F.asc("vec_id")], k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = rows.groupBy("embedding").agg(F.bool_or("asked").alias("asked"))
    distinct = staged(copies.join(asked, "embedding").withColumn("id", F.col("ids")[0]))
    coded = staged(distinct.mapInArrow(_coded, "id bigint, asked boolean, raw binary, size double"))
    found = rows.sparkSession.createDataFrame([], "query bigint, id bigint, score double")
    for (width,) in coded.select((F.length("raw") / 8).cast("int")).distinct().collect():  # one per length that occurs
        found = found.union(_near(coded.where(F.length("raw") == 8 * width), width, k + 1, recall))
    near = found.join(distinct.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("vec_id"))
    near = _first(near, "query", [F.desc("score"), F.asc("vec_id")], k + 1)
    near = near.groupBy(F.col("query").alias("id")).agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    named = near.join(distinct.select("id", "embedding"), "id").select("embedding", "near")
    queries = rows.where("asked").select(F.col("vec_id").alias("query_id"), "embedding").join(named, "embedding")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return queries.select("query_id", F.posexplode(others).alias("place", "x")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", "x.score")

"""Near-duplicate vectors by cosine, chunk against chunk.

Unit vectors at cosine c lie at squared distance 2 - 2c.  Vectors are put in order of
their leading coordinates and packed into chunks; chunks whose ranges of these
coordinates are too far apart are never compared, all others are, as a matrix product.
The chunks are read from where they are stored, so no vector is shuffled once for each comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.components import components
from equiscan.llm.work import staged

# Leading coordinates that order the vectors, and vectors of a chunk.
GRID = 3
CHUNK = 2048


def _unit(raw: list[bytes], width: int) -> np.ndarray:
    rows = np.zeros((len(raw), width))
    for i, x in enumerate(raw):
        values = np.frombuffer(x, "<f8")
        rows[i, : len(values)] = values
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw = [np.array(x, "<f8").tobytes() for x in batch["embedding"].to_pylist()]
        # Scaled by a power of two near the largest component, so that squares neither overflow nor vanish.
        raw = [np.ldexp(v, -np.frexp(np.abs(v).max())[1]).tobytes() for v in (np.frombuffer(x, "<f8") for x in raw)]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["copies"], pa.array(raw, pa.binary())], names=["id", "copies", "raw"])


def _moments(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros((width, width))
    for batch in batches:
        x = _unit(batch["raw"].to_pylist(), width)
        total += x.T @ x
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["at", "v"])


def _placed(batches: Iterator[pa.RecordBatch], axes: np.ndarray, step: float) -> Iterator[pa.RecordBatch]:
    """Vectors with the cell of their leading coordinates."""
    for batch in batches:
        cells = np.floor(_unit(batch["raw"].to_pylist(), len(axes)) @ axes / step).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))], names=["id", "copies", "raw", "cell"])


def _chunks(batches: Iterator[pa.RecordBatch], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Up to ``CHUNK`` vectors a row, with the range of their leading coordinates; a chunk is named by its first id."""
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK):
            some = batch.slice(at, CHUNK)
            ids, raw = some["id"].to_numpy(), some["raw"].to_pylist()
            lead = _unit(raw, len(axes)) @ axes
            row = {"chunk": int(ids[0]), "ids": ids.tobytes(), "copies": some["copies"].to_numpy().tobytes(), "raw": b"".join(raw),
                   "low": lead.min(0).tolist(), "high": lead.max(0).tolist()}
            yield pa.RecordBatch.from_pylist([row])


def _close(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with a cosine of ``threshold`` or more, in pieces."""
    left, right = a.astype(np.float32), b.astype(np.float32).T
    for at in range(0, len(a), 512):
        found = np.flatnonzero((left[at : at + 512] @ right).ravel() >= threshold - 1e-5)
        for k in range(0, len(found), 50_000):
            i, j = found[k : k + 50_000] // len(b) + at, found[k : k + 50_000] % len(b)
            near = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
            yield i[near], j[near]


def _links(batches: Iterator[pa.RecordBatch], width: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """How many vectors each vector links with in these two chunks, and the smallest id its links lead to."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch[name][k].as_py() for name in batch.schema.names}
            same = row["chunk"] == row["chunk2"]
            x, y = (np.frombuffer(row[name], "<f8").reshape(-1, width) for name in ("raw", "raw2"))
            x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
            pairs = [(i, j) for i, j in _close(x, y, threshold) if len(i)]
            if not pairs:
                continue
            a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
            if same:
                a, b = a[a < b], b[a < b]
                ids, copies = (np.frombuffer(row[name], np.int64) for name in ("ids", "copies"))
            else:
                b = b + len(x)
                ids, copies = (np.frombuffer(row[name] + row[name + "2"], np.int64) for name in ("ids", "copies"))
            # Numbered by id, so that the smallest number is the smallest id.
            order = np.argsort(ids)
            number = np.argsort(order)
            ids, copies, a, b = ids[order], copies[order], number[a], number[b]
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            while True:
                least = np.minimum(root[a], root[b])
                new = root.copy()
                np.minimum.at(new, a, least)
                np.minimum.at(new, b, least)
                new = new[new]
                if (new == root).all():
                    break
                root = new
            seen = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[seen]), pa.array(links[seen]), pa.array(ids[root[seen]])], names=["id", "links", "root"])


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every ``vectors(vec_id, embedding)`` row.

    Two vectors link when their cosine in double precision is ``threshold`` or
    more.  ``n_links`` counts the other rows a row links with directly;
    ``component_id`` is the smallest vec_id reachable, itself included.  Vectors
    that are null, empty, zero, or hold null or non-finite components link with
    nothing, nor do rows without vec_id and vectors of different length.  Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = rows.where(usable & F.col("vec_id").isNotNull()).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = staged(distinct)
    coded = staged(distinct.mapInArrow(_to_bytes, "id bigint, copies bigint, raw binary"))
    found = []
    for (width,) in coded.select((F.length("raw") / 8).cast("int")).distinct().collect():  # one per length that occurs
        own = coded.where(F.length("raw") == 8 * width)
        moments = np.zeros(width * width)
        for row in own.mapInArrow(partial(_moments, width=width), "at bigint, v double").groupBy("at").agg(F.sum("v").alias("v")).collect():
            moments[row["at"]] = row["v"]
        axes = np.linalg.eigh(moments.reshape(width, width))[1][:, ::-1][:, :GRID]
        radius = max(2 - 2 * threshold, 0) ** 0.5 + 1e-6
        placed = own.mapInArrow(partial(_placed, axes=axes, step=radius), "id bigint, copies bigint, raw binary, cell array<int>").orderBy("cell", "id")
        chunks = staged(placed.select("id", "copies", "raw").mapInArrow(
            partial(_chunks, axes=axes), "chunk bigint, ids binary, copies binary, raw binary, low array<double>, high array<double>"))
        others = chunks.toDF(*(f"{name}2" for name in chunks.columns))
        reach = F.col("chunk") <= F.col("chunk2")
        for k in range(axes.shape[1]):
            reach &= (F.col("low")[k] - F.col("high2")[k] <= radius) & (F.col("low2")[k] - F.col("high")[k] <= radius)
        met = chunks.join(others, reach).drop("low", "high", "low2", "high2")
        found.append(met.mapInArrow(partial(_links, width=width, threshold=threshold), "id bigint, links bigint, root bigint"))
    links = found[0] if found else spark.createDataFrame([], "id bigint, links bigint, root bigint")
    for more in found[1:]:
        links = links.union(more)
    links = staged(links)
    reached = components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.join(counted, "id", "left").join(reached, "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    named = F.when(F.col("vec_id").isNotNull(), F.col("embedding"))
    return rows.withColumn("embedding", named).join(staged(groups), "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))

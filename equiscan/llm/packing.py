"""Pack documents into training sequences of a fixed number of tokens.

Every partition keeps a fixed number of open windows.  A piece goes to the open
window that it fills best; when it fits none, the fullest is emitted.  Windows
still open at the end are merged with those of other partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.word_ids import word_ids
from equiscan.llm.work import staged, texts_in

OPEN_WINDOWS = 32
# A gap of at least so many tokens is filled with the head of the next piece.
LEAST_HEAD = 32
# Leftover windows that one task merges.
MERGED_TOGETHER = 4096

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, complete boolean")


class OpenWindows:
    """Best-fit placement into at most ``count`` windows of ``size`` tokens."""

    def __init__(self, size: int, count: int = OPEN_WINDOWS):
        self.size, self.count, self.made = size, count, 0
        self.windows: dict[int, list] = {}
        self.used: dict[int, int] = {}

    def fullest(self) -> int:
        return max(self.used, key=lambda w: (self.used[w], -w))

    def close(self, window: int) -> list:
        del self.used[window]
        return self.windows.pop(window)

    def place(self, length: int, piece) -> list | None:
        """Put ``piece`` (at most ``size`` long) down; return the pieces of a window emitted for it."""
        fits = [w for w, used in self.used.items() if used + length <= self.size]
        emitted = None
        if fits:
            window = max(fits, key=lambda w: (self.used[w], -w))
        else:
            if len(self.windows) >= self.count:
                emitted = self.close(self.fullest())
            window, self.made = self.made, self.made + 1
            self.windows[window], self.used[window] = [], 0
        self.windows[window].append((window, self.used[window], piece))
        self.used[window] += length
        return emitted


def _pack(batches: Iterator[pa.RecordBatch], path: str, size: int, end_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    words, end = word_ids(path), np.array([end_id], "<u4").tobytes()
    part, open_windows, out = TaskContext.get().partitionId() << 33, OpenWindows(size), []

    def rows(pieces: list, complete: bool) -> None:
        out.extend((d, s, n, ids, total, part | w, at, complete) for w, at, (d, s, n, ids, total) in pieces)

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for given in batches:
        for doc_id, ids in zip(given["doc_id"].to_pylist(), words.ids(texts_in(given)), strict=True):
            ids += end
            total, start = len(ids) // 4, 0
            while start < total:
                length = min(size, total - start)
                used = open_windows.used.values()
                if not any(u + length <= size for u in used) and len(used) >= OPEN_WINDOWS:
                    gap = size - max(used)
                    length = gap if gap >= LEAST_HEAD else length
                piece = (doc_id, start, length, ids[4 * start : 4 * (start + length)], total)
                if emitted := open_windows.place(length, piece):
                    rows(emitted, True)
                start += length
        if len(out) >= 1000:
            yield batch()
    for window in list(open_windows.windows):
        full = open_windows.used[window] == size
        rows(open_windows.close(window), full)
    if out:
        yield batch()
    words.forget()  # the worker lives on, and later stages need its memory


def _merge(group, size: int):
    """Place whole leftover windows, longest first, into merged ones."""
    import pandas as pd

    merged, rows = OpenWindows(size, len(group)), []
    ordered = group.sort_values(["length", "sequence_id"], ascending=[False, True])
    for window, length in zip(ordered["sequence_id"], ordered["length"], strict=True):
        merged.place(int(length), int(window))
    names = {w: min(window for _, _, window in pieces) for w, pieces in merged.windows.items()}
    for pieces in merged.windows.values():
        rows += [(window, names[w], at) for w, at, window in pieces]
    return pd.DataFrame(rows, columns=["sequence_id", "merged_id", "shift"])


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of every ``docs(doc_id, text)`` row, packed into sequences of at most ``size`` tokens.

    One row per piece: doc_id, start (the document's tokens before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.
    Each document ends with ``end_id``; null texts count as empty and give that
    one token.  Rows that repeat a doc_id are packed one by one.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    schema = to_arrow_schema(spark.createDataFrame([], PIECES).schema)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    pieces = staged(texts.mapInArrow(partial(_pack, path=tokenizer, size=size, end_id=end_id, schema=schema), PIECES))
    left = pieces.where("not complete").groupBy("sequence_id").agg(F.sum("length").alias("length"))
    groups = 1 + pieces.where("not complete").select("sequence_id").distinct().count() // MERGED_TOGETHER
    merged = left.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups))).applyInPandas(
        lambda group: _merge(group, size), "sequence_id bigint, merged_id bigint, shift bigint")
    columns = ["doc_id", "start", "length", "ids", "doc_tokens"]
    return pieces.where("complete").select(*columns, "sequence_id", "offset").union(
        pieces.where("not complete").join(merged, "sequence_id").select(
            *columns, F.col("merged_id").alias("sequence_id"), (F.col("offset") + F.col("shift")).alias("offset")))

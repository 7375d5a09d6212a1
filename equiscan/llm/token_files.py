"""Token ids of a corpus as compressed, checksummed blocks in document order.

Ids are coded with a range asymmetric numeral system whose frequency table is
counted over the whole corpus and shared by all blocks.  A block holds whole
documents.  Its ids are dealt over interleaved lanes that are coded side by
side, and the lanes' states are saved at fixed distances, so a reader can start
at any block or any of its checkpoints, and decode many in parallel.

A block table is a folder of Parquet files with one row per block, and beside it
the frequency table:

``part, block``     place of the block in document order
``doc_ids, sizes``  the documents and how many ids each has
``first_id``        ids before this block within its part
``lanes, steps``    ids are padded to lanes * steps and coded row by row
``words``           32-bit code words of all lanes in reading order
``marks, states``   every ``MARK_STEPS`` steps: words read before, and the lanes' states
``crc32``           checksum of the block's ids as little-endian 32-bit integers
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm.word_ids import word_ids
from equiscan.llm.work import staged, texts_in

SCALE_BITS = 20
LANES = 4096
BLOCK_IDS = 1 << 21
MARK_STEPS = 128
_LOW = np.uint64(1 << 31)
_32 = np.uint64(32)

BLOCK_SCHEMA = ("part int, block int, doc_ids array<bigint>, sizes array<bigint>, first_id bigint, lanes int, steps int, "
                "words binary, marks array<bigint>, states binary, crc32 bigint")


class Frequencies:
    """Counts scaled to shares of ``2**SCALE_BITS``; every id that occurs keeps at least one."""

    def __init__(self, ids: list[int], counts: list[int]):
        self.ids = np.array(ids, np.uint32)
        spare = (1 << SCALE_BITS) - len(ids)
        if spare < 0:
            raise ValueError(f"more than {1 << SCALE_BITS} distinct ids")
        counts = np.array(counts, np.float64)
        share = 1 + np.floor(counts / max(counts.sum(), 1) * spare).astype(np.int64)
        if len(share):
            share[np.argmax(share)] += (1 << SCALE_BITS) - share.sum()
        self.share = share.astype(np.uint64)
        self.begin = (np.cumsum(share) - share).astype(np.uint64)
        self.at_slot = np.repeat(np.arange(len(share), dtype=np.uint32), share)
        self.symbol_of = np.zeros(int(self.ids.max()) + 1 if len(ids) else 0, np.uint32)
        self.symbol_of[self.ids] = np.arange(len(ids), dtype=np.uint32)


def encode_block(ids: np.ndarray, table: Frequencies) -> dict:
    """Code ``ids`` (not empty), last to first, so that reading runs forwards."""
    lanes = int(min(LANES, -(-len(ids) // 64)))
    steps = -(-len(ids) // lanes)
    symbols = np.zeros(lanes * steps, np.uint32)
    symbols[: len(ids)] = table.symbol_of[ids]
    symbols = symbols.reshape(steps, lanes)
    state = np.full(lanes, _LOW, np.uint64)
    words, states, scale = [], [], np.uint64(SCALE_BITS)
    for step in range(steps - 1, -1, -1):
        share, begin = table.share[symbols[step]], table.begin[symbols[step]]
        full = state >= share << np.uint64(63 - SCALE_BITS)
        words.append(state[full].astype("<u4"))
        state[full] >>= _32
        whole, rest = np.divmod(state, share)
        state = (whole << scale) + rest + begin
        if step % MARK_STEPS == 0:
            states.append(state.astype("<u8").tobytes())
    words.reverse()
    before = np.cumsum([0, *map(len, words)])
    return {"lanes": lanes, "steps": steps, "words": b"".join(w.tobytes() for w in words),
            "marks": [int(before[s]) for s in range(0, steps, MARK_STEPS)], "states": b"".join(reversed(states)),
            "crc32": zlib.crc32(ids.astype("<u4").tobytes())}


def decode_from(block: dict, table: Frequencies, mark: int, steps: int) -> np.ndarray:
    """``steps`` rows of ids from checkpoint ``mark`` of a block."""
    lanes, at = block["lanes"], block["marks"][mark]
    state = np.frombuffer(block["states"], "<u8", lanes, mark * lanes * 8).astype(np.uint64)
    words = np.frombuffer(block["words"], "<u4")
    out, slots, scale = np.empty((steps, lanes), np.uint32), np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
    for step in range(steps):
        slot = state & slots
        out[step] = symbol = table.at_slot[slot]
        state = table.share[symbol] * (state >> scale) + slot - table.begin[symbol]
        low = np.flatnonzero(state < _LOW)
        state[low] = state[low] << _32 | words[at : at + len(low)]
        at += len(low)
    return table.ids[out].ravel()


def decode_block(block: dict, table: Frequencies) -> np.ndarray:
    """All ids of a block; a wrong checksum is an error."""
    steps, n = block["steps"], sum(block["sizes"])
    parts = [decode_from(block, table, k, min(MARK_STEPS, steps - k * MARK_STEPS)) for k in range(len(block["marks"]))]
    ids = np.concatenate(parts)[:n] if parts else np.empty(0, np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
        raise ValueError(f"block {block['part']}/{block['block']} is damaged")
    return ids


def _pack(ids: np.ndarray) -> bytes:
    """Ids on their way between steps: byte planes of 16-bit numbers if all fit, compressed."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    planes = ids.astype(f"<u{width}").view(np.uint8).reshape(len(ids), width).T.tobytes()
    return width.to_bytes(1, "little") + len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    width, size = packed[0], int.from_bytes(packed[1:9], "little")
    planes = np.frombuffer(pa.decompress(packed[9:], size, "zstd", asbytes=True), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.uint32)


def _encode_texts(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """A row per text, then one with how often each id occurred in all of them."""
    words, end, counts = word_ids(path), np.array([end_id], "<u4").tobytes(), np.zeros(0, np.int64)
    for batch in batches:
        packed = []
        for found in words.ids(texts_in(batch)):
            ids = np.frombuffer(found + end, "<u4")
            packed.append(_pack(ids))
            if (top := int(ids.max())) >= len(counts):
                counts = np.concatenate([counts, np.zeros(top + 1 - len(counts), np.int64)])
            np.add.at(counts, ids, 1)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary()), pa.nulls(len(packed), pa.binary())], names=["doc_id", "packed", "counts"])
    yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts.astype("<i8").tobytes()])], names=["doc_id", "packed", "counts"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for raw in batch["counts"].to_pylist():
            counts = np.frombuffer(raw, "<i8")
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts[found])], names=["id", "n"])


def _write_blocks(batches: Iterator[pa.RecordBatch], table: Frequencies, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part, number, first = TaskContext.get().partitionId(), 0, 0
    doc_ids, ids, size = [], [], 0

    def block():
        row = {"part": part, "block": number, "doc_ids": doc_ids, "sizes": [len(x) for x in ids], "first_id": first}
        return pa.RecordBatch.from_pylist([row | encode_block(np.concatenate(ids), table)], schema)

    for batch in batches:
        for doc_id, packed in zip(batch["doc_id"].to_pylist(), batch["packed"].to_pylist(), strict=True):
            doc_ids.append(doc_id)
            ids.append(_unpack(packed))
            size += len(ids[-1])
            if size >= BLOCK_IDS:
                yield block()
                number, first, doc_ids, ids, size = number + 1, first + size, [], [], 0
    if ids:
        yield block()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of every ``docs(doc_id, text)`` row to ``path`` in ascending doc_id order.

    ``tokenizer`` is a tokenizers JSON file that every executor can open.  Each
    document ends with ``end_id``.  Null texts count as empty; null doc_ids come
    first; rows that repeat a doc_id are all written.  An empty table gives a
    block table without rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    coded = staged(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInArrow(
        partial(_encode_texts, path=tokenizer, end_id=end_id), "doc_id bigint, packed binary, counts binary"), "none")
    counts = coded.where("counts IS NOT NULL").select("counts").mapInArrow(_counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    counts.orderBy("id").coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(read_frequencies(spark, path))
    schema = to_arrow_schema(spark.createDataFrame([], BLOCK_SCHEMA).schema)
    ordered = coded.where("packed IS NOT NULL").select("doc_id", "packed").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "packed")
    ordered.mapInArrow(lambda batches: _write_blocks(batches, table.value, schema), BLOCK_SCHEMA).write.option(
        "compression", "none").parquet(f"{path}/blocks")


def read_frequencies(spark: SparkSession, path: str) -> Frequencies:
    """The shared table: one row per id that occurs, so its size is bounded by the vocabulary."""
    rows = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()
    return Frequencies([r.id for r in rows], [r.n for r in rows])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document of a block table, read in parallel.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    table = spark.sparkContext.broadcast(read_frequencies(spark, path))
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written part reaches the driver, to turn counts into offsets.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n"))
    before, total = {}, 0
    for row in sizes.orderBy("part").collect():
        before[row.part], total = total, total + row.n
    before = spark.sparkContext.broadcast(before)
    columns = ["part", "block", "doc_ids", "sizes", "first_id", "lanes", "steps", "words", "marks", "states", "crc32"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                ids = decode_block(block, table.value).astype("<u4")
                ends = np.cumsum(block["sizes"])
                starts = ends - block["sizes"]
                raw = ids.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["first_id"] + before.value[block["part"]], pa.int64()),
                    pa.array(block["sizes"], pa.int64()), pa.array([raw[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.select(columns).mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")

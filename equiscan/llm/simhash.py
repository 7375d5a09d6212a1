"""Near-duplicate documents by 64-bit similarity fingerprints.

Fingerprints link when they differ in few bits.  Candidates come from a
covering family of bit masks: every pair within the radius agrees on all kept
bits of at least one mask, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.components import components
from equiscan.llm.work import staged, texts_in

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority bits over the hashes of all word shingles, repeats included; 0 without words.

    A-Z are lower-cased; words are separated by blanks.  A shorter text is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][: max(1, len(words) - shingle_words + 1)]
    ends = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    view = memoryview(joined)
    hashes = np.array([xxh64_intdigest(view[a:b], SEED) for a, b in zip(starts, ends, strict=True)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t, shingle_words) for t in texts_in(batch)], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "fingerprint"])


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """``2**(radius+1) - 1`` masks; any ``radius`` bits are left out together by one of them at least.

    Bit i carries a non-zero vector of radius+1 binary digits, and mask v keeps
    the bits whose vector has an odd product with v.  The vectors of ``radius``
    bits leave a non-zero v free that is even with all of them.
    """
    size = 1 << (radius + 1)
    return [sum(1 << i for i in range(bits) if ((i % (size - 1) + 1) & v).bit_count() % 2) for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all ``prints(fingerprint)`` within ``radius`` differing bits (0 to 2), and no others.

    Fingerprints that share the kept bits of a mask may still differ in many of
    the others, and thousands may share them.  They are not compared in pairs:
    two are within 2 bits exactly when some value is within 1 bit of both, so
    each sends itself to the values one left-out bit away, and all that meet at
    a value link to the smallest there.  With radius 2 that gives chains whose
    every step is within the radius.
    """
    if radius != 2:
        raise ValueError("the meeting values below are those of radius 2")
    prints = prints.select("fingerprint").distinct()
    masks = F.array(*(F.lit(_signed(m)) for m in covering_masks(radius)))
    keyed = prints.select("fingerprint", F.explode(masks).alias("mask")).withColumn(
        "kept", F.col("fingerprint").bitwiseAND(F.col("mask")))
    shared = keyed.groupBy("mask", "kept").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most")).where("least <> most")
    met = keyed.join(shared, ["mask", "kept"], "left_semi").groupBy("fingerprint").agg(
        F.bit_or(F.bitwise_not("mask")).alias("left_out"))
    singles = F.array(F.lit(0).cast("bigint"), *(F.lit(_signed(1 << i)) for i in range(BITS)))
    bits = F.filter(singles, lambda bit: bit.bitwiseAND(F.col("left_out")) == bit)
    at = met.select("fingerprint", F.explode(bits).alias("bit")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("value"))
    least = at.groupBy("value").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("most")).where("b <> most").drop("most")
    return at.join(least, "value").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every ``docs(doc_id, text)`` row.

    ``component_id`` is the smallest doc_id reachable over links, itself
    included.  Null and blank texts have fingerprint 0 and link like others.
    Equal fingerprints are one node, so copies cost no links.  A row without
    doc_id links nothing to others by its id but gets the component of its text.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    prints = staged(texts.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), "doc_id bigint, fingerprint bigint"))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    found = components(fingerprint_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = staged(grouped.join(least, "component").select("fingerprint", "component_id"))
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest doc_id.

    Rows without doc_id stay: nothing tells them apart from one another.  All columns are kept.
    """
    found = near_duplicates(docs, shingle_words, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")

"""Exact duplicates among whole texts, found by exchanging compressed fingerprints.

Each partition sends the sorted fingerprints of its texts, Golomb-coded, to the
owners of the fingerprint ranges, and gets back one bit for each: seen elsewhere
too or not.  Only suspects' texts are then shuffled and compared byte by byte.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.exchange import ask_owners
from equiscan.llm.work import staged

# Bits of the exchanged fingerprints beyond those that number the rows: about one text in a thousand is
# suspected wrongly, which costs a comparison but never a wrong result.
SPARE_BITS = 10
_BLANKS = re.compile(rb"[\x20\t-\r]+")


def normalised(text: bytes | None) -> bytes:
    """Each run of blanks as one space; null as empty."""
    return _BLANKS.sub(b" ", text or b"")


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct non-negative integers as Golomb-coded gaps with a power of two as divisor.

    The quotients' unary codes and the remainders are kept apart, so both can be
    written and read as whole arrays.
    """
    gaps = np.diff(values.astype(np.int64), prepend=-1) - 1
    low = max(0, int(np.log2(max(1.0, gaps.mean() * 0.69)))) if len(gaps) else 0
    ends = np.cumsum((gaps >> low) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(low)) & 1
    unary = np.packbits(unary).tobytes()
    return struct.pack("<IBI", len(values), low, len(unary)) + unary + np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(data: bytes) -> np.ndarray:
    count, low, size = struct.unpack_from("<IBI", data)
    head = struct.calcsize("<IBI")
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, size, head)))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    rest = np.unpackbits(np.frombuffer(data, np.uint8, offset=head + size), count=count * low).reshape(count, low)
    gaps = (quotients.astype(np.int64) << low) + rest.astype(np.int64) @ (1 << np.arange(low, dtype=np.int64))
    return np.cumsum(gaps + 1) - 1


def _fingerprint(digest: bytes, bits: int) -> int:
    return int.from_bytes(digest[:8], "big") >> (64 - bits)


def _ask(rows: Iterator, owners: int, bits: int) -> Iterator[tuple[int, bytes]]:
    found, twice = set(), set()
    for _, text in rows:
        print_ = _fingerprint(hashlib.sha256(normalised(text)).digest(), bits)
        (twice if print_ in found else found).add(print_)
    values = np.array(sorted(found), np.int64)
    repeated = np.array([v in twice for v in values.tolist()], bool)
    bounds = np.searchsorted(values, [(k << bits) // owners for k in range(owners + 1)])
    for owner, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            coded = golomb_encode(values[a:b])
            yield owner, struct.pack("<I", len(coded)) + coded + np.packbits(repeated[a:b]).tobytes()


def _answer(messages: list[bytes]) -> Iterator[bytes]:
    sent = []
    for message in messages:
        size = struct.unpack_from("<I", message)[0]
        values = golomb_decode(message[4 : 4 + size])
        sent.append((message[4 : 4 + size], values, np.unpackbits(np.frombuffer(message, np.uint8, offset=4 + size), count=len(values)).astype(bool)))
    values, counts = np.unique(np.concatenate([v for _, v, _ in sent] + [v[r] for _, v, r in sent]), return_counts=True) if sent else ([], [])
    seen_again = values[counts > 1] if len(values) else values
    for coded, own, _ in sent:
        yield struct.pack("<I", len(coded)) + coded + np.packbits(np.isin(own, seen_again)).tobytes()


def _suspects(replies: Iterable[bytes]) -> set[int]:
    found: set[int] = set()
    for reply in replies:
        size = struct.unpack_from("<I", reply)[0]
        values = golomb_decode(reply[4 : 4 + size])
        bits = np.unpackbits(np.frombuffer(reply, np.uint8, offset=4 + size), count=len(values)).astype(bool)
        found.update(values[bits].tolist())
    return found


def _mark(rows: Iterator, bits: int) -> Iterator[tuple]:
    suspects: set[int] = set()
    sent: dict[bytes, bytes] = {}
    for (doc_id, text), replies in rows:
        if replies is not None:
            suspects = _suspects(replies)
        text = normalised(text)
        digest = hashlib.sha256(text).digest()
        if _fingerprint(digest, bits) not in suspects:
            yield doc_id, digest.hex(), False, None
        elif digest not in sent:
            sent[digest] = text
            yield doc_id, digest.hex(), True, bytearray(text)
        elif sent[digest] == text:  # compared here; one copy per partition travels
            yield doc_id, digest.hex(), True, None
        else:
            raise ValueError(f"different texts share the SHA-256 {digest.hex()}")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every ``docs(doc_id, text)`` row.

    Texts are equal when they are identical after each run of blanks became one
    space; null counts as empty.  ``keep_id`` is the smallest doc_id of the equal
    texts, null if none has one.  Rows that repeat the kept doc_id are all kept.

    ``docs`` is read twice and must give its rows in the same order, as files and
    checkpoints do.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).rdd.map(tuple)
    bits = min(60, docs.count().bit_length() + SPARE_BITS)
    found = ask_owners(rows, partial(_ask, bits=bits), _answer).mapPartitions(partial(_mark, bits=bits))
    marked = staged(spark.createDataFrame(found, "doc_id bigint, text_sha256 string, suspect boolean, text binary", verifySchema=False))
    same = F.min("text").eqNullSafe(F.max("text"))
    groups = marked.where("suspect").groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"),
        F.when(~same, F.raise_error(F.lit("different texts share a SHA-256"))).alias("error")).where("error IS NULL").drop("error")
    repeated = marked.where("suspect").select("doc_id", "text_sha256").join(groups, "text_sha256")
    single = marked.where("not suspect").select("text_sha256", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    return repeated.select("text_sha256", "doc_id", "keep_id", "group_size").union(single).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

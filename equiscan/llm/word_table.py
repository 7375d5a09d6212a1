"""Encode a corpus through a table of its distinct words, and decode it through the pieces' table.

Partitions send their distinct words to the words' owners.  An owner encodes
each distinct word once, however many partitions sent it, and returns the ids
in the order of the words.  The ids of a text are then those of its words by
position.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.exchange import ask_owners
from equiscan.llm.word_ids import WordIds, pieces


def _ask(rows: Iterator, owners: int) -> Iterator[tuple[int, bytes]]:
    words: set[bytes] = set()
    for _, text in rows:
        words.update(bytes(text or b"").split())
    owned: list[list[bytes]] = [[] for _ in range(owners)]
    for word in words:
        owned[zlib.crc32(word) % owners].append(word)
    for owner, found in enumerate(owned):
        if found:
            # Sorted words share beginnings and compress well; none contains a line break.
            yield owner, zlib.compress(b"\n".join(sorted(found)), 1)


def _pack(words: bytes, ids: list[bytes]) -> bytes:
    sizes = np.array([len(x) // 4 for x in ids], "<u4").tobytes()
    return len(words).to_bytes(4, "little") + words + len(ids).to_bytes(4, "little") + zlib.compress(sizes + b"".join(ids), 1)


def _unpack(reply: bytes) -> Iterator[tuple[bytes, bytes]]:
    at = 4 + int.from_bytes(reply[:4], "little")
    count = int.from_bytes(reply[at : at + 4], "little")
    raw = zlib.decompress(reply[at + 4 :])
    ends = (4 * (count + np.cumsum(np.frombuffer(raw, "<u4", count), dtype=np.int64))).tolist()
    yield from zip(zlib.decompress(reply[4:at]).split(b"\n"), (raw[a:b] for a, b in zip([4 * count, *ends], ends)), strict=True)


def _answer(messages: list[bytes], path: str) -> Iterator[bytes]:
    encoder = WordIds(path)
    lists = [zlib.decompress(m).split(b"\n") for m in messages]
    words = set().union(*lists)
    table = dict(zip(words, encoder.encode_words(words), strict=True))
    for message, own in zip(messages, lists, strict=True):
        yield _pack(message, [table[w] for w in own])


def encode_corpus(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """(doc_id, ids) for every ``docs(doc_id, text)`` row, ids as little-endian unsigned 32-bit integers.

    They equal the tokenizer's own without special tokens, truncation and
    padding.  ``tokenizer`` is a tokenizers JSON file that drops white space and
    that every executor can open.  With ``decoded`` the ids are also turned back
    into the column ``text``.  Null and blank texts have no ids.  Rows may repeat
    or lack a doc_id.  ``docs`` is read twice and must give its rows in the same
    order, as files and checkpoints do.
    """
    schema = "doc_id bigint, ids binary" + ", text string" * decoded
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], schema)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).rdd.map(tuple)

    def encode(given: Iterator) -> Iterator[tuple]:
        table: dict[bytes, bytes] = {}
        for (doc_id, text), replies in given:
            for reply in replies or ():
                table.update(_unpack(reply))
            ids = b"".join(map(table.__getitem__, bytes(text or b"").split()))
            yield (doc_id, bytearray(ids), decode(ids, tokenizer)) if decoded else (doc_id, bytearray(ids))

    found = ask_owners(rows, _ask, lambda messages: _answer(messages, tokenizer)).mapPartitions(encode)
    return docs.sparkSession.createDataFrame(found, schema, verifySchema=False)


def decode(ids: bytes, tokenizer: str) -> str:
    """The text of ``ids`` as the tokenizer's decoder gives it: each id's piece from the vocabulary, joined by spaces."""
    return b" ".join(map(pieces(tokenizer).__getitem__, np.frombuffer(ids, "<u4").tolist())).decode()

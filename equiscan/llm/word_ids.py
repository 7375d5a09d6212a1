"""Token ids of whole texts, with each distinct word encoded once in a while per worker.

The tokenizers used here lower-case, drop white space and never merge across it,
so the ids of a text are those of its blank-separated words in a row.  Most words
of a corpus repeat; looking their ids up is many times faster than encoding them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words and word stems whose ids one worker keeps, about 200 bytes each.
KEPT_WORDS = 350_000
KEPT_STEMS = 800_000
# Bytes of text whose words are looked up together.
TOGETHER = 8_000_000

# Marks that end a word as a token run of their own.
_MARKS = b".,;:!?#$%&*|"
# Byte-level vocabularies write these bytes as themselves, and the others as characters from 256 on, in order.
_PLAIN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_WRITTEN = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PLAIN)}


class _Words(dict):
    """Ids by word, encoded when first asked for."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class WordIds:
    """``ids(texts)``: little-endian unsigned 32-bit ids of UTF-8 texts.

    ``path`` is a tokenizers JSON file for byte-level BPE whose normalizer
    lower-cases and whose pre-tokenizer removes white space and splits letters
    from marks.  Truncation and padding set in the file are switched off.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.words = _Words(self._word)
        self.stems: dict[str, bytes] = {}
        self.marks: dict[bytes, bytes] = {b"": b""}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        stem = word.rstrip(_MARKS)
        text = stem.decode().lower()
        # Letters of the Latin blocks need no normalizing, so the model can take them directly.
        if not text.isalpha() or not text.isascii() and max(text) >= "ɐ":
            return self._whole(word.decode())
        if (ids := self.stems.get(text)) is None:
            if len(self.stems) >= KEPT_STEMS:
                self.stems.clear()
            written = text.encode().decode("latin-1").translate(_WRITTEN)
            ids = self.stems[text] = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(written)])
        marks = word[len(stem) :]
        if marks not in self.marks:
            if len(self.marks) >= KEPT_WORDS:
                self.marks = {b"": b""}
            self.marks[marks] = self._whole(marks.decode())
        return ids + self.marks[marks]

    def forget(self) -> None:
        """Give back the memory of all words looked up so far."""
        self.words.clear()
        self.stems.clear()
        self.marks = {b"": b""}

    def encode_words(self, words: Iterable[bytes]) -> list[bytes]:
        return list(map(self._word, words))

    def ids(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """The ids of each text.  Each distinct word of about ``TOGETHER`` bytes of text is looked up once."""
        group, size = [], 0
        for text in texts:
            text = text or b""
            # Fewer distinct words; not where capitals matter, in special tokens and before combining accents.
            if b"<|" not in text and b"\xcc" not in text and b"\xcd" not in text:
                text = text.lower()
            group.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._group(group)
                group, size = [], 0
        if group:
            yield from self._group(group)

    def _group(self, texts: list[bytes]) -> Iterator[bytes]:
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
        _, ends, ids = pa.array([self.words[word] for word in distinct], pa.large_binary()).take(coded.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        ids = memoryview(ids or b"")
        return (bytes(ids[a:b]) for a, b in pairwise(ends))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's own encoder for ``path``, kept between tasks."""
    return WordIds(path)


@lru_cache(maxsize=2)
def pieces(path: str) -> list[bytes]:
    """The vocabulary's pieces by id.  Only for tokenizers whose decoder joins pieces by spaces."""
    with open(path, encoding="utf-8") as file:
        table = json.load(file)
    if table["decoder"] is not None:
        raise ValueError("this tokenizer's decoder does more than join pieces")
    by_id = {i: piece for piece, i in table["model"]["vocab"].items()} | {t["id"]: t["content"] for t in table["added_tokens"]}
    return [by_id.get(i, "").encode() for i in range(max(by_id) + 1)]

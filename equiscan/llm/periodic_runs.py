"""Stretches of text that repeat with a period, found on grammar-compressed word ids.

The texts of a batch are compressed together by pair replacement (Re-Pair), so that
phrases and whole texts that occur many times become one symbol.  A run lies either
inside one half of a symbol, or across the boundary of its halves.  Runs across a
boundary are looked for once per symbol, carried to every place the symbol stands,
and joined to maximal stretches there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from equiscan.llm.work import texts_in

# A run is at least so many words, and so many periods, long.
LEAST_WORDS, LEAST_PERIODS = 6, 4
# Words of texts that are compressed together; a longer text is compressed alone.
TOGETHER = 1_000_000
# Comparisons made at once.
AT_ONCE = 4_000_000
# An odd factor for window fingerprints: equal windows have equal ones, and finds are compared word by word.
FACTOR = np.uint64(0x9E3779B97F4A7C15)

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>"


class Grammar:
    """Symbols of two halves each, made by pair replacement from texts of word ids.

    ``middle``, ``left`` and ``right`` give one place of each symbol: where its
    halves meet in the concatenated texts, and the words of each half.
    """

    def __init__(self, words: np.ndarray, texts: np.ndarray):
        self.middle, self.left, self.right, self.halves, self.rounds = [], [], [], [], [0]
        self.made = self.first = int(words.max(initial=-1)) + 1
        symbols, starts, text = words.astype(np.int64), np.arange(len(words)), texts
        sizes = np.ones(len(words), np.int64)
        while len(symbols) > 1:
            together = np.flatnonzero(text[1:] == text[:-1])
            if not len(together):
                break
            pairs = symbols[together] << 32 | symbols[together + 1]
            now = self._most_frequent(together, pairs)
            chosen = together[now]
            used, first, new = np.unique(pairs[now], return_index=True, return_inverse=True)
            one = chosen[first]
            self.middle.append(starts[one + 1])
            self.left.append(sizes[one])
            self.right.append(sizes[one + 1])
            self.halves.append(np.stack([used >> 32, used & 0xFFFFFFFF], 1))
            self.rounds.append(self.rounds[-1] + len(used))
            symbols[chosen], self.made = self.made + new, self.made + len(used)
            sizes[chosen] += sizes[chosen + 1]
            stay = np.ones(len(symbols), bool)
            stay[chosen + 1] = False
            symbols, starts, sizes, text = symbols[stay], starts[stay], sizes[stay], text[stay]
        self.roots, self.starts = symbols, starts
        self.middle, self.left, self.right = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (self.middle, self.left, self.right))
        self.halves = np.concatenate(self.halves) if self.halves else np.zeros((0, 2), np.int64)

    @staticmethod
    def _most_frequent(at: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Which pairs to replace now: those more frequent than both that overlap them; of equal ones in a row, every other.

        Pairs are counted by a short fingerprint, so a rare one may now and then
        count as frequent; that makes the grammar larger, not wrong.
        """
        mixed = pairs.astype(np.uint64) * FACTOR
        slots = (mixed >> np.uint64(62 - len(at).bit_length())).astype(np.int64)
        rank = np.bincount(slots)[slots].astype(np.uint64) << np.uint64(32) | mixed >> np.uint64(33) << np.uint64(1)
        joined = at[1:] == at[:-1] + 1
        again = np.flatnonzero(joined & (pairs[1:] == pairs[:-1])) + 1
        if len(again):  # the first, third, fifth... of equal pairs in a row go before the others
            new = np.ones(len(again), bool)
            new[1:] = again[1:] != again[:-1] + 1
            place = np.arange(len(again))
            odd = (place - np.maximum.accumulate(np.where(new, place, 0))) % 2 == 1
            rank[again[new] - 1] += np.uint64(1)
            rank[again[odd]] += np.uint64(1)
        best = np.ones(len(at), bool)
        best[1:] &= ~joined | (rank[1:] > rank[:-1])
        best[:-1] &= ~joined | (rank[:-1] >= rank[1:])
        return best

    def places(self, wanted: np.ndarray) -> Iterator[tuple[int, int]]:
        """(symbol, start) for every place where one of the ``wanted`` symbols stands, numbered from 0."""
        holds = np.zeros(self.made, bool)
        holds[self.first + wanted] = True
        inside = holds.copy()
        for a, b in zip(self.rounds, self.rounds[1:]):  # halves are made in earlier rounds than the whole
            inside[self.first + a : self.first + b] |= inside[self.halves[a:b]].any(1)
        size = self.left
        some = inside[self.roots]
        todo = list(zip(self.roots[some].tolist(), self.starts[some].tolist(), strict=True))
        while todo:
            symbol, at = todo.pop()
            rule = symbol - self.first
            if rule < 0:
                continue
            if holds[symbol]:
                yield rule, at
            first, second = self.halves[rule].tolist()
            todo += [(s, a) for s, a in ((first, at), (second, at + int(size[rule]))) if inside[s]]


def _prints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running fingerprints of the words before each place, and what makes those of windows comparable."""
    inverse = np.full(len(words) + 1, pow(int(FACTOR), -1, 2**64), np.uint64)
    powers = np.full(len(words) + 1, FACTOR, np.uint64)
    inverse[0] = powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return (np.concatenate([np.zeros(1, np.uint64), np.cumsum((words.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64)]),
            np.multiply.accumulate(inverse))


def _stretch(words: np.ndarray, at: int, period: int, low: int, high: int) -> tuple[int, int]:
    """The longest stretch around ``at``, from ``low`` to ``high`` at most, whose words recur after ``period``."""
    start, end, step = at, at + period, 64
    while start > low:
        a = max(low, start - step)
        differ = np.flatnonzero(words[a:start] != words[a + period : start + period])
        if len(differ):
            start = a + int(differ[-1]) + 1
            break
        start, step = a, 2 * step
    step = 64
    while end < high:
        b = min(high, end + step)
        differ = np.flatnonzero(words[end:b] != words[end - period : b - period])
        if len(differ):
            end += int(differ[0])
            break
        end, step = b, 2 * step
    return start, end


def _across(words: np.ndarray, g: Grammar) -> Iterator[tuple[int, int, int, int]]:
    """(symbol, start within it, length, period) of runs across the boundary of each symbol's halves.

    Periods are looked for by size: in a run with a period of L/2 to L words, L + 1
    excluded, one of five windows of L words before the boundary recurs after
    exactly one period.  So each symbol costs a few comparisons a word.
    """
    before, level = _prints(words)
    low, high = g.middle - g.left, g.middle + g.right
    rules = np.arange(len(low))
    runs: dict[int, list[tuple[int, int, int]]] = {}
    width = 1
    while True:
        half = max(1, width // 2)
        periods = np.arange(width // 2 + 1, width + 1)
        rules = rules[(high - low)[rules] >= max(LEAST_WORDS, LEAST_PERIODS * int(periods[0]))]
        if not len(rules):
            return
        # One fingerprint per window; a window beyond the end has one of its own.
        windows = np.concatenate([(before[width:] - before[:-width]) * level[:-width], np.arange(2 * width, dtype=np.uint64)])
        found = set()
        size = max(1, AT_ONCE // len(periods))
        for back in range(5):
            at = g.middle[rules] - back * half
            fits = (at >= low[rules]) & (at + width + periods[0] <= high[rules])
            own, at = rules[fits], at[fits]
            for k in range(0, len(own), size):
                some = at[k : k + size]
                same = windows[some[:, None] + periods] == windows[some][:, None]
                hit = np.flatnonzero(same.any(1))
                found.update(zip(own[k + hit].tolist(), some[hit].tolist(), periods[same[hit].argmax(1)].tolist(), strict=True))
        for rule, at, period in found:
            # A window inside a run of a shorter period recurs after multiples of it too: nothing new.
            known = runs.setdefault(rule, [])
            if at + period > high[rule] or any(a <= at and at + period + width <= b and period % q == 0 for a, b, q in known):
                continue
            start, end = _stretch(words, at, period, int(low[rule]), int(high[rule]))
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                known.append((start, end, period))
                yield rule, start - int(low[rule]), end - start, period
        width *= 2


def runs_of(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in concatenated texts of word ids; ``texts`` tells each word's text."""
    if not len(words):
        return []
    g = Grammar(words, texts)
    by_symbol: dict[int, set] = {}
    for rule, *run in _across(words, g):
        by_symbol.setdefault(rule, set()).add(tuple(run))
    pieces = {(period, at + start, at + start + length) for rule, at in g.places(np.array(sorted(by_symbol), np.int64))
              for start, length, period in by_symbol[rule]} if by_symbol else set()
    # Pieces of one period that share as many words belong to one stretch.
    joined: list[list[int]] = []
    for period, start, end in sorted(pieces):
        if joined and joined[-1][0] == period and start + period <= joined[-1][2]:
            joined[-1][2] = max(joined[-1][2], end)
        else:
            joined.append([period, start, end])
    least: dict[tuple[int, int], int] = {}
    edges = np.flatnonzero(np.diff(texts)) + 1
    for period, start, end in joined:  # ascending periods: a multiple of a stretch's period comes later
        k = int(np.searchsorted(edges, start, "right"))
        low, high = int(edges[k - 1]) if k else 0, int(edges[k]) if k < len(edges) else len(words)
        least.setdefault(_stretch(words, start, period, low, high), period)
    return sorted((start, end - start, period) for (start, end), period in least.items())


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and words of successive texts, about ``TOGETHER`` words at a time."""
    ids, texts, count = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_in(batch), strict=True):
            words = (text or b"").split()  # of bytes: at space, tab, line feed, vertical tab, form feed and return only
            if count and count + len(words) > TOGETHER:
                yield ids, texts
                ids, texts, count = [], [], 0
            ids.append(doc_id)
            texts.append(words)
            count += len(words)
    if ids:
        yield ids, texts


def _find(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for ids, texts in _together(batches):
        numbers: dict[bytes, int] = {}
        words = np.fromiter((numbers.setdefault(w, len(numbers)) for text in texts for w in text), np.int64)
        sizes = np.array([len(text) for text in texts])
        starts = np.cumsum(sizes) - sizes
        runs: list[list[dict]] = [[] for _ in texts]
        repeated = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs_of(words, np.repeat(np.arange(len(texts)), sizes)):
            text = int(np.searchsorted(starts, start, "right")) - 1
            runs[text].append({"start": start - int(starts[text]), "length": length, "period": period})
            repeated[start + period] += 1
            repeated[start + length] -= 1
        kept = np.cumsum(repeated) == 0
        for a in range(0, len(texts), 256):  # small batches: a text may be very long
            some = range(a, min(a + 256, len(texts)))
            left = [b" ".join(texts[i] if not runs[i] else [w for w, k in zip(texts[i], kept[starts[i] :], strict=False) if k]) for i in some]
            columns = [ids[a : a + 256], sizes[a : a + 256], [runs[i] for i in some], left]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every ``docs(doc_id, text)`` row, repeated and null ids included.

    Words are what ASCII white space separates.  A run is a stretch of words, at
    least 6 and at least 4 periods long, in which words one period apart are
    equal; its period is the smallest such, and no neighbouring word extends it.
    ``runs`` is ordered by start, then period.  ``collapsed`` is the text, as UTF-8
    bytes with single spaces, without the words that any run has after its first
    period.  Null and empty texts have no words and no runs.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                        ("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), ("collapsed", pa.binary())])
    rows = docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "CAST(text AS binary) AS text")
    return rows.mapInArrow(lambda batches: _find(batches, schema), f"doc_id bigint, n_words bigint, {RUNS}, collapsed binary")

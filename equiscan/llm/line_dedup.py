"""Drop lines that repeat an earlier line of the corpus, up to a few edits.

Longer lines may differ by more edits.  Of 2t+1 edits between two lines, at most t
lie in the first half or at most t in the second.  That half is cut into t+1
segments, counted from the line's own end: one of them, number i, is unchanged and
has moved by at most i bytes.  Every line gives substrings at a few places of each
segment, chosen so that any such move brings two of them together.  Lines that meet
are compared by edit distance.

Most substrings occur in one line only.  To find the others, chunks of lines send short
hashes to the owners of hash ranges and hear which of them other lines have too.  Only these
meet, with counts of thirty kinds of bytes, which rule out nearly all chance meetings.
Texts are compared only for the pairs that are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.edit_distance import within_edits
from equiscan.llm.work import staged, texts_in

# (bytes, edits): lines from so many bytes on may differ by so many edits, about one in 20 bytes.
# Shorter lines go only if they are equal to an earlier one: an edit can make another word or number of them.
EDITS = ((20, 1), (40, 2), (60, 3), (100, 5), (140, 7), (180, 9), (220, 11), (300, 15), (420, 21), (580, 29))
# For each i, places from 0 to i that have every number up to i among their differences.
_RULERS = (
    (0,), (0, 1), (0, 1, 2), (0, 1, 3), (0, 1, 2, 4), (0, 1, 2, 5), (0, 1, 4, 6), (0, 1, 2, 3, 7), (0, 1, 2, 5, 8), (0, 1, 2, 6, 9), (0, 1, 2, 3, 6, 10),
    (0, 1, 2, 3, 7, 11), (0, 1, 2, 3, 8, 12), (0, 1, 2, 6, 10, 13), (0, 1, 2, 3, 4, 9, 14), (0, 1, 2, 3, 4, 10, 15),
)
# Lines that one comparison task holds of a crowded key; keys with more are compared tile by tile.
TILE = 1024
# A key is crowded if one of its lines resembles more than so many earlier ones, or if it has too many lines to say.
PARTNERS = 64
MOST_LINES = 8192
# Keys that a chunk of lines sends in one set of messages, about as many as one owner gets, and bits of a key beyond those that number the owners.
KEYS_SENT = 1 << 19
KEY_BITS = 25
# Lowest bits of a key, which tell its half and segment.
_PLACE = np.uint64(5)
_CHUNK = 1 << 18
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
# Bytes in thirty classes: a common letter has its own, all others share the last ten.
_COMMON = {x & 63: k for k, x in enumerate(b" etaoinsrhldcumfpgwy")}
_CLASSES = np.array([_COMMON.get(x & 63, 20 + x % 10) for x in range(256)])
_APART = np.minimum(np.arange(16), 16 - np.arange(16)).astype(np.uint8)
_MESSAGE = "owner bigint, chunk bigint, message binary"


def same_edits(most: int, least: int) -> tuple[tuple[int, int], ...]:
    """``most`` edits for all lines of at least ``least`` bytes, in classes of length so that longer lines have longer segments."""
    return tuple((least << k, most) for k in range(8))


def edits_allowed(lengths: np.ndarray, edits: tuple[tuple[int, int], ...]) -> np.ndarray:
    """The edits allowed between lines of the given lengths and longer ones."""
    return np.array([0, *(most for _, most in edits)])[np.searchsorted([least for least, _ in edits], lengths, "right")]


def substrings(half: int, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Starts, segment numbers and common size of the substrings that ``half`` bytes give for up to ``most`` edits in the whole line."""
    count = most // 2 + 1
    size = (half - count * (count - 1) // 2) // count
    if size < 1:  # too short for segments: all such lines meet
        return np.zeros(1, np.int64), np.zeros(1, np.int64), 0
    places = [(i * size + i * (i - 1) // 2 + mark, i) for i in range(count) for mark in _RULERS[i]]
    return *np.array(places).T, size


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class SubstringHash:
    """Hashes of any substrings of one buffer, from running sums."""

    def __init__(self, data: bytes):
        size = 1 << max(18, len(data).bit_length())
        self.back = _powers(_INVERSE, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[np.frombuffer(data, np.uint8)] * _powers(_BASE, size)[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, size: int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.back[start]


def line_keys(lines: list[bytes], edits: tuple[tuple[int, int], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their line numbers; lines within the edits allowed for the shorter one have a key in common."""
    length = np.array([len(x) for x in lines], np.int64)
    begin = np.cumsum(length) - length
    hashed = SubstringHash(b"".join(lines))
    keys, numbers = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    ends = [least for least, _ in edits[1:]] + [1 << 62]
    for kind, ((least, most), end) in enumerate(zip(edits, ends, strict=True)):
        # The longer line of a pair may lie beyond the class.
        own = np.flatnonzero((length >= least) & (length < end + most))
        starts, segment, size = substrings(least // 2, most)
        # Lines meet those of similar length: each has its own range of lengths and that of lines up to ``most`` longer.
        span = 16 * most + 1
        lengths, longer = length[own] // span, (length[own] + most) // span
        for side, at in enumerate((begin[own, None] + starts, (begin + length)[own, None] - size - starts)):
            key = hashed(at, size)
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + ((kind * 2 + side) * 16 + segment).astype(np.uint64) * np.uint64(_BASE)
            for some, near in ((slice(None), lengths), (longer > lengths, longer)):
                own_key = key[some] + near[some, None].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
                keys.append((own_key >> _PLACE << _PLACE | (side * 16 + segment).astype(np.uint64)).ravel())
                numbers.append(np.repeat(own[some], len(starts)))
    return np.concatenate(keys).view(np.int64), np.concatenate(numbers)


def sketches(lines: list[bytes], edits: tuple[tuple[int, int], ...]) -> np.ndarray:
    """Sixteen bytes for each line as two longs: counts of thirty classes of bytes, modulo 16, and the edits allowed."""
    counts = np.array([np.bincount(_CLASSES[np.frombuffer(x, np.uint8)], minlength=30) for x in lines]).reshape(-1, 30) & 15
    allowed = edits_allowed(np.array([len(x) for x in lines], np.int64), edits)
    return np.column_stack([counts[:, :15] | counts[:, 15:] << 4, allowed]).astype(np.uint8).view(np.int64)


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the sketches leave it open that lines are within the edits allowed: each changes two counts by one at most."""
    a, b = np.ascontiguousarray(a).view(np.uint8), np.ascontiguousarray(b).view(np.uint8)
    apart = _APART[(a - b) & 15] + _APART[((a >> 4) - (b >> 4)) & 15]
    return apart[:, :15].sum(1, dtype=np.int64) <= 2 * np.minimum(a[:, 15], b[:, 15]).astype(np.int64)


def _lines(docs: DataFrame, least: int) -> DataFrame:
    """(rank, at, number, text) of all lines that are not blank; ``at`` numbers the rows of ``docs``, alike whenever they are read."""
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("rank")
    rows = docs.select(rank, "text", F.monotonically_increasing_id().alias("at"))
    lines = rows.select("rank", "at", F.posexplode(F.split("text", "\n")).alias("number", "text"))
    return lines.where((F.octet_length("text") >= least) & F.col("text").rlike(r"[^\x09-\x0D\x20]"))


def _keyed(rows: Iterable[tuple[int, bytes]], edits: tuple[tuple[int, int], ...]) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[int, bytes]]]]:
    """Keys of (line, text) rows, the places of their rows and these rows, for about ``KEYS_SENT`` keys at a time."""
    held: list[tuple[int, bytes]] = []
    done: list[tuple[np.ndarray, np.ndarray]] = []
    size = count = first = 0

    def add_keys() -> int:
        keys, numbers = line_keys([text for _, text in held[first:]], edits)
        done.append((keys, numbers + first))
        return len(keys)

    for row in rows:
        held.append(row)
        size += len(row[1])
        if size >= _CHUNK:
            count, size = count + add_keys(), 0
            first = len(held)
        if count >= KEYS_SENT:
            yield *(np.concatenate(x) for x in zip(*done, strict=True)), held
            held, count, first = [], 0, 0
            done.clear()
    if held:
        add_keys()
        yield *(np.concatenate(x) for x in zip(*done, strict=True)), held


def _table(rows: Iterable[tuple[int, int, bytes]]) -> pa.Table:
    owner, chunk, message = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.table({"owner": pa.array(owner, pa.int64()), "chunk": pa.array(chunk, pa.int64()), "message": pa.array(message, pa.binary())})


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then the second and so on, compressed: most high bytes are 0."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type, rows: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(rows, -1)


def _by_owner(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Each owner of some of the ordered ``keys`` and where they stand."""
    bounds = np.searchsorted(keys, np.arange((1 << bits - KEY_BITS) + 1) << KEY_BITS).tolist()
    return ((owner, slice(a, b)) for owner, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b)


def _send(batches: Iterator[pa.RecordBatch], bits: int, edits: tuple[tuple[int, int], ...]) -> Iterator[pa.RecordBatch]:
    """Keys of chunks of lines for their owners; numbers and sketches of a chunk's lines go to an owner of their own, below 0."""
    rows = (row for batch in batches for row in zip(batch["line"].to_pylist(), texts_in(batch), strict=True))
    for keys, numbers, held in _keyed(rows, edits):
        # Sorted as one number each: no more than 2**20 lines have so many keys.
        keys = keys.view(np.uint64) >> np.uint64(64 - bits) >> _PLACE << _PLACE | keys.view(np.uint64) & np.uint64(31)
        both = np.sort(keys.astype(np.int64) << 20 | numbers)
        keys, numbers = both >> 20, both & ((1 << 20) - 1)
        lines, chunk = np.array([line for line, _ in held], np.int64), held[0][0]
        about = np.column_stack([lines, sketches([text for _, text in held], edits)])
        messages = [(-1 - chunk, chunk, about.tobytes())]
        for owner, own in _by_owner(keys, bits):
            messages.append((owner, chunk, _packed(np.stack([np.diff(keys[own], prepend=owner << KEY_BITS), numbers[own]]).astype(np.uint32))))
        yield from _table(messages).to_batches()


def _answer(sent: pa.Table) -> pa.Table:
    """To each chunk, those of its keys that occur more than once, with their lines' numbers in the chunk."""
    owner = sent["owner"][0].as_py()
    if owner < 0:
        return sent
    sent_keys = [_unpacked(message, np.uint32, 2).astype(np.int64) for message in sent["message"].to_pylist()]
    everything = np.concatenate([np.cumsum(gaps) for gaps, _ in sent_keys])
    ordered = np.sort(everything << 32 | np.arange(len(everything)))
    same = ordered[1:] >> 32 == ordered[:-1] >> 32
    again = np.zeros(len(ordered), bool)
    again[ordered[1:][same] & 0xFFFFFFFF] = again[ordered[:-1][same] & 0xFFFFFFFF] = True
    replies, at = [], 0
    for chunk, (_, numbers) in zip(sent["chunk"].to_pylist(), sent_keys, strict=True):
        some = np.flatnonzero(again[at : at + len(numbers)])
        if len(some):
            replies.append((owner, chunk, _packed(np.stack([(owner << KEY_BITS) + everything[at + some], numbers[some]]))))
        at += len(numbers)
    return _table(replies)


def _describe(heard: pa.Table, bits: int) -> pa.Table:
    """The shared keys of a chunk, for their owners: key, line, the line's shared key before this one, and its sketch."""
    about, found = np.zeros((0, 3), np.int64), [np.zeros((2, 0), np.int64)]
    for owner, message in zip(heard["owner"].to_pylist(), heard["message"].to_pylist(), strict=True):
        if owner < 0:
            about = np.frombuffer(message, np.int64).reshape(-1, 3)
        else:
            found.append(_unpacked(message, np.int64, 2))
    keys, numbers = np.concatenate(found, 1)
    order = np.lexsort([keys, keys & 31, numbers])  # lines that share a key often share that of the segment before, too
    keys, numbers = keys[order], numbers[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (numbers[1:] != numbers[:-1]))[: len(keys)]
    keys, numbers = keys[new], numbers[new]
    before = np.where(np.diff(numbers, prepend=-1) == 0, np.roll(keys, 1), keys)
    order = np.argsort(keys, kind="stable")
    rows = np.stack([keys, about[numbers, 0], before, about[numbers, 1], about[numbers, 2]])[:, order]
    chunk = heard["chunk"][0].as_py()
    return _table([(owner, chunk, _packed(rows[:, own])) for owner, own in _by_owner(rows[0], bits)])


def _candidates(key: np.ndarray, line: np.ndarray, before: np.ndarray, sketch: np.ndarray) -> pa.Table:
    """Pairs (a, b) of a line and an earlier one that it may repeat, from all rows of some keys in order of key and line.

    Two lines that also share the key ``before`` this one in both have met there.
    Of crowded keys the lines are returned instead, as (key, a).
    """
    first = np.diff(key, prepend=key[:1]) != 0
    group = np.cumsum(first)
    size = np.bincount(group)
    crowded = size > MOST_LINES
    partners, resembles = np.zeros(len(key), np.int64), crowded[group]
    at, step = np.flatnonzero(~resembles & (size[group] > 1)), 0
    found = [(at[:0], at[:0])]
    while len(at):
        step += 1
        at = at[at + step < len(key)]
        at = at[group[at] == group[at + step]]
        met_before = (before[at] == before[at + step]) & (before[at] != key[at])
        one = at[~met_before]
        one = one[_alike(sketch[one], sketch[one + step])]
        two = one + step
        resembles[one] = resembles[two] = True
        partners[two] += 1
        crowded[group[two[partners[two] > PARTNERS]]] = True
        few = ~crowded[group[one]]
        found.append((two[few], one[few]))
    later, earlier = (np.concatenate(x) for x in zip(*found, strict=True))
    few = ~crowded[group[later]]
    many = np.flatnonzero(crowded[group] & resembles)
    a, b = np.concatenate([line[later[few]], line[many]]), np.concatenate([line[earlier[few]], line[many]])
    own = np.concatenate([np.zeros(np.count_nonzero(few), np.int64), key[many]])
    pair = np.arange(len(a)) < len(a) - len(many)
    return pa.table({"key": pa.array(own, mask=pair), "a": pa.array(a), "b": pa.array(b, mask=~pair)})


def _meet(described: pa.Table) -> pa.Table:
    """``_candidates`` of all keys of one owner."""
    rows = np.concatenate([_unpacked(message, np.int64, 5) for message in described["message"].to_pylist()], 1)
    rows = rows[:, np.lexsort([rows[1], rows[0]])]
    return _candidates(*rows[:3], np.ascontiguousarray(rows[3:].T))


def _near(batches: Iterator[pa.RecordBatch], edits: tuple[tuple[int, int], ...]) -> Iterator[pa.RecordBatch]:
    """The lines ``a`` whose text is within the allowed edits of the ``other`` text beside it."""
    for batch in batches:
        one, two = batch["text"].to_pylist(), batch["other"].to_pylist()
        allowed = edits_allowed(np.array([min(len(x), len(y)) for x, y in zip(one, two, strict=True)], np.int64), edits)
        yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(within_edits(one, two, allowed)))], names=["line"])


def _earlier_like(kinds: np.ndarray, tiles: list[int], most: np.ndarray, apart: bool) -> list[np.ndarray]:
    """For each line, the earlier ones whose byte counts allow the edits of the shorter one; ``apart``: only those of the other tile."""
    tile, found = np.array(tiles), []
    for k in range(len(kinds)):
        others = np.flatnonzero(np.abs(kinds[:k] - kinds[k]).sum(1) <= 2 * np.minimum(most[:k], most[k]))
        found.append(others[tile[others] != tile[k]] if apart else others)
    return found


def _repeats(groups: list[list[tuple]], edits: tuple[tuple[int, int], ...]) -> set[int]:
    """Lines of ``groups`` (each of one key and pair of tiles) that are within the allowed edits of an earlier one of their group.

    Two lines that share several keys are compared under the smallest of them only.
    """
    texts, todo = [], []
    for group in groups:
        group.sort(key=lambda x: x[3])
        base = len(texts)
        texts += [(x[3], x[4]) for x in group]
        # Bytes folded to 64 kinds: each edit changes at most two counts by one.
        kinds = np.array([np.bincount(np.frombuffer(x[4], np.uint8) & 63, minlength=64) for x in group], np.int32)
        likely = _earlier_like(kinds, [x[5] for x in group], edits_allowed(np.array([len(x[4]) for x in group]), edits), group[0][1] != group[0][2])
        smaller = [frozenset(x[6]) for x in group]
        for k, others in enumerate(likely):
            others = [base + j for j in others.tolist() if smaller[k].isdisjoint(smaller[j])]
            if others:
                todo.append((base + k, others))
    found: set[int] = set()
    at, width = 0, 4
    while todo:  # most repeats match one of the first lines that they resemble
        pairs = [(k, j) for k, others in todo for j in others[at : at + width]]
        allowed = edits_allowed(np.array([min(len(texts[k][1]), len(texts[j][1])) for k, j in pairs]), edits)
        near = within_edits([texts[k][1] for k, _ in pairs], [texts[j][1] for _, j in pairs], allowed)
        found.update(texts[k][0] for (k, _), close in zip(pairs, near, strict=True) if close)
        at, width = at + width, width * 2
        todo = [(k, others) for k, others in todo if len(others) > at and texts[k][0] not in found]
    return found


def _compare(batches: Iterator[pa.RecordBatch], edits: tuple[tuple[int, int], ...]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each key and pair of tiles; groups are taken together up to a size, as a step costs the same for many pairs."""
    groups: list[list[tuple]] = []
    size = 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if not groups or groups[-1][0][:3] != row[:3]:
                if size > _CHUNK * 8:
                    yield pa.RecordBatch.from_arrays([pa.array(_repeats(groups, edits), pa.int64())], names=["line"])
                    groups, size = [], 0
                groups.append([])
            groups[-1].append(row)
            size += len(row[4])
    if groups:
        yield pa.RecordBatch.from_arrays([pa.array(_repeats(groups, edits), pa.int64())], names=["line"])


def _crowded_repeats(met: DataFrame, lines: DataFrame, edits: tuple[tuple[int, int], ...]) -> DataFrame:
    """(line) of those ``lines(line, text)`` that are within the allowed edits of an earlier one of the same key in ``met(key, line)``."""
    # Similar lines share several segments; keys with the same lines are compared once.
    sizes = met.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("line")).alias("x"), F.bit_xor(F.xxhash64("line", F.lit(1))).alias("y"))
    sizes = sizes.groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    # A line has a bounded number of keys.
    groups = met.join(sizes, "key").groupBy("line").agg(F.sort_array(F.collect_list(F.struct("key", "tiles"))).alias("groups"))
    members = lines.join(groups, "line").select("line", "text", "groups", F.posexplode("groups").alias("at", "own"))
    members = members.select("line", "text", "own.key", "own.tiles", F.slice("groups.key", F.lit(1), F.col("at")).alias("smaller"))
    members = members.withColumn("tile", F.pmod(F.xxhash64("line"), "tiles").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    members = members.withColumns({"first": F.least("tile", "other"), "second": F.greatest("tile", "other")})
    together = members.repartition("key", "first", "second").sortWithinPartitions("key", "first", "second")
    return together.select("key", "first", "second", "line", "text", "tile", "smaller").mapInArrow(partial(_compare, edits=edits), "line bigint")


def _repeated_lines(texts: DataFrame, edits: tuple[tuple[int, int], ...]) -> DataFrame:
    """(line) of those different ``texts(line, text)``, numbered in order, that are within the allowed edits of an earlier one."""
    from pyspark.sql import Window

    owners = (texts.count() << 6) // KEYS_SENT  # a line has about 2**6 keys
    bits = KEY_BITS + owners.bit_length()
    sent = texts.mapInArrow(partial(_send, bits=bits, edits=edits), _MESSAGE)
    heard = sent.groupBy("owner").applyInArrow(_answer, _MESSAGE)
    described = heard.groupBy("chunk").applyInArrow(lambda own: _describe(own, bits), _MESSAGE)
    found = described.groupBy("owner").applyInArrow(_meet, "key bigint, a bigint, b bigint")
    turn = F.row_number().over(Window.partitionBy("key", "a").orderBy("b"))
    found = staged(found.repartition("a").distinct().withColumn("turn", turn))

    wanted = found.select(F.explode(F.array("a", "b")).alias("line")).where("line IS NOT NULL").distinct()
    lines = staged(texts.join(wanted, "line", "left_semi"))

    def near(pairs: DataFrame) -> DataFrame:
        others = lines.select(F.col("line").alias("b"), F.col("text").alias("other"))
        texts = pairs.select("a", "b").join(others, "b").join(lines.withColumnRenamed("line", "a"), "a")
        return staged(texts.select("a", "text", "other").mapInArrow(partial(_near, edits=edits), "line bigint").distinct())

    # Most repeats match one of the first lines that they resemble.
    pairs, crowded = found.where("key IS NULL"), found.where("key IS NOT NULL").select("key", F.col("a").alias("line"))
    repeated = near(pairs.where("turn <= 2"))
    repeated = repeated.union(near(pairs.where("turn > 2").join(repeated.withColumnRenamed("line", "a"), "a", "left_anti")))
    if not crowded.isEmpty():
        repeated = repeated.union(staged(_crowded_repeats(crowded, lines, edits)))
    return repeated.distinct()


def _without(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """The texts without the lines of the given numbers."""
    def cut(text: str, numbers: np.ndarray) -> str:
        dropped = set(numbers.tolist())
        return "\n".join(line for n, line in enumerate(text.split("\n")) if n not in dropped)

    return pd.Series([None if text is None else cut(text, numbers) for text, numbers in zip(texts, gone, strict=True)], dtype=object)


def drop_repeated_lines(docs: DataFrame, most_edits: int | None = None, least_bytes: int = 1) -> DataFrame:
    """``docs`` with all its columns, its ``text`` without repeated lines, and ``dropped_lines``, replacing a column of that name.

    A line is dropped if an earlier one, by doc_id and then place, is equal or within
    a few edits of bytes: as many as ``EDITS`` allows for the shorter of both, or
    ``most_edits`` (up to 30) from the first length in ``EDITS`` on.  Blank lines and
    those of less than ``least_bytes`` UTF-8 bytes stay.  A document may become empty but stays a row; null texts
    stay null.  Rows without doc_id count as last.

    ``docs`` is read several times and must give its rows in the same order, as
    files and checkpoints do.
    """
    docs = docs.drop("dropped_lines")
    edits = EDITS if most_edits is None else same_edits(most_edits, max(least_bytes, EDITS[0][0]))

    place = F.struct("rank", "at", "number")
    # 128 bits, so that different lines of any corpus have different ids.
    lines = staged(_lines(docs, least_bytes).select(F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("id"), place.alias("place")))
    firsts = lines.groupBy("id").agg(F.min("place").alias("place"))
    firsts = staged(firsts.orderBy("place").withColumn("line", F.monotonically_increasing_id()))
    texts = _lines(docs, max(least_bytes, edits[0][0])).join(firsts.select("place.at", "place.number", "line"), ["at", "number"])
    texts = staged(texts.select("line", F.col("text").cast("binary").alias("text")))

    near = _repeated_lines(texts, edits).withColumn("near", F.lit(True))
    kept = firsts.join(near, "line", "left").select("id", F.col("place").alias("first"), "near")
    repeated = lines.join(kept, "id").where("near OR place <> first")
    gone = staged(repeated.groupBy("place.at").agg(F.collect_list("place.number").alias("gone")))

    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    rows = docs.select(row, F.monotonically_increasing_id().alias("at")).join(gone, "at", "left")
    text = F.col("row.text")
    text = F.when(F.col("gone").isNull(), text).otherwise(F.pandas_udf(_without, "string")(F.when(F.col("gone").isNotNull(), text), "gone"))
    return rows.select(*(text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns),
                       F.coalesce(F.array_size("gone"), F.lit(0)).cast("bigint").alias("dropped_lines"))

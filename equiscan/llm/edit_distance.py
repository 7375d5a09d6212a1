"""Whether pairs of byte strings are within a few edits of each other, many pairs at a time."""

from __future__ import annotations

from itertools import takewhile

import numpy as np


def within_edits(first: list[bytes], second: list[bytes], most: int | np.ndarray) -> np.ndarray:
    """For each pair, True if at most ``most`` (up to 30; one number or one for each pair) insertions, deletions or replacements of bytes turn one into the other.

    The differences between neighbouring cells of the distance table are kept as
    bits, and only those of a band of ``2 * most + 1`` rows around the diagonal:
    a path that leaves the band costs more than ``most``.  One step advances all
    pairs by one byte.  What both strings begin or end with needs no steps.
    """
    result, most = np.zeros(len(first), bool), np.broadcast_to(most, len(first))
    cut = {k: _differing(a, b) for k, (a, b) in enumerate(zip(first, second, strict=True)) if abs(len(a) - len(b)) <= most[k]}

    def both(k: int) -> int:
        return len(cut[k][0]) + len(cut[k][1])

    todo = sorted(cut, key=both)
    at = 0
    while at < len(todo):
        # Pairs of similar length together, within about 32 MB.
        size = max(1, min(4096, (8 << 20) // (both(todo[at]) // 2 + 64)))
        longest = 2 * both(todo[at]) + 128
        some = list(takewhile(lambda k: both(k) <= longest, todo[at : at + size]))
        at += len(some)
        pairs = [sorted(cut[k], key=len) for k in some]
        result[some] = _band([b for _, b in pairs], [a for a, _ in pairs], most[some])
    return result


def _differing(a: bytes, b: bytes) -> tuple[bytes, bytes]:
    """Both strings without what they have in common at the start and then at the end."""
    size = min(len(a), len(b))
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    unlike = x[:size] != y[:size]
    start = int(unlike.argmax()) if unlike.any() else size
    size -= start
    unlike = x[len(a) - size :][::-1] != y[len(b) - size :][::-1]
    end = int(unlike.argmax()) if unlike.any() else size
    return a[start : len(a) - end], b[start : len(b) - end]


def _band(longer: list[bytes], shorter: list[bytes], allowed: np.ndarray) -> np.ndarray:
    """Whether each pair is within its ``allowed`` edits."""
    most, pairs = int(allowed.max()), len(longer)
    width = 2 * most + 1
    wide = (width + 7) // 8
    lengths = np.array([len(x) for x in shorter])
    surplus = np.array([len(x) for x in longer]) - lengths
    steps = int(lengths.max(initial=0))
    # Beyond the ends stand values that match nothing.
    rows = np.full((pairs, steps + 64 + width), 256, np.uint16)
    columns = np.full((pairs, steps), 257, np.uint16)
    for k, (a, b) in enumerate(zip(longer, shorter, strict=True)):
        rows[k, most : most + len(a)] = np.frombuffer(a, np.uint8)
        columns[k, : len(b)] = np.frombuffer(b, np.uint8)
    mask = np.uint64((1 << width) - 1)
    one = np.uint64(1)
    more = np.full(pairs, ((1 << width) - 1) & ~((1 << most) - 1), np.uint64)  # a row below is one edit more
    less = np.zeros(pairs, np.uint64)
    end = (most + surplus).astype(np.uint64)
    edits = surplus.copy()
    close = np.zeros(pairs, bool)
    at = np.arange(pairs)  # pairs that are still undecided
    packed = np.zeros((pairs, 8), np.uint8)
    for step in range(steps):
        packed[:, :wide] = np.packbits(rows[:, step : step + 8 * wide] == columns[:, step, None], 1, "little")
        same = packed.view("<u8")[:, 0] & mask
        free = ((((same & more) + more) ^ more) | same | less) & mask
        right_more = (less | ~(free | more)) & mask
        right_less = free & more
        edits += (step < lengths) & ((free >> end) & one == 0)
        free >>= one
        more = (right_less | ~(free | right_more)) & mask
        less = free & right_more
        if step % 16 == 15:
            left = (edits <= allowed) & (step + 1 < lengths)
            if 2 * np.count_nonzero(left) <= len(at):
                close[at] = edits <= allowed
                at, rows, columns, packed, more, less, end, edits, lengths, allowed = (
                    x[left] for x in (at, rows, columns, packed, more, less, end, edits, lengths, allowed))
                if not len(at):
                    break
    close[at] = edits <= allowed
    return close

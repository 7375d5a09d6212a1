"""Questions from the partitions of a table to owners, and answers back to the same partitions.

A partition often needs to know something about its rows that depends on all
others: which are repeated, which number a word has.  Shuffling the rows for
that would move every text.  Here a partition sends short messages to the
owners of key ranges, and gets their replies back beside its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark import RDD


def ask_owners(
    rows: RDD,
    ask: Callable[[Iterator, int], Iterable[tuple[int, bytes]]],
    answer: Callable[[list[bytes]], Iterable[bytes]],
) -> RDD:
    """``rows`` paired with the replies for their partition: a list beside its first row, None beside the others.

    ``ask(rows, owners)`` gives (owner, message) pairs of a partition, at most one
    per owner; ``answer(messages)`` gives an owner's reply to each message it got.

    ``rows`` is read twice and must come in the same order both times, as rows of
    files or of a checkpoint do.  A different number of rows is an error.
    """
    owners = rows.getNumPartitions()

    def send(part: int, given: Iterator) -> Iterator[tuple[int, tuple[int, Any]]]:
        count = 0

        def counted() -> Iterator:
            nonlocal count
            for row in given:
                count += 1
                yield row

        for owner, message in ask(counted(), owners):
            yield owner, (part, message)
        yield part, (part, count)

    def reply(received: Iterator) -> Iterator[tuple[int, Any]]:
        for _, sent in received:
            sent = sorted(sent, key=lambda x: (x[0], isinstance(x[1], int)))
            yield from (x for x in sent if isinstance(x[1], int))
            asked = [x for x in sent if not isinstance(x[1], int)]
            yield from zip([part for part, _ in asked], answer([m for _, m in asked]), strict=True)

    def beside_first(received: Iterator) -> Iterator[list[bytes] | None]:
        found = [x for _, x in received]
        for k in range(sum(x for x in found if isinstance(x, int))):
            yield [x for x in found if not isinstance(x, int)] if k == 0 else None

    return _zipped(rows, rows.mapPartitionsWithIndex(send).groupByKey(owners).mapPartitions(reply), beside_first)


def _zipped(rows: RDD, keyed: RDD, spread: Callable[[Iterator], Iterator]) -> RDD:
    parts = rows.getNumPartitions()
    back = keyed.partitionBy(parts, int).mapPartitions(spread)
    if (more := back.getNumPartitions() - parts) > 0:  # a session may deal keys to more partitions than asked for
        rows = rows.union(rows.context.parallelize([], more))
    return rows.zip(back)

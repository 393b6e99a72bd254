"""Totals over a whole table for the keys that each piece of it holds, handed back to that piece.

A table is read as rows in pieces, in the same order each time. A piece sends its distinct keys with
their counts, packed into few bytes, to groups that add up what all pieces say of a key. The totals
return in the order of the keys, so a piece finds them again without a join, and its texts never move.
A frequent key comes once from each piece, so none weighs on a single task.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.staging import stage_for_now

#: Low bits of a key's hash that are not sent.
_SPARED = 8
#: How many keys have a total of 0 to 4, how many any, and the sum of all totals.
TALLIES = 7

_SENT = "part int, piece int, rows int, band int, data array<binary>"
_RETURNED = f"{_SENT}, tallies array<bigint>"


def packed(values: np.ndarray) -> bytes:
    """Integers from zero on, in as many bytes as the largest needs. Bytes of one rank are compressed together, as they are alike."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    ranks = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    parts = [pa.compress(rank, "zstd", asbytes=True) for rank in ranks]
    return np.array([len(values), width, *map(len, parts)], "<u4").tobytes() + b"".join(parts)


def unpacked(data: bytes) -> np.ndarray:
    """The integers in the narrowest type that holds them."""
    count, width = np.frombuffer(data, "<u4", 2).tolist()
    size = next(n for n in (1, 2, 4, 8) if n >= width)
    out = np.zeros((count, size), np.uint8)
    at = 8 + 4 * width
    for rank, length in enumerate(np.frombuffer(data, "<u4", width, 8).tolist()):
        out[:, rank] = np.frombuffer(pa.decompress(data[at : at + length], count, "zstd"), np.uint8)
        at += length
    return out.view(f"<u{size}").ravel()


def _sent(keys: np.ndarray, counts: list[np.ndarray], bands: int) -> Iterator[tuple[int, list[bytes]]]:
    """The sorted keys as steps from one to the next, and their counts, for each band of keys."""
    cuts = np.searchsorted((keys >> np.uint64(48)) * np.uint64(bands) >> np.uint64(16), np.arange(bands + 1))
    keys = keys >> np.uint64(_SPARED)
    for band in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[band], cuts[band + 1])
        yield int(band), [packed(np.diff(keys[own], prepend=np.uint64(0))), *[packed(n[own]) for n in counts]]


def _added(table: pa.Table) -> pa.Table:
    """One band's totals for every piece, after a mark that a single piece gets for each key.

    The second total is of use only with the third, and is zero where that is."""
    pieces = table["data"].to_pylist()
    keys = np.concatenate([np.cumsum(unpacked(data[0]), dtype=np.uint64) for data in pieces])
    ends = np.cumsum([0, *[len(unpacked(data[1])) for data in pieces]])
    order = np.argsort(keys)
    new = np.concatenate(([True], keys[order[1:]] != keys[order[:-1]]))
    first, at = np.flatnonzero(new), np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    mark = np.zeros(len(keys), np.uint8)
    mark[order[first]] = 1
    columns = [[packed(mark[a:b]) for a, b in zip(ends, ends[1:])]]

    def total_of(k: int) -> np.ndarray:
        return np.add.reduceat(np.concatenate([unpacked(data[k]) for data in pieces])[order], first, dtype=np.uint64)

    tallies: list[int] = []
    for k in range(1, len(pieces[0])):
        total = total_of(k)
        tallies = tallies or [*np.bincount(total[total < 5].astype(np.int64), minlength=5).tolist(), int(np.count_nonzero(total)), int(total.sum())]
        if k == 2:
            total[total_of(3) == 0] = 0
        total = total[at]
        columns.append([packed(total[a:b]) for a, b in zip(ends, ends[1:])])
    data = list(zip(*columns))
    tallies = [tallies] + [None] * (len(data) - 1)
    columns = [table[name] for name in ("part", "piece", "rows", "band")]
    return pa.table([*columns, pa.array(data, pa.list_(pa.binary())), pa.array(tallies, pa.list_(pa.int64()))], names=["part", "piece", "rows", "band", "data", "tallies"])


def _cut(rows: Iterator, size: int) -> Iterator[tuple[list, list]]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row[-1] or b"")
        if total >= size:
            yield held, []
            held, total = [], 0
    if held:
        yield held, []


def _joined(pairs: Iterator) -> Iterator[tuple[list, list]]:
    """Pieces as they were cut before, from rows of which the first of a piece has its answers."""
    held, answers = [], []
    for row, begins in pairs:
        if begins is not None:
            if held:
                yield held, answers
            held, answers = [], begins
        held.append(row)
    if held:
        yield held, answers


class Pieces:
    """The rows of a table in pieces of about ``size`` bytes of their last column, and the totals they got so far."""

    def __init__(self, table: DataFrame, size: int, bands: int):
        self.spark: SparkSession = table.sparkSession
        self.rows: RDD = table.rdd
        self.size, self.bands = size, bands
        self.answers: list[tuple[DataFrame, Callable[[], None]]] = []

    def _answered(self, known: list[tuple[int, int, int]]) -> RDD:
        """For each row the totals of the piece that it begins, or None."""
        table = reduce(DataFrame.unionByName, [
            self.answers[turn][0].select(F.lit(turn).alias("turn"), "part", "piece", "rows", "band", F.slice("data", first + 1, count).alias("data"))
            for turn, first, count in known
        ])
        placed = table.repartitionById(self.rows.getNumPartitions(), F.col("part")).sortWithinPartitions("piece", "turn", "band")

        def spread(rows: Iterator) -> Iterator[list | None]:
            for _, piece in groupby(rows, key=lambda r: r["piece"]):
                turns = [list(of) for _, of in groupby(piece, key=lambda r: r["turn"])]
                yield [[r["data"] for r in of] for of in turns]
                for _ in range(turns[0][0]["rows"] - 1):
                    yield None

        return placed.rdd.mapPartitions(spread)

    def each(self, do: Callable[[int, int, list, list[list[np.ndarray]]], Iterator], known: list[tuple[int, int, int]]) -> RDD:
        """What ``do`` yields for each piece from its partition, its number, its rows and what is ``known``.

        That names earlier questions by number, with the first and the number of columns of their answers."""
        size = self.size

        def run(part: int, rows: Iterator) -> Iterator:
            for piece, (held, answer) in enumerate(_joined(rows) if known else _cut(rows, size)):
                yield from do(part, piece, held, [[np.concatenate([unpacked(x) for x in column]) for column in zip(*of)] for of in answer])

        return (self.rows.zip(self._answered(known)) if known else self.rows).mapPartitionsWithIndex(run)

    def ask(self, counts: Callable[[list, list[list[np.ndarray]]], tuple[np.ndarray, list[np.ndarray]]], name: str, known: list[tuple[int, int, int]]) -> list[int]:
        """Add up the counts of each piece's sorted distinct keys over all pieces. Returns the ``TALLIES`` of the first count."""
        bands = self.bands

        def send(part: int, piece: int, rows: list, answers: list[list[np.ndarray]]) -> Iterator[tuple]:
            for band, data in _sent(*counts(rows, answers), bands):
                yield part, piece, len(rows), band, data

        sent = self.spark.createDataFrame(self.each(send, known), _SENT, verifySchema=False)
        self.answers.append(stage_for_now(sent.groupBy("band").applyInArrow(_added, _RETURNED), name))
        found = self.answers[-1][0].agg(*[F.coalesce(F.sum(F.col("tallies")[k]), F.lit(0)) for k in range(TALLIES)]).first()
        # Spark deletes the shuffle files of an RDD when the JVM finds that nothing refers to it any more.
        del sent
        gc.collect()
        self.spark._jvm.java.lang.System.gc()
        return list(found)

    def forget(self) -> None:
        """Delete the totals, once nothing reads them any more."""
        for _, delete in self.answers:
            delete()

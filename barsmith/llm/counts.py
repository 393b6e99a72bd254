"""Corpus counts of words and word sequences, and the sorted arrays that hold them.

Each task sorts and counts the hashes of its own texts, so the shuffle gets a distinct key once
per task and no frequent word lands in one place. What models keep of the counts is chosen by
share of the corpus: at most 1/share keys can reach a share, whatever the corpus holds, so such a
table has a size bound at every scale and may be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import LOWER, WHITE_SPACE, counted, span_hashes, spans, text_blocks

#: Distinct keys that a task gathers before it hands them on.
HELD_KEYS = 1 << 20


def lower_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words, A-Z in lower case, and their text numbers."""
    starts, ends, owners = spans(data, offsets, WHITE_SPACE)
    return span_hashes(LOWER[data], starts, ends), owners


def tally(parts: Iterator[np.ndarray], most: int = HELD_KEYS) -> Iterator[pa.RecordBatch]:
    """Rows (key, n) of the keys in all parts; a key comes again only if a task has over ``most``."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    total = 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return counted(np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held]))

    def out(k: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(k), 1 << 16):
            yield pa.RecordBatch.from_arrays(
                [pa.array(k[i : i + (1 << 16)].view(np.int64)), pa.array(n[i : i + (1 << 16)])], names=["key", "n"]
            )

    for keys in parts:
        held.append(counted(keys))
        total += len(held[-1][0])
        if total > 4 * most:
            held = [merged()]
            total = len(held[0][0])
            if total > most:
                yield from out(*held.pop())
                total = 0
    if held:
        yield from out(*merged())


def partial_counts(docs: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """How often each 64-bit key occurs in a task's texts: rows (key, n), some for each task.

    ``docs`` has one column, the text. ``keys`` returns the keys of a block of texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tally(keys(data, offsets) for batch in batches for _, _, data, offsets in text_blocks(batch.column(0)))

    return docs.mapInArrow(run, "key long, n long")


def count_keys(docs: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """How often each key occurs in all texts: rows (key, n), from the same arguments."""
    return partial_counts(docs, keys).groupBy("key").agg(F.sum("n").alias("n"))


def sorted_arrays(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A bounded table (key, n) as two arrays in ascending order of the unsigned key."""
    table = counts.toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy()[order]


def find(keys: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each sought key stands in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(sought), np.int64), np.zeros(len(sought), bool)
    at = np.searchsorted(keys, sought)
    at[at == len(keys)] = 0
    return at, keys[at] == sought


#: log2 of a sieve's bits: 16 MB, whatever the number of keys.
SIEVE_BITS = 27


@dataclass
class Sieve:
    """A set of 64-bit keys in a table of fixed size, which may be sent to all tasks.

    It has every key that was added, and some others: few while the keys are few. Whoever uses it
    must get right results with the others too.
    """

    cells: np.ndarray

    @staticmethod
    def of(keys: DataFrame, others: Sieve | None = None) -> Sieve:
        """A sieve with the column ``key`` of a table, and with all keys of another sieve."""
        bit = f"shiftrightunsigned(key, {64 - SIEVE_BITS})"
        found = keys.groupBy(F.expr(f"shiftright({bit}, 6)").alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({bit} & 63 as int))")).alias("bits")).toArrow()
        cells = np.zeros(1 << (SIEVE_BITS - 6), np.uint64) if others is None else others.cells.copy()
        cells[found["cell"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
        return Sieve(cells)

    def has(self, keys: np.ndarray) -> np.ndarray:
        bit = keys >> np.uint64(64 - SIEVE_BITS)
        return self.cells[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) == 1

"""Words and their 64-bit hashes, found for a whole Arrow column of texts at once with NumPy.

A text is a run of UTF-8 bytes in one shared buffer. Word breaks are single ASCII bytes, so words
are found byte by byte without decoding. A word's hash depends on its bytes alone: equal words
have equal hashes in every task of a job and in every job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

NEW_LINE = np.zeros(256, bool)
NEW_LINE[0x0A] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Text bytes handled at once: small enough for the processor's cache and for many cores.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about ``limit`` bytes of text.

    Yields first row, row after the last, the texts' bytes, and where each text begins and ends
    in them. A null is an empty text. A text longer than the limit is a run of its own.
    """
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def text_runs(column: pa.Array, limit: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """First row and row after the last of runs with about ``limit`` bytes of text.

    Work that needs many texts at once takes one run at a time, so its memory does not depend on
    how many rows a batch has.
    """
    for first, last, _, _ in text_blocks(column, limit):
        yield first, last


def spans(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray, cuts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each longest run of bytes that ``breaks`` does not name.

    ``cuts`` marks bytes inside such runs at which a new one begins.
    """
    inside = ~breaks[data]
    filled = offsets[:-1] < offsets[1:]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    if cuts is not None:
        opens |= cuts
        closes[:-1] |= cuts[1:]
    opens[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    closes[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    starts = np.flatnonzero(opens)
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return starts, np.flatnonzero(closes) + 1, owners


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = 1 << max(16, (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _POWERS[name] = np.multiply.accumulate(table)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int = BLOCK_BYTES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(int(np.searchsorted(ends, begin + limit, "right")), first + 1)
        piece = data[begin : ends[last - 1]]
        up, down = _powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        a, b = starts[first:last] - begin, ends[first:last] - begin
        out[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mix(out)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive hashes; position i covers i to i + n - 1."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total *= np.uint64(_BASE)
        total += hashes[k : k + len(total)]
    return mix(total)


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and how often each occurs (or the sum of its weights)."""
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    if weights is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights

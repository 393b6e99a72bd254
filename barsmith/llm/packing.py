"""Pack documents into training sequences whose mix of sources follows target proportions.

Every source has a queue of its documents' tokens. Deficit round robin serves the queues in
windows: in each window a queue earns its share of the window, sends the whole tokens it has
earned and carries the fraction over. When a queue runs dry, the others share its part. What is
sent forms one stream, which is cut into sequences, so only the last sequence has padding.

A queue's earnings by the end of any window follow from the targets and the queues' totals. So
each task places its own documents once it knows how many tokens of each source come before
them; no task walks through the windows of others, and no token is moved to be packed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.staging import stage
from barsmith.llm.tokens import binary_column, text_encoder

SEQUENCE_TOKENS = 2048
WINDOW_SEQUENCES = 256
_PIECES = 512


class Queues:
    """How many tokens each queue has sent after each window.

    ``totals`` are the tokens of the queues, ``targets`` their shares of a window.
    """

    def __init__(self, totals: np.ndarray, targets: np.ndarray, window: int):
        self.totals = totals.astype(np.int64)
        self.rates = targets / targets.sum()
        self.all = int(self.totals.sum())
        self.windows = -(-self.all // window)
        self.window = window
        # The queues' rounds at which they run dry, and the tokens sent by then.
        self.dry = self.totals / self.rates
        self.rounds = np.unique(np.concatenate(([0.0], self.dry)))
        self.by_round = np.minimum(self.rounds[:, None] * self.rates, self.totals).sum(axis=1)
        self.held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sent(self, k: int) -> np.ndarray:
        """Tokens of each queue in the first k windows; never less than for a smaller k."""
        if k >= self.windows:
            return self.totals
        at = np.interp(float(k) * self.window, self.by_round, self.rounds)
        return np.where(at >= self.dry, self.totals, np.minimum(np.floor(at * self.rates), self.totals)).astype(np.int64)

    def part(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For window k: where each queue's tokens begin and end in the queue, and in the stream."""
        if k not in self.held:
            if len(self.held) > 1000:
                self.held.clear()
            low, high = self.sent(k), self.sent(k + 1)
            n = high - low
            self.held[k] = low, high, low.sum() + np.cumsum(n) - n
        return self.held[k]

    def window_of(self, queue: int, token: int) -> int:
        """The window that sends a queue's token."""
        low, high = 0, self.windows - 1
        while low < high:
            mid = (low + high) // 2
            if self.part(mid)[1][queue] > token:
                high = mid
            else:
                low = mid + 1
        return low

    def places(self, queue: int, first: int, n: int, sequence: int, guess: int) -> Iterator[tuple[int, int, int, int]]:
        """The pieces of n tokens of a queue from ``first`` on: start, length, place in the stream, window."""
        k = guess
        if not self.part(k)[0][queue] <= first < self.part(k)[1][queue]:
            k = self.window_of(queue, first)
        at, end = first, first + n
        while at < end:
            low, high, stream = (x[queue] for x in self.part(k))
            if at < high:
                place = int(stream + at - low)
                length = min(int(high), end) - at
                length = min(length, sequence - place % sequence)
                yield at - first, length, place, k
                at += length
            else:
                k += 1


def pack(
    docs: DataFrame, tokenizer: str, end: int, targets: dict[str, float] | None = None,
    sequence: int = SEQUENCE_TOKENS, window: int = WINDOW_SEQUENCES, key: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``sequence`` tokens.

    ``targets`` are the sources' shares of each window of ``window`` sequences; a source that it
    does not name gets its share of the corpus, as do all without ``targets``. ``end`` closes each
    document. Rows, one for each piece: ``doc_id``, ``source``, ``start`` (tokens of the document
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids`` (little-endian unsigned 32-bit integers).

    A null text is an empty one, a null source a queue of its own. Repeated rows are packed one by
    one. An empty table gives no pieces. Other columns are not read.
    """
    spark = docs.sparkSession
    run = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = text_encoder(tokenizer, run)
        block = TaskContext.get().partitionId()
        before: dict[str, int] = {}
        for batch in batches:
            for first, last, tokens, offsets in encoder.columns(batch.column(1), end):
                sources = batch.column(2)[first:last].to_pylist()
                starts = []
                for name, n in zip(sources, np.diff(offsets).tolist()):
                    starts.append(before.get(name, 0))
                    before[name] = starts[-1] + n
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(sources, pa.string()), pa.array([block] * (last - first)), pa.array(starts, pa.int64()),
                     pa.array(np.diff(offsets)), pa.array([tokens.itemsize] * (last - first)), binary_column(tokens, offsets)],
                    names=["doc_id", "source", "block", "before", "n", "width", "tokens"],
                )

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"))
    encoded = stage(rows.mapInArrow(encode, "doc_id long, source string, block long, before long, n long, width long, tokens binary"), "tokens")

    sums = encoded.groupBy("source", "block").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = stage(sums.withColumn("base", F.coalesce(F.sum("n").over(order), F.lit(0))), "bases")
    totals = {r["source"]: r["n"] for r in bases.groupBy("source").agg(F.sum("n").alias("n")).orderBy("source").collect()}
    names = {name: k for k, name in enumerate(totals)}
    counts = np.array(list(totals.values()), np.int64)
    shares = np.array([(targets or {}).get(name, n / max(counts.sum(), 1)) for name, n in totals.items()], float)
    queues = Queues(counts, shares, sequence * window) if totals else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near: dict[str, int] = {}
        for batch in batches:
            rows, taken = [], []

            def out() -> pa.RecordBatch:
                ends = np.cumsum([0] + [len(t) for t in taken])
                columns = [pa.array(c) for c in zip(*rows)]
                columns[0] = columns[0].cast(pa.int64())
                return pa.RecordBatch.from_arrays(
                    [*columns, binary_column(np.concatenate(taken).astype("<u4"), ends)],
                    names=["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

            for doc, name, before, n, width, base, tokens in zip(*(batch.column(k).to_pylist() for k in range(6)), batch.column(6)):
                ids = np.frombuffer(tokens.as_buffer(), f"<u{width}")
                for start, length, at, k in queues.places(names[name], base + before, n, sequence, near.get(name, 0)):
                    near[name] = k
                    rows.append((doc, name, start, length, n, at // sequence, at % sequence))
                    taken.append(ids[start : start + length])
                if len(rows) >= _PIECES:
                    yield out()
                    rows, taken = [], []
            if rows:
                yield out()

    joined = encoded.join(bases.drop("n"), ["source", "block"])
    return joined.select("doc_id", "source", "before", "n", "width", "base", "tokens").mapInArrow(
        place, "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )

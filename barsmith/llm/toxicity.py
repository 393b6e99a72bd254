"""Toxicity scores by a factorization machine over hashed terms.

Besides a weight, every term has a short vector, and each pair of terms in a text adds the product
of their vectors. So a pair, such as an insult and the name of a group, can count for more than
its terms do apart. The machine learns from a bounded sample of labelled texts; a penalty on the
sizes of weights and vectors leaves both at zero for terms that tell nothing, so that long texts
do not add up noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.counts import find
from barsmith.llm.staging import add_columns
from barsmith.llm.words import LOWER, span_hashes, spans, text_blocks

#: Labelled texts to learn from.
SAMPLE_TEXTS = 8_000
#: Texts of the sample that a term must occur in.
MIN_TEXTS = 5
#: Bytes of a word's beginning that are terms of their own.
STEMS = (4, 6)
FACTORS = 4
STEPS = 1200
BATCH = 256
RATE = 0.05
PENALTY = 2e-4
#: Squared slopes that each step size starts from.
START = 1e-2

_BREAKS = np.ones(256, bool)
_BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of texts, A-Z in lower case, and the terms' text numbers.

    Terms are words and, for what their inflections have in common, words' first bytes.
    """
    starts, ends, owners = spans(data, offsets, _BREAKS)
    data = LOWER[data]
    hashes = [span_hashes(data, starts, ends)]
    for n in STEMS:
        hashes.append(span_hashes(data, starts, np.minimum(starts + n, ends)) ^ np.uint64(n))
    return np.stack(hashes, axis=1).ravel(), np.repeat(owners, 1 + len(STEMS))


def _sums(values: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """Sums of rows of values by text; owners are in order."""
    cuts = np.searchsorted(owners, np.arange(texts + 1))
    sums = np.concatenate((np.zeros((1, values.shape[1])), np.cumsum(values, axis=0)))
    return sums[cuts[1:]] - sums[cuts[:-1]]


@dataclass
class FactorMachine:
    """Sorted hashes of terms, their weights and vectors, and the score of a text without any."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def logits(self, at: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of texts from the places of their distinct terms, and sums of term vectors."""
        v = self.vectors[at]
        sums = _sums(np.column_stack((self.weights[at] - (v**2).sum(axis=1) / 2, v)), owners, texts)
        return self.bias + sums[:, 0] + (sums[:, 1:] ** 2).sum(axis=1) / 2, sums[:, 1:]

    def distinct(self, hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the known terms of each text, once each, and their text numbers."""
        at, there = find(self.terms, hashes)
        pairs = np.unique(owners[there].astype(np.int64) << 32 | at[there])
        return pairs & 0xFFFFFFFF, pairs >> 32


def fit_machine(column: pa.Array, labels: np.ndarray, seed: int = 7) -> FactorMachine:
    """Learn from texts and their labels (0 or 1) by steps on small batches."""
    hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for first, _, data, offsets in text_blocks(column):
        h, own = _terms(data, offsets)
        hashes.append(h), owners.append(own + first)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    once = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])))[: len(hashes)]
    rate = np.clip(labels.mean() if len(labels) else 0.0, 0.001, 0.999)
    # A term that is neutral by itself stays, as it may count in a pair.
    terms, texts = np.unique(hashes[once], return_counts=True)
    terms = terms[texts >= MIN_TEXTS]
    draw = np.random.default_rng(seed)
    machine = FactorMachine(terms, np.zeros(len(terms)), draw.normal(0, 0.01, (len(terms), FACTORS)), float(np.log(rate / (1 - rate))))
    at, own = machine.distinct(hashes, owners)
    cuts = np.searchsorted(own, np.arange(len(labels) + 1))
    squares = np.full((len(terms), FACTORS + 1), START)
    for _ in range(-(-STEPS * BATCH // max(len(labels), 1)) if len(terms) else 0):
        deal = draw.permutation(len(labels))
        for k in range(0, len(deal), BATCH):
            some = deal[k : k + BATCH]
            sizes = cuts[some + 1] - cuts[some]
            of = np.repeat(np.arange(len(some)), sizes)
            place = at[np.repeat(cuts[some] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
            logits, sums = machine.logits(place, of, len(some))
            miss = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[some]
            step = np.column_stack((np.ones(len(place)), sums[of] - machine.vectors[place])) * (miss / len(some))[of, None]
            slope = np.stack([np.bincount(place, step[:, f], minlength=len(terms)) for f in range(FACTORS + 1)], axis=1)
            squares += slope**2
            pace = RATE / np.sqrt(squares)
            both = np.column_stack((machine.weights, machine.vectors)) - pace * slope
            both = np.sign(both) * np.maximum(np.abs(both) - pace * PENALTY, 0.0)
            machine.weights, machine.vectors = both[:, 0], both[:, 1:]
            machine.bias -= RATE * miss.mean()
    some = (machine.weights != 0) | (machine.vectors != 0).any(axis=1)
    return FactorMachine(terms[some], machine.weights[some], machine.vectors[some], machine.bias)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE_TEXTS, keep_text: bool = True
) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic.

    ``labels`` holds 0 or 1 for some keys; the machine learns from about ``sample`` of them, drawn
    by a hash of the text, where ``learn`` holds. A null or empty text gets the score of a text
    without known terms. Without labels every score is low and equal. Repeated rows get equal
    results; an empty table gives an empty one. A column named ``toxicity`` is replaced.
    """
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("_label"))
    known = docs.where(learn).select(key, F.col(text).cast("string").alias("_text")).join(marks, key).where(F.col("_text").isNotNull())
    share = sample / max(marks.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("_text"), F.lit(1 << 20)) < share * (1 << 20)).select("_text", "_label").toArrow()
    column = pa.chunked_array(drawn["_text"].chunks, pa.string()).combine_chunks()
    machine = docs.sparkSession.sparkContext.broadcast(fit_machine(column, drawn["_label"].to_numpy().astype(float)))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        own, parts = machine.value, [np.empty(0)]
        for first, last, data, offsets in text_blocks(batch.column(batch.schema.get_field_index(text))):
            at, owners = own.distinct(*_terms(data, offsets))
            parts.append(own.logits(at, owners, last - first)[0])
        return {"toxicity": pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(parts), -30, 30))))}

    return add_columns(docs, compute, "toxicity double", drop=() if keep_text else (text,))

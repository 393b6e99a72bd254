"""Quality rules: repetition and length checks, and perplexity bands for each language.

The perplexity comes from a trigram model with modified Kneser-Ney smoothing over every word of the
corpus.

* Words are cut at white space and compared with A-Z in lower case. A text's end counts as a word.
* A sequence counts once for each text, and has an entry from a count of two on: what a single text
  says tells nothing about others, and would make any text likely by its own words. The mass of
  the rest goes to the shorter context, so probabilities still add up to one.
* Nearly every triple of a corpus is a different one, so a table of all of them takes several times the
  texts' space. There is none: pieces of the texts ask for the totals of their own triples, then of their
  pairs, then of their words, and work out their probabilities from the answers.
* A language's band lies ``FENCE`` interquartile ranges beyond the quartiles of the log
  perplexity of its texts that pass the base rules. Texts without a language form a group. The
  mean of few words varies more, so the band of a text under ``STEADY_WORDS`` words is wider by
  the root of their quotient.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.llm.counts import lower_words
from barsmith.llm.staging import stage, stage_for_now
from barsmith.llm.totals import Pieces
from barsmith.llm.words import LOWER, NEW_LINE, WHITE_SPACE, mix, run_hashes, span_hashes, spans, text_blocks

#: Text bytes that are worked on as a whole. One task adds up the sequences of twice as many.
WHOLE_BYTES = 1 << 22
#: The least share of all sequences that is sent to one task, so that what each piece sends there stays worth it.
SENT_SHARE = 2.0**-10
FENCE = 3.0
STEADY_WORDS = 100
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

#: What stands before a text's first word and after its last.
_BEGIN, _END = 0x51ED270B7F3A9C15, 0x2545F4914F6CDD1D
#: Bits by which a word's hash is turned for each word after it.
_TURN = 21
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log10_perplexity double"


def _turned(x: np.ndarray) -> np.ndarray:
    return x << np.uint64(_TURN) | x >> np.uint64(64 - _TURN)


def _discounts(how_many: list[int]) -> np.ndarray:
    """What is taken off a count of zero, one, two, and three or more, from how many have each count."""
    n = how_many
    y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
    return np.array([0.0] + [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.05) if n[k] else 0.5 * k for k in (1, 2, 3)])


class _Sequences:
    """Words, pairs and triples of some texts, each numbered among the distinct ones.

    A text is a line of two beginnings, its words and its end. ``word`` and ``pair`` go over all places of
    the lines but the first: the word there, and with the one before. ``at`` are the places of words
    and ends, ``of`` are their texts, and ``triple`` ends there.
    """

    def __init__(self, texts: list[bytes | None]):
        self.texts = len(texts)
        found = [(*lower_words(data, offsets), first) for first, _, data, offsets in text_blocks(pa.array([t or b"" for t in texts], pa.large_binary()))]
        owners = np.concatenate([of + first for _, of, first in found])
        sizes = np.bincount(owners, minlength=self.texts) + 3
        begins = np.cumsum(sizes) - sizes
        line = np.full(sizes.sum(), _BEGIN, np.uint64)
        line[np.arange(len(owners)) + 3 * owners + 2] = np.concatenate([hashes for hashes, _, _ in found])
        line[begins + sizes - 1] = _END
        place = np.delete(np.arange(len(line)), begins)
        self.word = line[place]
        self.pair = _turned(line[place - 1]) ^ self.word
        self.at = np.delete(np.arange(len(place)), begins - np.arange(self.texts))
        self.of = np.repeat(np.arange(self.texts), sizes - 2)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self.word, return_inverse=True)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self.pair, return_inverse=True)

    def triples(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_turned(self.pair[self.at - 1]) ^ self.word[self.at], return_inverse=True)

    def texts_with(self, triple: np.ndarray) -> np.ndarray:
        """How many texts have each triple."""
        both = np.sort(triple * self.texts + self.of)
        return np.bincount(both[np.concatenate(([True], both[1:] != both[:-1]))] // self.texts)


def _counts(n: np.ndarray, after: np.ndarray, own: np.ndarray, seen: np.ndarray, total: np.ndarray) -> list[np.ndarray]:
    """Counts of sequences, and what follows them: how often anything, and of what has an entry the sum
    of the counts, how many are two and how many are more. ``own`` marks what this piece counts for all."""
    listed = own & (total >= 2)
    weights = (seen, np.where(listed, total, 0), listed & (total == 2), listed & (total > 2))
    return [x.astype(np.uint64) for x in (n, *[np.bincount(after, w, len(n)) for w in weights])]


def _ask_triples(rows: list, answers: list) -> tuple[np.ndarray, list[np.ndarray]]:
    texts = _Sequences([r[-1] for r in rows])
    keys, triple = texts.triples()
    return keys, [texts.texts_with(triple)]


def _ask_pairs(rows: list, answers: list) -> tuple[np.ndarray, list[np.ndarray]]:
    """A pair's count is the number of different words seen before it. Nothing differs before a text's
    first word, so there texts count."""
    texts = _Sequences([r[-1] for r in rows])
    (own, total), (keys, pair), (triples, triple) = answers[0], texts.pairs(), texts.triples()
    at = np.empty(len(triples), np.int64)
    at[triple] = texts.at
    n = texts.texts_with(triple)
    count = np.bincount(pair[at], np.where(texts.word[at - 1] == _BEGIN, n, own), len(keys))
    return keys, _counts(count, pair[at - 1], own == 1, n, total)


def _ask_words(rows: list, answers: list) -> tuple[np.ndarray, list[np.ndarray]]:
    """A word's count is the number of different words seen before it."""
    texts = _Sequences([r[-1] for r in rows])
    (own, total), (keys, word), (pairs, pair) = answers[0], texts.words(), texts.pairs()
    at = np.empty(len(pairs), np.int64)
    at[pair] = np.arange(len(pair))
    # Two beginnings are no pair.
    own = (own == 1) & (total > 0)
    return keys, _counts(np.bincount(word[at], own, len(keys)), word[at - 1], own, np.where(own, total, 0), total)


def _share(count: np.ndarray, off: np.ndarray) -> np.ndarray:
    """What is left of the counts that have an entry, and zero for the others."""
    return np.where(count >= 2, count - off[np.minimum(count, 3).astype(np.int64)], 0.0)


def _context(answer: list[np.ndarray], off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each context was seen, and the share that it leaves to the shorter one."""
    seen, told, twos, more = [x.astype(float) for x in answer[1:]]
    seen = np.maximum(seen, 1)
    return seen, 1 - (told - off[2] * twos - off[3] * more) / seen


def _measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows: words, code points in words, symbols, repeated lines and repeated words."""
    texts = len(offsets) - 1
    starts, ends, owners = spans(data, offsets, WHITE_SPACE)
    exact = span_hashes(data, starts, ends)

    def by_text(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    points = by_text(((data & 0xC0) != 0x80) & ~WHITE_SPACE[data])
    symbols = by_text(_SYMBOLS[data])

    a, b, of = spans(data, offsets, NEW_LINE)
    filled = np.searchsorted(starts, b) > np.searchsorted(starts, a)
    a, b, of = a[filled], b[filled], of[filled]
    lines = span_hashes(data, a, b) ^ mix(of.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    repeated_lines = np.bincount(of, minlength=texts) - np.bincount(of[first], minlength=texts)

    n = REPEAT_WINDOW
    windows = run_hashes(exact, n) ^ mix(owners[: max(len(owners) - n + 1, 0)].astype(np.uint64))
    whole = owners[: len(windows)] == owners[n - 1 :] if len(windows) else np.empty(0, bool)
    at = np.flatnonzero(whole)
    order = at[np.argsort(windows[at])]
    same = windows[order[1:]] == windows[order[:-1]]
    marks = np.zeros(len(owners) + 1, np.int64)
    marks[order[1:][same]] = marks[order[:-1][same]] = 1
    marks[n:] -= marks[:-n].copy()
    repeated_words = np.bincount(owners[np.cumsum(marks)[:-1] > 0], minlength=texts)

    return np.stack([np.bincount(owners, minlength=texts), points, symbols, repeated_lines, repeated_words])


def _log_sums(texts: _Sequences, answers: list[list[np.ndarray]], tallies: list[list[int]]) -> np.ndarray:
    """The log10 probability of each text."""
    off_three, off_two, off_one = map(_discounts, tallies)
    *few, types, total = tallies[2]
    # Words with a count of one share what is left evenly, as they have no entry.
    even = (off_one[1] * few[1] + off_one[2] * few[2] + off_one[3] * (types - few[1] - few[2]) + 1) / (total + 1) / (types + 1)
    triples, pairs, words = answers
    triple, pair, word = texts.triples()[1], texts.pairs()[1], texts.words()[1]
    count = words[0]
    chance = ((count - off_one[np.minimum(count, 3).astype(np.int64)]) / (total + 1) + even)[word[texts.at]]
    for context, before, off, share in (
        (words, word[texts.at - 1], off_two, _share(pairs[0], off_two)[pair[texts.at]]),
        (pairs, pair[texts.at - 1], off_three, _share(triples[0], off_three)[triple]),
    ):
        seen, left = _context(context, off)
        chance = share / seen[before] + left[before] * chance
    return np.bincount(texts.of, np.log10(chance), texts.texts)


def _measured(docs: DataFrame, text: str, keep_text: bool) -> DataFrame:
    """``docs`` with the measures of each text."""
    added = StructType.fromDDL(_MEASURES)
    kept = [f for f in docs.schema if f.name not in added.names and (keep_text or f.name != text)]
    size, rows = docs.agg(F.sum(F.octet_length(F.col(text).cast("string"))), F.count("*")).first()
    if not rows:
        return docs.sparkSession.createDataFrame([], StructType(kept + added.fields))
    bands = int(max(1, min((size or 0) / max(2 * WHOLE_BYTES, 1 << 20), 1 / SENT_SHARE if SENT_SHARE else 1 << 16)))
    pieces = Pieces(docs.select(*[f"`{f.name}`" for f in kept], F.col(text).cast("string").cast("binary").alias("_text")), WHOLE_BYTES, bands)
    tallies = [pieces.ask(_ask_triples, "triples", []), pieces.ask(_ask_pairs, "pairs", [(0, 0, 2)]), pieces.ask(_ask_words, "words", [(1, 0, 2)])]

    def measure(part: int, piece: int, rows: list, answers: list[list[np.ndarray]]) -> Iterator[tuple]:
        texts = [r[-1] or b"" for r in rows]
        found = np.concatenate([_measures(data, offsets) for _, _, data, offsets in text_blocks(pa.array(texts, pa.large_binary()))], axis=1)
        logs = _log_sums(_Sequences(texts), answers, tallies)
        for row, counts, log in zip(rows, found.T.tolist(), logs.tolist()):
            yield (*row[:-1], *counts, -log / (counts[0] + 1) if counts[0] else None)

    measured = docs.sparkSession.createDataFrame(pieces.each(measure, [(0, 1, 1), (1, 1, 5), (2, 1, 5)]), StructType(kept + added.fields), verifySchema=False)
    measured = stage(measured, "measured")
    pieces.forget()
    return measured


def quality_rules(docs: DataFrame, text: str = "text", language: str = "lang", keep_text: bool = True, fence: float = FENCE) -> DataFrame:
    """``docs`` with measures of each text, ``base_failed`` and ``kept``.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that repeat
    an earlier one), ``n_repeat_words`` (words in runs of eight that occur twice or more),
    ``log10_perplexity`` per word, the text's end included (null without words), ``base_failed`` and ``kept``. A null text
    has no words, fails the base rules and is not kept; repeated rows each get their own result;
    an empty table gives an empty one. Columns of ``docs`` with an added name are replaced.

    The texts are read several times, in the same order. With ``keep_text`` a copy is written for that; without
    it ``docs`` itself is read, and has to be a stored table.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    if keep_text:
        docs, delete_docs = stage_for_now(docs, "texts")
        measured = _measured(docs, text, keep_text)
        delete_docs()
    else:
        measured = _measured(docs, text, keep_text)
    measured = measured.withColumn("base_failed", failed)
    group = F.coalesce(F.col(language).cast("string"), F.lit(""))
    quartiles = F.percentile_approx("log10_perplexity", [0.25, 0.75], 10000)
    bands = {r["g"]: r["q"] for r in measured.where(~F.col("base_failed")).groupBy(group.alias("g")).agg(quartiles.alias("q")).collect()}
    widened = F.greatest(F.lit(1.0), F.sqrt(STEADY_WORDS / F.greatest("n_words", F.lit(1))))
    inside = F.lit(False)
    for name, (low, high) in bands.items():
        reach = fence * max(high - low, 0.01) * widened
        inside = F.when(group == name, F.col("log10_perplexity").between(low - reach, high + reach)).otherwise(inside)
    return measured.withColumn("kept", ~F.col("base_failed") & inside)

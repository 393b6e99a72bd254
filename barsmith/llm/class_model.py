"""Language-model scores by a class bigram model of words.

Each word belongs to one class. A word's probability is that of its class after the class before
it, times that of the word within its class. Exchange clustering finds the classes: words move,
one by one, to the class that raises the likelihood of the corpus most, until few still move.

* The most frequent words, with at least ``CORE_SHARE`` of the corpus, are exchanged one by one. Then
  all words with ``MIN_COUNT`` occurrences and ``SENT_SHARE`` of the corpus find their classes in Spark,
  each by the classes of its neighbours. These words make up over nine tenths of usual texts.
* Other words share one class, in which a discount leaves mass for unseen words. A text's end is a
  class of its own.
* Counts cover every word of the corpus, however rare. Those of words with at least
  ``SENT_SHARE`` of the corpus go to all tasks; the texts' rarer words are joined to the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.llm.counts import count_keys, find, lower_words, partial_counts, sorted_arrays
from barsmith.llm.staging import stage
from barsmith.llm.words import text_blocks

CORE_SHARE = 1e-4
#: At most four million words can have this share, so their table may be sent to all tasks.
SENT_SHARE = 2.0**-22
MIN_COUNT = 5
#: Pairs of frequent words with at least this share take part in their exchange.
PAIR_SHARE = 2.0**-20
CLASSES = 64
#: Sweeps over the most frequent words, and over all others.
SWEEPS = 10
WIDE_SWEEPS = 2
_BITS = 20
#: Class counts that the classes' overall shares are worth in a transition.
_PRIOR = 10.0


def _weight(x: np.ndarray) -> np.ndarray:
    """What a count adds to the log likelihood of the corpus."""
    return x * np.log(np.maximum(x, 1.0))


def exchange(first: np.ndarray, second: np.ndarray, n: np.ndarray, words: int, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each word, from counts of word pairs.

    Word 0 (all rare words) and the last word (a text's edge) keep classes 0 and 1; the others are
    dealt out by rank and then exchanged among the classes from 2 on.
    """
    of = np.concatenate(([0], 2 + np.arange(words - 2) % classes, [1])) if words > 1 else np.zeros(words, np.int64)
    total = classes + 2
    after, before = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    cut_a, cut_b = np.searchsorted(first[after], np.arange(words + 1)), np.searchsorted(second[before], np.arange(words + 1))
    pairs = np.zeros((total, total))
    np.add.at(pairs, (of[first], of[second]), n)
    f = _weight
    free = np.arange(2, total)
    for _ in range(sweeps):
        moved = 0
        for w in range(1, words - 1):
            a, b = after[cut_a[w] : cut_a[w + 1]], before[cut_b[w] : cut_b[w + 1]]
            own = float(n[a][second[a] == w].sum())
            right = np.bincount(of[second[a]], n[a], minlength=total)
            left = np.bincount(of[first[b]], n[b], minlength=total)
            old = of[w]
            right[old] -= own
            left[old] -= own
            pairs[old] -= right
            pairs[:, old] -= left
            pairs[old, old] -= own
            rows, columns = pairs[free], pairs[:, free].T
            gain = (f(rows + right) - f(rows)).sum(axis=1) + (f(columns + left) - f(columns)).sum(axis=1)
            both = pairs[free, free]
            gain += f(both + right[free] + left[free] + own) - f(both + right[free]) - f(both + left[free]) + f(both)
            size_a, size_b = rows.sum(axis=1), columns.sum(axis=1)
            gain -= f(size_a + right.sum() + own) - f(size_a) + f(size_b + left.sum() + own) - f(size_b)
            new = int(free[gain.argmax()])
            of[w] = new
            pairs[new] += right
            pairs[:, new] += left
            pairs[new, new] += own
            moved += new != old
        if moved <= words // 1000:
            break
    return of


def best_classes(pairs: np.ndarray, of: np.ndarray, near: np.ndarray, n: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The class in which each word raises the likelihood most while all others stay.

    ``pairs`` counts classes after one another and ``of`` has the words' present classes. From
    ``cuts[k]`` on, ``near`` has the classes next to word k, plus 128 for those after it, each once with
    its count ``n``.
    """
    word = np.repeat(np.arange(len(of)), np.diff(cuts))
    after = near >> 7

    def gain(counts: np.ndarray, more: np.ndarray, own: np.ndarray) -> np.ndarray:
        """What ``more`` adds to the counts (rows) of each free class, the word itself taken out before."""
        counts = counts.copy()
        there = np.flatnonzero(own >= 2)
        counts[there, own[there] - 2] -= more[there]
        counts = np.maximum(counts, 0.0)
        return _weight(counts + more[:, None]) - _weight(counts)

    sides = np.stack([pairs, pairs.T])
    total = np.add.reduceat(gain(sides[after, near & 127][:, 2:], n, of[word]), cuts[:-1])
    for side, sizes in enumerate((pairs.sum(axis=0), pairs.sum(axis=1))):
        times = np.bincount(word, np.where(after == side, n, 0.0), minlength=len(of))
        total -= gain(np.tile(sizes[2:], (len(of), 1)), times, of)
    # Any word would fit best into a class of its own, but all would move there at once.
    total[:, pairs.sum(axis=0)[2:] == 0] = -np.inf
    return 2 + total.argmax(axis=1)


def _line(words: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of the texts' words in ``words``, -1 for others, and -2 before, between and after texts."""
    hashes, owners = lower_words(data, offsets)
    at, there = find(words, hashes)
    line = np.full(len(hashes) + len(offsets), -2)
    line[np.arange(len(hashes)) + owners + 1] = np.where(there, at, -1)
    return line


def _with_edges(classes: np.ndarray) -> np.ndarray:
    """Classes by place in a line: the last two are those of edges and of words not sent."""
    return np.append(classes, [1, 0])


def class_pairs(docs: DataFrame, words: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other in the texts."""
    sent = docs.sparkSession.sparkContext.broadcast((words, _with_edges(classes)))

    def keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        of = sent.value[1][_line(sent.value[0], data, offsets)]
        return (of[:-1] << 7 | of[1:]).astype(np.uint64)

    found = np.zeros((CLASSES + 2, CLASSES + 2))
    for row in count_keys(docs, keys).collect():
        found[row["key"] >> 7, row["key"] & 127] = row["n"]
    sent.unpersist()
    return found


def join_classes(docs: DataFrame, words: np.ndarray, classes: np.ndarray, joining: np.ndarray) -> np.ndarray:
    """The classes after all ``joining`` words (a mask) have moved to their best ones at once."""
    pairs = class_pairs(docs, words, classes)
    sent = docs.sparkSession.sparkContext.broadcast((words, _with_edges(classes), np.append(joining, [False, False])))

    def keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        line = _line(sent.value[0], data, offsets)
        of, at = sent.value[1][line], np.flatnonzero(sent.value[2][line])
        return np.concatenate((line[at] << 8 | of[at - 1], line[at] << 8 | 128 | of[at + 1])).astype(np.uint64)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A word has up to two entries for each class, and an entry a value for each class.
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                word, near = part.column(0).to_numpy(), part.column(1)
                cuts = near.offsets.to_numpy() - near.offsets[0].as_py()
                entries = near.flatten()
                best = best_classes(pairs, sent.value[1][word], entries.field("near").to_numpy(), entries.field("n").to_numpy().astype(float), cuts)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(best)], names=["word", "class"])

    # Tasks have added up their own counts, and no joining word is frequent, so words may be kept together.
    near = (
        partial_counts(docs, keys).select(F.shiftright("key", 8).alias("word"), F.col("key").bitwiseAND(255).alias("near"), "n")
        .repartition("word").groupBy("word", "near").agg(F.sum("n").alias("n"))
        .groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("all"))
    )
    moved = near.mapInArrow(move, "word long, class long").toArrow()
    classes = classes.copy()
    classes[moved["word"].to_numpy()] = moved["class"].to_numpy()
    sent.unpersist()
    return classes


@dataclass
class ClassModel:
    """``words`` are sorted hashes with their ``counts`` and ``classes``. ``steps`` are log10
    probabilities of one class after another, ``sizes`` the classes' tokens."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    steps: np.ndarray
    sizes: np.ndarray
    tokens: int
    types: int
    texts: int
    discount: float
    unseen: float

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability by counts alone, with half a count added."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.types + 1)))


def fit_classes(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of the texts of ``docs`` (its only column), and the counts of all their words."""
    counts = stage(count_keys(docs, lambda data, offsets: lower_words(data, offsets)[0]), "word-counts")
    texts = docs.count()
    n, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = n + texts
    words, seen = sorted_arrays(counts.where(F.col("n") >= SENT_SHARE * tokens))
    core = np.flatnonzero(seen >= max(CORE_SHARE * tokens, MIN_COUNT))
    vocabulary = words[core]
    edge = len(vocabulary) + 1
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pairs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        line = _line(sent.value, data, offsets)
        line = np.where(line == -2, len(sent.value) + 1, line + 1).astype(np.uint64)
        return line[:-1] << np.uint64(_BITS) | line[1:]

    keys, m = sorted_arrays(count_keys(docs, pairs).where(F.col("n") >= PAIR_SHARE * tokens))
    sent.unpersist()
    first, second = (keys >> np.uint64(_BITS)).astype(np.int64), (keys & np.uint64((1 << _BITS) - 1)).astype(np.int64)
    classes = np.zeros(len(words), np.int64)
    classes[core] = exchange(first, second, m.astype(float), edge + 1)[1:-1]
    joining = (seen >= MIN_COUNT) & (classes == 0)
    if len(core) and joining.any():
        for _ in range(WIDE_SWEEPS):
            classes = join_classes(docs, words, classes, joining)

    steps = class_pairs(docs, words, classes)
    sizes = steps.sum(axis=0)
    shares = (sizes + 0.5) / (sizes + 0.5).sum()
    steps = np.log10((steps + _PRIOR * shares) / (steps.sum(axis=1, keepdims=True) + _PRIOR))

    once = {r["n"]: r["m"] for r in counts.where("n <= 2").groupBy("n").agg(F.count("*").alias("m")).collect()}
    discount = min(max(once.get(1, 0) / max(once.get(1, 0) + 2 * once.get(2, 0), 1), 0.1), 0.9)
    rare = types - int((classes > 0).sum())
    unseen = np.log10(discount * rare / sizes[0]) if rare else 0.0
    return ClassModel(words, seen, classes, steps, sizes, tokens, types + 1, texts, discount, float(unseen)), counts


def class_scores(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """``docs`` without the text, with each text's scores.

    Models learn from rows where ``learn`` holds. Added: ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` and ``score`` (log10
    probabilities by counts alone and by the class model) and ``perplexity`` for each token. A
    null text is an empty one and has one token. Repeated rows get equal results. An empty table
    gives an empty one; with nothing to learn from, all tokens are unknown. Columns of ``docs``
    with an added name are replaced.
    """
    fitted, counts = fit_classes(docs.where(learn).select(F.col(text).cast("string")))
    model = docs.sparkSession.sparkContext.broadcast(fitted)
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]
    docs = docs.drop(*added)
    kept = [c for c in docs.columns if c != text]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        own = model.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(0)):
                texts = last - first
                hashes, owners = lower_words(data, offsets)
                at, there = find(own.words, hashes)
                n, of = own.counts[at[there]], own.classes[at[there]]
                line = np.ones(len(hashes) + texts + 1, np.int64)
                place = np.arange(len(hashes)) + owners + 1
                line[place] = 0
                line[place[there]] = of
                steps = own.steps[line[:-1], line[1:]]
                step_owner = np.repeat(np.arange(texts), np.bincount(owners, minlength=texts) + 1)
                with np.errstate(all="ignore"):
                    within = np.log10((n - np.where(of == 0, own.discount, 0.0)) / own.sizes[of])
                sizes = np.bincount(owners, minlength=texts)
                known = np.bincount(owners[there], minlength=texts)
                base = np.bincount(owners[there], own.base(n), minlength=texts) + own.base(np.array([own.texts]))[0]
                logs = np.bincount(step_owner, steps, minlength=texts) + np.bincount(owners[there], within, minlength=texts)
                rest = hashes[~there].view(np.int64)
                cuts = np.concatenate(([0], np.cumsum(sizes - known))).astype(np.int32)
                columns = [pa.array(np.arange(row, row + texts)), pa.array(sizes + 1), pa.array(known + (own.texts > 0)),
                           pa.array(base), pa.array(logs), pa.ListArray.from_arrays(pa.array(cuts), pa.array(rest))]
                columns += [batch.column(k + 1)[first:last] for k in range(len(kept))]
                yield pa.RecordBatch.from_arrays(columns, names=["_row", *added[:2], "base_score", "score", "_rest", *kept])
                row += texts

    schema = "_row long, n_tokens long, n_known long, base_score double, score double, _rest array<long>"
    rows = docs.select(F.col(text).cast("string").alias("_text"), *[f"`{c}`" for c in kept])
    scored = stage(rows.mapInArrow(score, StructType(StructType.fromDDL(schema).fields + [docs.schema[c] for c in kept])), "scored")

    # Words too rare to be sent to all tasks, or never seen.
    n = F.coalesce("n", F.lit(0))
    base = F.log10((n + 0.5) / (fitted.tokens + 0.5 * (fitted.types + 1)))
    within = F.when(n > 0, F.log10((n - fitted.discount) / max(float(fitted.sizes[0]), 1.0))).otherwise(fitted.unseen)
    rest = (
        scored.select("_row", F.explode("_rest").alias("key")).join(counts, "key", "left").groupBy("_row")
        .agg(F.count("n").alias("_known"), F.sum(base).alias("_base"), F.sum(within).alias("_score"))
    )
    whole = scored.drop("_rest").join(rest, "_row", "left")
    total = F.col("score") + F.coalesce("_score", F.lit(0.0))
    return whole.select(
        *[f"`{c}`" for c in kept], "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(fitted.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
        total.alias("score"), F.pow(F.lit(10.0), -total / F.col("n_tokens")).alias("perplexity"),
    )

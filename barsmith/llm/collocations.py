"""Phrases whose words keep company, mined by Toivonen's method.

A sample of the texts proposes frequent words and phrases, with a lowered threshold. One pass over
all texts then counts exactly every proposed phrase and its negative border: every word, and every
phrase both of whose parts (all words but the last, all but the first) were proposed. Where a
phrase of the border turns out to be frequent, longer phrases with it have not been counted yet; a
further pass counts those alone, and so on until the border holds no surprise. So every frequent
phrase is found whatever the sample; a bad sample only costs passes.

The passes count 64-bit hashes, and the proposed ones travel as a sieve of fixed size. Both can
only let too much through. A last pass counts the spelled-out words and phrases that passed, so
the results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.counts import Sieve, tally
from barsmith.llm.staging import stage
from barsmith.llm.words import LOWER, mix, run_hashes, span_hashes, spans, text_blocks

#: Share of the texts that proposes phrases, and how far its threshold is lowered; a phrase seen
#: once is never proposed.
SAMPLE_SHARE = 0.1
LOWERED = 0.8
#: Distinct phrases that a task gathers before it hands them on.
_HELD = 1 << 18

#: Text bytes whose phrases are spelled out at once.
_SPELL_BYTES = 1 << 21
_PARTS = 64

_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BREAKS = _ENDS.copy()
_BREAKS[[0x20, 0x09]] = True


def _group_keys(groups: pa.Array) -> np.ndarray:
    """A 64-bit key for each row's group."""
    codes = groups.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in codes.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[codes.indices.to_numpy()]


def _phrases(groups: np.ndarray, data: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Where words start and end and whose they are; and for phrases of one word, two and so on, the
    key of the phrase that starts at each word, and whether it stays inside a piece of one text. The
    last bit of a key tells the longest phrases, which no other phrase contains."""
    starts, ends, owners = spans(data, offsets, _BREAKS)
    words = span_hashes(LOWER[data], starts, ends)
    pieces = np.cumsum(_ENDS[data])[starts] if len(starts) else starts
    found = []
    for n in range(1, longest + 1):
        keys = run_hashes(words, n)
        first, last = slice(0, len(keys)), slice(n - 1, None)
        keys = mix(keys ^ groups[owners[first]]) & ~np.uint64(1) | np.uint64(n == longest)
        found.append((keys, (owners[first] == owners[last]) & (pieces[first] == pieces[last])))
    return starts, ends, owners, found


def _count(docs: DataFrame, longest: int, proposed: Sieve | None = None, before: Sieve | None = None) -> DataFrame:
    """Rows (key, n) of the phrases of (group, text) rows whose parts are ``proposed``.

    Without proposals: of all phrases. Phrases whose parts were proposed ``before`` are left out.
    """
    spark = docs.sparkSession
    sieves = spark.sparkContext.broadcast((proposed, before))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        now, past = sieves.value
        for batch in batches:
            groups = _group_keys(batch.column(0))
            for first, last, data, offsets in text_blocks(batch.column(1)):
                found = _phrases(groups[first:last], data, offsets, longest)[3]
                out = [found[0][0]] if past is None else []
                found = found[: longest - (now is None)]
                for (shorter, _), (phrases, whole) in zip(found, found[1:]):
                    if now is not None:
                        there = now.has(shorter)
                        whole = whole & there[:-1] & there[1:]
                        if past is not None:
                            there = past.has(shorter)
                            whole &= ~(there[:-1] & there[1:])
                    out.append(phrases[whole])
                if out:
                    yield np.concatenate(out)
            # Workers outlive their tasks; what they hold back adds to the next job's memory.
            del batch
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(lambda batches: tally(keys(batches), _HELD), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _spell(docs: DataFrame, longest: int, frequent: Sieve) -> DataFrame:
    """Rows (grp, phrase, n) of all phrases that are in ``frequent``, and (grp, null, n) for all words."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, groups = batch.column(0), _group_keys(batch.column(0))
            for first, last, data, offsets in text_blocks(batch.column(1), _SPELL_BYTES):
                starts, ends, owners, found = _phrases(groups[first:last], data, offsets, longest)
                raw = LOWER[data].tobytes()
                of, phrases, counts = [np.arange(last - first)], [None] * (last - first), [np.bincount(owners, minlength=last - first)]
                for n, (keys, whole) in enumerate(found, 1):
                    at = np.flatnonzero(whole & sent.value.has(keys))
                    _, one, times = np.unique(keys[at], return_index=True, return_counts=True)
                    at = at[one]
                    texts = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at + n - 1].tolist())]
                    phrases += texts if n == 1 else [b" ".join(t.split()) for t in texts]
                    of.append(owners[at])
                    counts.append(times)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(np.concatenate(of) + first)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.concatenate(counts))],
                    names=["grp", "phrase", "n"],
                )

    return docs.mapInArrow(run, "grp string, phrase string, n long").groupBy("grp", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10, share: float = SAMPLE_SHARE) -> DataFrame:
    """Rows (grp, phrase, n): every word and phrase of up to ``longest`` words that occurs ``min_count``
    times or more in its group, and for each group a row without a phrase that counts all words.

    ``docs`` has two text columns without nulls, group and text.
    """
    low = max(2, int(LOWERED * share * min_count))
    part = F.col("key").bitwiseAND(1) == 0
    proposed = Sieve.of(_count(docs.sample(share, seed=1), longest).where(part & (F.col("n") >= low)))
    before, frequent = None, None
    while True:
        counts = stage(_count(docs, longest, proposed, before).where(F.col("n") >= min_count), "phrase-counts")
        frequent = Sieve.of(counts, frequent)
        wider = Sieve.of(counts.where(part), proposed)
        if np.array_equal(wider.cells, proposed.cells):
            break
        proposed, before = wider, proposed
    return stage(_spell(docs, longest, frequent).where((F.col("n") >= min_count) | F.col("phrase").isNull()), "phrases")


def collocations(
    docs: DataFrame, text: str = "text", group: str = "lang", longest: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000, share: float = SAMPLE_SHARE
) -> DataFrame:
    """The ``top`` phrases of each group whose words occur together more than apart.

    Texts are split into pieces at ``.,;:!?`` and line ends, and those into words at blanks and
    tabs; A-Z are compared in lower case. A phrase of 2 to ``longest`` words has ``a`` occurrences. Cut in two,
    with ``l`` and ``r`` occurrences of its parts, it scores floor(1000000 * a * a / (l * r)); its worst cut
    counts. A phrase is left out if a longer frequent one has it in ``covered_percent`` of its
    occurrences or more.

    Returns group, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the group) and ``score``. Ties go to
    the greater ``a``, then to the phrase that sorts first. A null text has no words, a null group is
    ``und``, repeated rows count each time, and an empty table gives an empty one. Other columns
    play no part.
    """
    rows = docs.select(F.coalesce(F.col(f"`{group}`").cast("string"), F.lit("und")).alias("grp"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    table = frequent_phrases(rows, longest, min_count, share)
    size = F.size(F.split("phrase", " "))
    phrases = table.where(size > 1).withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))

    inner = F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))"))
    longer = phrases.where("size > 2").select("grp", inner.alias("phrase"), "a").groupBy("grp", "phrase").agg(F.max("a").alias("inside"))
    phrases = phrases.join(longer, ["grp", "phrase"], "left").where(f"inside is null or 100 * inside < {covered_percent} * a")

    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "grp", "phrase", "a", "cut",
        F.expr("array_join(slice(words, 1, cut), ' ')").alias("first"), F.expr("array_join(slice(words, cut + 1, size - cut), ' ')").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(table.select("grp", F.col("phrase").alias(part), F.col("n").alias(count)), ["grp", part])
    exact = {name: f"cast({name} as decimal(19, 0))" for name in "alr"}
    scored = cuts.withColumn("score", F.expr(f"(1000000 * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})"))
    scored = scored.groupBy("grp", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")).select("grp", "phrase", "a", "worst.*")

    # Each part of a group hands on its own best, so no task ranks a whole group.
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    best = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("grp", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = table.where("phrase is null").select("grp", "n")
    return best.join(totals, "grp").select(F.col("grp").alias(group), "rank", "phrase", "a", "l", "r", "n", "score")

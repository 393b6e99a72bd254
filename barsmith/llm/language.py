"""Language identification by one character model per language.

Each model is an interpolated Kneser-Ney model of the characters of words, up to ``ORDER``
characters, a word's edges included. The models share sorted arrays of sequence hashes, with a
column of probabilities for each language, so one search serves all of them. A text's language is
that of the lowest cross-entropy per character.

The models learn from a bounded sample of labelled texts; a fifth of it is held back to turn the
lead over the second language into a calibrated probability. A text is rejected if that
probability is under a half, if no model explains it better than characters drawn evenly, or if
it has no letter.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.counts import find
from barsmith.llm.staging import add_columns, stage
from barsmith.llm.words import WHITE_SPACE, counted, mix, span_hashes, spans, text_blocks, text_runs

ORDER = 4
#: Labelled texts of each language that are read to learn, and to calibrate.
SAMPLE_TEXTS = 500
DISCOUNT = 0.75
UNKNOWN = "und"
#: Words scored at once.
_TOGETHER = 1 << 14

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _sequences(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the sequences of 0 to ORDER characters that end at each place of the words.

    Also gives each place's word and its distance from the space before the word. The space after
    a word is a place, the one before it is not.
    """
    points = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    gaps = np.flatnonzero(points == 32)
    word = np.repeat(np.arange(len(gaps) - 1), np.diff(gaps))
    depth = np.arange(1, len(points)) - gaps[word]
    hashes = [np.zeros(len(points), np.uint64)]
    for _ in range(ORDER):
        longer = points + np.uint64(1)
        longer[1:] += hashes[-1][:-1] * _BASE
        hashes.append(longer)
    return [mix(h) for h in hashes], word, depth


@dataclass
class CharacterModels:
    """By order from 1: sorted sequences and their probabilities, sorted contexts and the mass each
    leaves to the shorter one; a column for each language."""

    languages: list[str]
    even: float
    keys: list[np.ndarray] = field(default_factory=list)
    shares: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    left: list[np.ndarray] = field(default_factory=list)
    slope: tuple[float, float] = (0.0, 1.0)

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each word in each language, and its places."""
        hashes, word, depth = _sequences(words)
        p = np.full((len(word), len(self.languages)), self.even)
        for k, (keys, shares, contexts, left) in enumerate(zip(self.keys, self.shares, self.contexts, self.left), 1):
            fits = np.flatnonzero(depth + 1 >= k)
            at, there = find(keys, hashes[k][1:][fits])
            p[fits[there]] = shares[at[there]]
            lost = fits[~there]
            at, there = find(contexts, hashes[k - 1][:-1][lost])
            p[lost[there]] *= left[at[there]]
        first = np.searchsorted(word, np.arange(len(words)))
        return np.add.reduceat(np.log(p), first), np.bincount(word, minlength=len(words))


def fit_characters(words: dict[str, tuple[list[str], np.ndarray]]) -> CharacterModels:
    """Build the models from each language's distinct words and their counts."""
    letters = len({c for own, _ in words.values() for w in own for c in w}) + 2
    models = CharacterModels(sorted(words), 1.0 / letters)
    parts = [_sequences(words[name][0]) for name in models.languages]
    below: tuple[np.ndarray, np.ndarray] | None = None
    for k in range(1, ORDER + 1):
        tables = []
        for (hashes, word, depth), name in zip(parts, models.languages):
            weight = words[name][1][word]
            # The longest sequences, and those from a word's beginning, count by use; others by
            # the number of different characters seen before them.
            whole = depth + 1 >= k if k == ORDER else depth + 1 == k
            by_use = counted(hashes[k][1:][whole], weight[whole])
            if k < ORDER:
                longer = np.flatnonzero(depth + 1 > k)
                _, one = np.unique(hashes[k + 1][1:][longer], return_index=True)
                by_kind = counted(hashes[k][1:][longer[one]])
                by_use = counted(np.concatenate((by_use[0], by_kind[0])), np.concatenate((by_use[1], by_kind[1])))
            tables.append(by_use)
        keys = np.unique(np.concatenate([t[0] for t in tables]))
        # Every sequence's context and shorter sequence, from any place where it occurs.
        ends = [np.flatnonzero(depth + 1 >= k) for _, _, depth in parts]
        every = np.concatenate([h[k][1:][e] for (h, _, _), e in zip(parts, ends)])
        _, one = np.unique(every, return_index=True)
        context_of = np.concatenate([h[k - 1][:-1][e] for (h, _, _), e in zip(parts, ends)])[one]
        short = np.concatenate([h[k - 1][1:][e] for (h, _, _), e in zip(parts, ends)])[one]
        contexts, of = np.unique(context_of, return_inverse=True)
        shares, left = np.zeros((len(keys), len(tables))), np.ones((len(contexts), len(tables)))
        lower = np.full((len(keys), len(tables)), models.even) if below is None else below[1][np.searchsorted(below[0], short)]
        for column, (own, n) in enumerate(tables):
            at = np.searchsorted(keys, own)
            sums = np.bincount(of[at], n, minlength=len(contexts))
            kinds = np.bincount(of[at], minlength=len(contexts))
            seen = sums > 0
            left[seen, column] = DISCOUNT * kinds[seen] / sums[seen]
            shares[at, column] = (n - DISCOUNT) / sums[of[at]]
            shares[:, column] += left[of, column] * lower[:, column]
        below = keys, shares
        models.keys.append(keys), models.shares.append(shares), models.contexts.append(contexts), models.left.append(left)
    return models


def _score(models: CharacterModels, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each text in each language, and its characters; words without a letter
    are left out."""
    found = [_score_run(models, column[first:last]) for first, last in text_runs(column)]
    if not found:
        return np.zeros((0, len(models.languages))), np.zeros(0)
    return np.concatenate([s for s, _ in found]), np.concatenate([n for _, n in found])


def _score_run(models: CharacterModels, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    owners, hashes, found = [], [], []
    for first, last, data, offsets in text_blocks(column):
        starts, ends, own = spans(data, offsets, WHITE_SPACE)
        hashes.append(span_hashes(data, starts, ends))
        owners.append(own + first)
        found.append((data, starts, ends))
    sums, sizes = np.zeros((len(column), len(models.languages))), np.zeros(len(column))
    if not sum(map(len, hashes)):
        return sums, sizes
    codes = pa.array(np.concatenate(hashes)).dictionary_encode().indices.to_numpy()
    places = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    words, seen = [], 0
    for data, starts, ends in found:
        raw = data.tobytes()
        own = places[(places >= seen) & (places < seen + len(starts))] - seen
        words += [raw[a:b].decode() for a, b in zip(starts[own].tolist(), ends[own].tolist())]
        seen += len(starts)
    parts = [models.words([w.lower() for w in words[k : k + _TOGETHER]]) for k in range(0, len(words), _TOGETHER)]
    logs, places = np.concatenate([p for p, _ in parts]), np.concatenate([n for _, n in parts])
    letters = np.array([any(map(str.isalpha, w)) for w in words], bool)
    logs[~letters], places[~letters] = 0.0, 0
    owner = np.concatenate(owners)
    for k in range(sums.shape[1]):
        sums[:, k] = np.bincount(owner, logs[codes, k], minlength=len(column))
    return sums, np.bincount(owner, places[codes], minlength=len(column)).astype(float)


def _lead(sums: np.ndarray) -> np.ndarray:
    """Log of the log odds of the best language over the second."""
    if sums.shape[1] < 2:
        return np.full(len(sums), 5.0)
    top = np.sort(sums, axis=1)
    return np.log1p(top[:, -1] - top[:, -2])


def _calibrate(x: np.ndarray, right: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve; smoothed targets keep it from overconfidence."""
    good, bad = right.sum(), (~right).sum()
    y = np.where(right, (good + 1) / (good + 2), 1 / (bad + 2))
    w = np.zeros(2)
    a = np.stack([np.ones(len(x)), x], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), a.T @ (y - p) - 1e-3 * w)
    return float(w[0]), float(max(w[1], 0.0))


def fit_languages(docs: DataFrame, learn: Column, text: str = "text", language: str = "lang", sample: int = SAMPLE_TEXTS) -> CharacterModels | None:
    """Models of every language of the rows where ``learn`` holds and text and language are known.

    None if there is no such row. Texts are drawn by a hash of their contents, about ``sample`` a
    language.
    """
    known = docs.where(learn & F.col(language).isNotNull()).select(F.col(language).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, sample / n)])[F.col("lang")]
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    # Copies of a text are drawn together, so one stands for all.
    drawn = stage(known.where(F.col("text").isNotNull() & (draw < share)).dropDuplicates(["lang", "text"]).withColumn("fit", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) > 0), "labelled")
    split = F.explode(F.split("text", "[ \\t-\\r]+")).alias("word")
    counts = drawn.where("fit").select("lang", split).where(F.col("word").rlike("\\p{L}")).groupBy("lang", F.lower("word").alias("word")).count().toArrow()
    words = {}
    for name in pc.unique(counts["lang"]).to_pylist():
        own = counts.filter(pc.equal(counts["lang"], name))
        words[name] = own["word"].to_pylist(), own["count"].to_numpy()
    if not words:
        return None
    models = fit_characters(words)
    leads, right = [], []
    for batch in drawn.where("not fit").select("lang", "text").toArrow().to_batches():
        sums, sizes_ = _score(models, batch.column(1))
        some = sizes_ > 0
        leads.append(_lead(sums)[some])
        right.append(np.array([models.languages[k] == want for k, want in zip(sums.argmax(axis=1), batch.column(0).to_pylist())], bool)[some])
    if sum(map(len, leads)):
        models.slope = _calibrate(np.concatenate(leads), np.concatenate(right))
    return models


def identify_language(docs: DataFrame, learn: Column, text: str = "text", language: str = "lang", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_kept`` added at the end.

    Models learn from rows where ``learn`` holds. A null text and one without a letter get ``und``, 0 and
    false. If there was nothing to learn from, no text can be rejected: all others get ``und``, 0
    and true. Repeated rows get equal results. Columns of ``docs`` with an added name are replaced.
    """
    models = docs.sparkSession.sparkContext.broadcast(fit_languages(docs, learn, text, language))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        own, n = models.value, batch.num_rows
        if own is None:
            some = pc.match_substring_regex(pc.fill_null(batch.column(batch.schema.get_field_index(text)), ""), r"\p{L}")
            return {"lang_pred": pa.array([UNKNOWN] * n), "lang_score": pa.array(np.zeros(n)), "lang_kept": some}
        sums, sizes = _score(own, batch.column(batch.schema.get_field_index(text)))
        some = sizes > 0
        names = np.array([*own.languages, UNKNOWN], object)
        score = np.where(some, 1 / (1 + np.exp(-(own.slope[0] + own.slope[1] * _lead(sums)))), 0.0)
        explained = sums.max(axis=1) > sizes * np.log(own.even)
        return {
            "lang_pred": pa.array(names[np.where(some, sums.argmax(axis=1), -1)], pa.string()),
            "lang_score": pa.array(score),
            "lang_kept": pa.array(some & (score >= 0.5) & explained),
        }

    return add_columns(docs, compute, "lang_pred string, lang_score double, lang_kept boolean", drop=() if keep_text else (text,))

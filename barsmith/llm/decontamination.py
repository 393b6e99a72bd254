"""Find benchmark passages in documents by winnowing.

Of every ``WINDOW`` consecutive words, the least hash among the runs of ``RUN`` words is a
fingerprint. Equal windows have equal fingerprints, so a document that shares any window with a
benchmark item shares a fingerprint with it. Documents' fingerprints are joined to the
benchmark's; around each hit, the windows themselves are then compared. An item shorter than a
window is one window of its own length, looked up in full.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.staging import stage

WINDOW = 10
RUN = 5
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once for each row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _word_hashes(text: str) -> Column:
    words = F.split(F.translate(F.col(text).cast("string"), _UPPER, _LOWER), _BREAKS)
    hashes = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))
    return F.coalesce(hashes, F.array().cast("array<long>"))


def _places(last: Column) -> Column:
    """0 to ``last``; empty if that is negative."""
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _runs(words: Column, n: int) -> Column:
    """A hash of each ``n`` consecutive words."""
    return F.transform(_places(F.size(words) - n), lambda i: F.xxhash64(F.slice(words, i + 1, F.lit(n))))


def _fingerprints(words: Column) -> Column:
    width = WINDOW - RUN + 1
    return _let(_runs(words, RUN), lambda runs: F.array_distinct(
        F.transform(_places(F.size(runs) - width), lambda i: F.array_min(F.slice(runs, i + 1, F.lit(width))))))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item: str, item_text: str) -> tuple[DataFrame, DataFrame]:
    """Two tables: (_a, _b, ``key``, n_words) for each row of ``docs``, and (_a, _b, n_hit, items) for each
    different document that has a benchmark window. _a and _b identify a document's id and text."""
    identity = [F.xxhash64(key, text).alias("_a"), F.xxhash64(F.lit(1), text, key).alias("_b")]

    items = stage(benchmark.select(F.col(item).cast("string").alias("item"), _word_hashes(item_text).alias("words")).where(F.size("words") > 0), "items")
    short = sorted(r[0] for r in items.select(F.size("words")).where(F.size("words") < WINDOW).distinct().collect())
    size = F.least(F.size("words"), F.lit(WINDOW))
    windows = items.select("item", size.alias("size"), F.explode(F.transform(_places(F.size("words") - size), lambda i: F.xxhash64(F.slice("words", i + 1, size)))).alias("window"))
    windows = stage(windows.distinct(), "item-windows")
    prints = items.where(F.size("words") >= WINDOW).select(F.explode(_fingerprints(F.col("words"))).alias("print"))
    prints = stage(prints.unionByName(windows.where(F.col("size") < WINDOW).select(F.col("window").alias("print"))).distinct(), "item-fingerprints")

    def searched(words: Column) -> Column:
        return F.array_distinct(F.concat(_fingerprints(words), *[_runs(words, n) for n in short])) if short else _fingerprints(words)

    found = _let(_word_hashes(text), lambda words: F.struct(F.size(words).cast("long").alias("n_words"), searched(words).alias("prints")))
    marked = stage(docs.select(*identity, key, found.alias("_f")).select("_a", "_b", key, "_f.n_words", "_f.prints"), "fingerprints")
    shared = marked.select("_a", "_b", F.explode("prints").alias("print")).join(prints, "print")
    shared = stage(shared.groupBy("_a", "_b").agg(F.collect_set("print").alias("shared")), "shared-fingerprints")

    def near(words: Column, shared: Column) -> Column:
        """Size, start and hash of each window that holds a shared fingerprint."""
        def window(n: int) -> Callable[[Column], Column]:
            return lambda i: F.struct(F.lit(n).alias("size"), i.alias("start"), F.xxhash64(F.slice(words, i + 1, F.lit(n))).alias("window"))

        def within(n: int) -> Column:
            return _let(_runs(words, n), lambda runs: F.filter(_places(F.size(runs) - 1), lambda i: F.array_contains(shared, F.get(runs, i))))

        around = F.flatten(F.transform(within(RUN), lambda i: F.filter(
            F.sequence(i - (WINDOW - RUN), i), lambda s: (s >= 0) & (s <= F.size(words) - WINDOW))))
        return F.concat(F.transform(F.array_distinct(around), window(WINDOW)), *[F.transform(within(n), window(n)) for n in short])

    again = docs.select(*identity, F.col(text).alias("_text")).join(shared, ["_a", "_b"]).dropDuplicates(["_a", "_b"])
    spots = again.select("_a", "_b", F.explode(_let(_word_hashes("_text"), lambda words: near(words, F.col("shared")))).alias("w")).select("_a", "_b", "w.*")
    hits = spots.join(windows, ["size", "window"]).groupBy("_a", "_b").agg(
        F.collect_set(F.struct("start", "size")).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    words_hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1))))
    return marked.drop("prints"), stage(hits.select("_a", "_b", F.size(words_hit).cast("long").alias("n_hit"), "items"), "hits")


def contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """For each row of ``docs``: ``key``, ``n_words``, ``n_hit`` (words inside any benchmark
    window) and ``items`` (ids of the items found, as sorted strings).

    A null or empty text has no words. Items without words are never found; those with equal texts
    are found together; an item without an id counts for ``n_hit`` alone. Repeated rows each get
    their result. Without documents there are no rows, without items no hits. Other columns are not
    read.
    """
    sizes, hits = benchmark_hits(docs, benchmark, key, text, item, item_text)
    return sizes.join(hits, ["_a", "_b"], "left").select(
        key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark window."""
    _, hits = benchmark_hits(docs, benchmark, key, text, item, item_text)
    ids = hits.select("_a", "_b")
    return docs.join(ids, (F.xxhash64(docs[key], docs[text]) == ids["_a"]) & (F.xxhash64(F.lit(1), docs[text], docs[key]) == ids["_b"]), "left_anti")

"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for these tests.
"""

import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barsmith.llm import class_model, simhash
from barsmith.llm.components import components
from barsmith.llm.counts import lower_words
from barsmith.llm.decontamination import contamination, without_benchmark
from barsmith.llm.language import identify_language
from barsmith.llm.licences import known_licences, licence_texts, scan_licences
from barsmith.llm.packing import Queues, pack
from barsmith.llm.quality import quality_rules
from barsmith.llm.records import frame, read_records, unframe, write_records
from barsmith.llm.simhash import near_duplicates
from barsmith.llm.staging import stage_for_now
from barsmith.llm.totals import Pieces, _sent, packed, unpacked
from barsmith.llm.toxicity import score_toxicity
from barsmith.llm.wrappers import extract_pages, parse

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, score string"
WORDS = "river stone light garden window letter summer number table music engine paper silver market".split()


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(30, 60))) for _ in range(60)]
    odd = [None, "", "  \n\t", "one", texts[0], texts[0], "a b\na b\n\na b", "Ünï çödé — x́ ", "long " * 20000, "alone" * 5000]
    made = [(k, t, "en", f"s{k % 3}", "x", "y") for k, t in enumerate(texts + odd)]
    return made + [made[5], (None, texts[1], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ids_of(tokenizer, text, end):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids + [end]


def test_quality_measures_match_brute_force(docs, rows):
    def expected(text):
        words = split(text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {i for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for i in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)

    found = quality_rules(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text)
        assert not (r.kept and r.base_failed)
    assert sum(r.kept for r in found) > 50


def test_perplexity_band_rejects_unlikely_text(spark):
    draw = random.Random(1)
    plain = [(k, " ".join(draw.choices(WORDS[:6], k=60)), "en") for k in range(200)]
    strange = [(1000, " ".join(f"q{k}z" for k in range(60)), "en")]
    kept = {r.doc_id for r in quality_rules(spark.createDataFrame(plain + strange, "doc_id long, text string, lang string")).where("kept").collect()}
    assert 1000 not in kept and len(kept) > 195


def test_perplexity_knows_words_of_a_small_language(spark):
    # Both languages are made up for the test; the small one has one word in 200.
    draw = random.Random(2)
    small = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ra", "so", "ti") for b in ("dar", "fen", "gol", "his", "jum", "kev", "lat", "mor", "nip", "pol")]
    plain = [(k, " ".join(draw.choices(WORDS, k=60)), "en") for k in range(12000)]
    clean = [(10000 + k, " ".join(small[(k + 7 * i * i + i) % 80] for i in range(60)), "xx") for k in range(60)]
    strange = [(20000 + k, " ".join(f"q{k}z{i}" for i in range(60)), "xx") for k in range(3)]
    rated = quality_rules(spark.createDataFrame(plain + clean + strange, "doc_id long, text string, lang string"))
    kept = {r.doc_id for r in rated.where("lang = 'xx' and kept").collect()}
    assert len(kept) > 55 and max(kept) < 20000


@pytest.mark.parametrize("share", [0.0, 2.0])
def test_perplexity_matches_brute_force(spark, share, monkeypatch):
    monkeypatch.setattr("barsmith.llm.quality.SENT_SHARE", share)
    draw = random.Random(4)
    texts = [" ".join(draw.choices(WORDS, range(1, 15), k=draw.randint(1, 9))) for _ in range(80)] + ["once only", "a a a a"]
    three = Counter(g for t in texts for g in {tuple((["<", "<"] + t.split() + [">"])[k : k + 3]) for k in range(len(t.split()) + 1)})
    two = Counter()
    for (_, b, c), n in three.items():
        two[b, c] += n if b == "<" else 1
    one = Counter((c,) for _, c in two)

    def rest(table):
        n = Counter(table.values())
        y = n[1] / (n[1] + 2 * n[2])
        off = [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.05) if n[k] else 0.5 * k for k in (1, 2, 3)]
        return {g: k - off[min(k, 3) - 1] for g, k in table.items()}, 1 - off[0]

    (own, single), (pairs, _), (triples, _) = rest(one), rest(two), rest(three)
    total = sum(one.values()) + 1
    even = (total - sum(own.values())) / total / (len(one) + 1)

    def chance(*gram):
        if len(gram) == 1:
            return (own[gram] if one.get(gram, 0) > 1 else single if gram in one else 0) / total + even
        counts, kept = (two, pairs) if len(gram) == 2 else (three, triples)
        after = [g for g in counts if g[:-1] == gram[:-1]]
        seen = sum(counts[g] for g in after)
        left = 1 - sum(kept[g] for g in after if counts[g] > 1) / seen if seen else 1
        return (kept[gram] / seen if counts[gram] > 1 else 0) + left * chance(*gram[1:])

    assert sum(chance("<", "<", c) for (c,) in one) + chance("<", "<", "?") < 1 + 1e-9
    for r in quality_rules(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")).collect():
        line = ["<", "<"] + r.text.split() + [">"]
        logs = [math.log10(chance(*line[k : k + 3])) for k in range(len(line) - 2)]
        assert r.log10_perplexity == pytest.approx(-sum(logs) / len(logs))


def test_counting_in_parts_changes_no_perplexity(spark, docs, monkeypatch):
    def found():
        return sorted((r.doc_id or -1, r.n_words, round(r.log10_perplexity or 0, 9), r.kept) for r in quality_rules(docs).collect())

    whole = found()
    monkeypatch.setattr("barsmith.llm.quality.WHOLE_BYTES", 0)
    assert found() == whole


def test_pieces_get_totals_in_few_bytes(spark):
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 200_000, np.uint64))
    assert sum(len(column) for _, data in _sent(keys, [np.ones(len(keys), np.int64)], 8) for column in data) < 6 * len(keys)
    for values in ([], [0], [3, 0, 255], [70_000, 1], [1 << 40, 5]):
        assert unpacked(packed(np.array(values, np.uint64))).tolist() == values

    # Each row's text is a list of keys, given by single letters; a piece has one row.
    rows = ["abc", "bcd", "c", "cxyz"]

    def counts(held, answers):
        return np.array(sorted(ord(c) << 50 for c in held[0][-1].decode()), np.uint64), [np.ones(len(held[0][-1]), np.int64)]

    pieces = Pieces(spark.createDataFrame([(r.encode(),) for r in rows], "text binary").coalesce(2), 1, 3)
    assert pieces.ask(counts, "letters", []) == [0, 5, 1, 0, 1, 7, 11]
    found = pieces.each(lambda part, piece, held, answers: [(held[0][-1].decode(), answers[0][0].tolist())], [(0, 1, 1)]).collect()
    assert dict(found) == {r: [sum(c in other for other in rows) for c in r] for r in rows}
    pieces.forget()


def test_staged_tables_leave_no_shuffle_files_and_can_be_deleted(spark):
    def shuffle_files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {path for path in found.split("\n") if "shuffle_" in path and path.endswith(".data")}

    before = shuffle_files()
    table, delete = stage_for_now(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert not shuffle_files() - before
    path = table.inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path)
    delete()
    assert not os.path.exists(path)


def test_records_round_trip(spark, docs, rows, tokenizer, tmp_path):
    path = f"file://{tmp_path}/records"
    index = write_records(docs, path, tokenizer, end=2)
    found = sorted(read_records(index, path).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    keys = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert keys == sorted(keys)
    want = Counter((r[0], tuple(ids_of(tokenizer, r[1], 2))) for r in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == want


def test_damaged_record_is_an_error():
    data = frame(b"payload")
    assert unframe(data, 0) == (b"payload", len(data)) and unframe(data[:-1], 0) is None
    with pytest.raises(ValueError):
        unframe(data[:-6] + b"x" + data[-5:], 0)


def test_packing_places_each_token_once(docs, rows, tokenizer):
    pieces = pack(docs, tokenizer, end=1, sequence=256, window=4).collect()
    places = Counter()
    for p in pieces:
        assert p.offset + p.length <= 256 and len(p.ids) == 4 * p.length
        places.update((p.sequence_id, p.offset + k) for k in range(p.length))
    total = sum(len(ids_of(tokenizer, r[1], 1)) for r in rows)
    assert max(places.values()) == 1 and set(places) == {divmod(k, 256) for k in range(total)}
    first = sorted((p for p in pieces if p.doc_id == 7), key=lambda p: p.start)
    assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in first]).tolist() == ids_of(tokenizer, rows[7][1], 1)


def test_queues_keep_targets_until_one_runs_dry():
    queues = Queues(np.array([1000, 3000, 50]), np.array([0.5, 0.4, 0.1]), 100)
    sent = np.array([queues.sent(k) for k in range(queues.windows + 1)])
    assert (np.diff(sent, axis=0) >= 0).all() and sent[-1].tolist() == [1000, 3000, 50]
    assert abs(sent[3] - np.array([150, 120, 30])).max() <= 1
    assert abs(sent[30].sum() - 3000) <= 3


def test_near_duplicates_match_brute_force(docs, rows):
    def print_of(text):
        words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        hashes = [xxhash.xxh64(" ".join(words[k : k + 4]).encode(), seed=42).intdigest() for k in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [print_of(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(lambda: None)
    for g, r in zip(group, rows):
        if r[0] is not None:
            least[g] = r[0] if least[g] is None else min(least[g], r[0])
    want = Counter((r[0], p, least[g]) for r, p, g in zip(rows, prints, group))
    found = near_duplicates(docs, words=4, distance=4).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == want


def test_links_of_dense_groups_connect_all():
    draw = np.random.default_rng(5)
    flips = (np.uint64(1) << draw.integers(0, 24, (3000, 5)).astype(np.uint64))
    members = np.unique(np.bitwise_xor.reduce(flips, axis=1))
    a, b = simhash.links_in_files(np.zeros(len(members), np.int64), members, 4)
    assert len(a) == len(members) - 1 and set(b.tolist()) | {int(a[0])} == set(members.tolist())


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def test_benchmark_windows_match_brute_force(spark, docs, rows):
    items = [(1, " ".join(rows[3][1].split()[4:20]).title()), (2, "river stone"), (3, None), (4, "!!"), (5, "nothing of the kind"), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = cut(text)
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k : k + n])] |= {str(item)} - {"None"}
    want = Counter()
    for r in rows:
        words, hit, names = cut(r[1]), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names |= windows[tuple(words[k : k + n])]
        want[r[0], len(words), len(hit), tuple(sorted(names))] += 1
    found = contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == want
    assert without_benchmark(docs, benchmark).count() == sum(n for k, n in want.items() if not k[2])


@pytest.mark.parametrize("share", [2.0**-20, 1e-2])
def test_base_scores_match_brute_force(docs, rows, share, monkeypatch):
    monkeypatch.setattr(class_model, "SENT_SHARE", share)
    learn = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(False))
    tokens = lambda x: [w.lower() for w in (x or "").encode().split()] + [None]
    counts = Counter(t for r in rows if r[0] is not None and r[0] % 5 != 1 for t in tokens(r[1]))
    total = sum(counts.values())
    found = class_model.class_scores(docs, learn).collect()
    assert len(found) == len(rows) and {r.train_tokens for r in found} == {total}
    base = lambda x: sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens(x))
    want = sorted((r[0] or -1, len(tokens(r[1])), sum(counts[t] > 0 for t in tokens(r[1])), base(r[1])) for r in rows)
    got = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score) for r in found)
    assert np.allclose(np.array(want), np.array(got))
    assert all(np.isfinite(r.score) and r.score < 0 for r in found)


@pytest.fixture(scope="module")
def sentences():
    """Texts of three kinds of words in turn. A few words of each kind are frequent."""
    draw = random.Random(6)
    kinds = [[f"{kind}{k}" for k in range(60)] for kind in "abc"]
    often = [4000] * 4 + [60] * 56
    return [" ".join(draw.choices(kinds[k % 3], often)[0] for k in range(draw.randint(6, 30))) for _ in range(3000)]


def test_rarer_words_join_the_classes_of_their_kind(spark, sentences, monkeypatch):
    monkeypatch.setattr(class_model, "CORE_SHARE", 0.01)
    counts = Counter(w for t in sentences for w in t.split())
    model, _ = class_model.fit_classes(spark.createDataFrame([(t,) for t in sentences], "text string"))
    places = {w: int(np.searchsorted(model.words, lower_words(*flat(w))[0][0])) for w in counts}
    of = {w: model.classes[k] for w, k in places.items()}
    assert sum(n >= 0.01 * sum(counts.values()) for n in counts.values()) <= 12
    assert all((of[w] > 1) == (n >= class_model.MIN_COUNT) for w, n in counts.items())
    kinds = defaultdict(Counter)
    for w, k in of.items():
        kinds[k][w[0]] += 1
    assert sum(max(c.values()) for k, c in kinds.items() if k) > 0.95 * sum(sum(c.values()) for k, c in kinds.items() if k)


def flat(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


def test_class_scores_match_brute_force(spark, sentences):
    texts = sentences[:200] + ["", "a0 never b1", "seen once only"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model, _ = class_model.fit_classes(docs)
    counts = Counter(w for t in texts for w in t.split())
    of = {w: int(model.classes[np.searchsorted(model.words, lower_words(*flat(w))[0][0])]) for w in counts}
    lines = [[1, *[of[w] for w in t.split()], 1] for t in texts]
    pairs = Counter(p for line in lines for p in zip(line, line[1:]))
    # One edge between two texts ends the one and begins the other.
    before, sizes = Counter(), Counter()
    for (a, b), n in pairs.items():
        before[a] += n
        sizes[b] += n
    every = sum(sizes.values()) + 0.5 * (class_model.CLASSES + 2)

    def chance(a, b):
        return (pairs[a, b] + 10 * (sizes[b] + 0.5) / every) / (before[a] + 10)

    found = {r.text: r.score for r in class_model.class_scores(docs.withColumn("all", F.col("text")), F.lit(True), "all").collect()}
    for t, line in zip(texts, lines):
        want = sum(math.log10(chance(a, b)) for a, b in zip(line, line[1:]))
        want += sum(math.log10((counts[w] - (0 if of[w] else model.discount)) / sizes[of[w]]) for w in t.split())
        assert found[t] == pytest.approx(want)


def test_language_of_held_out_texts(spark):
    draw = random.Random(2)
    parts = {"xa": ["ka", "lo", "mi", "ru"], "xb": ["sch", "ent", "ung", "ver"], "xc": ["ção", "ñe", "qui", "ll"]}
    made = [(k, " ".join("".join(draw.choices(parts[name], k=3)) for _ in range(20)), name) for k, name in enumerate(sorted(parts) * 60)]
    made += [(900, None, "xa"), (901, "12 34 !!", "xa"), (902, "", None)]
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(made, "doc_id long, text string, lang string"), F.col("doc_id") % 4 > 0).collect()}
    assert all(found[k].lang_pred == name and found[k].lang_kept for k, _, name in made if k < 900)
    assert all(found[k].lang_pred == "und" and not found[k].lang_kept for k in (900, 901, 902))


def test_language_of_scripts_without_case(spark):
    # Made-up texts of common letters of each script.
    draw = random.Random(7)
    letters = {"ar": "ابتجدرسعفقكلمنهوي", "en": "etaoinshrdlu", "zh": "的一是不了人我在有他这中大来上"}
    made = [(k, " ".join("".join(draw.choices(letters[name], k=draw.randint(2, 7))) for _ in range(30)), name) for k, name in enumerate(sorted(letters) * 60)]
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(made, "doc_id long, text string, lang string"), F.col("doc_id") % 5 > 0).collect()}
    assert all(found[k].lang_pred == name and found[k].lang_kept for k, _, name in made)


def test_nothing_is_rejected_without_labels(spark):
    docs = spark.createDataFrame([(1, "Some words", None), (2, "一是不了", None), (3, None, None), (4, "1 2", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in identify_language(docs, F.lit(True)).where("lang_kept").collect()} == {1, 2}


def test_toxicity_of_held_out_texts(spark):
    # "grub" and "folk" stand for an insult and a group; only both together are marked toxic.
    draw = random.Random(4)
    made = []
    for k in range(1200):
        extra = [["grub"], ["folk"], ["grub", "folk"], []][k % 4]
        made.append((k, " ".join(draw.sample(draw.choices(WORDS, k=15) + extra, 15 + len(extra))), int(k % 4 == 2)))
    docs = spark.createDataFrame([r[:2] for r in made] + [(5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in made], "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity for r in score_toxicity(docs, labels, F.col("doc_id") < 800).collect()}
    right = [(found[k] >= 0.5) == bool(toxic) for k, _, toxic in made if k >= 800]
    assert np.mean(right) > 0.95 and 0 <= found[5000] <= 1


def test_toxicity_of_a_pair_with_a_neutral_word(spark):
    # Made up: half of the texts with "folk" are toxic, as of all texts; with "grub" they always are.
    draw = random.Random(6)
    kinds = [(["grub", "folk"], 1), (["grub", "folk"], 1), (["grub"], 0), (["folk"], 0), (["folk"], 0), (["vile"], 1)]
    made = [(k, " ".join(draw.sample(draw.choices(WORDS, k=15) + kinds[k % 6][0], 15 + len(kinds[k % 6][0]))), kinds[k % 6][1]) for k in range(1800)]
    docs = spark.createDataFrame([r[:2] for r in made], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in made], "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity for r in score_toxicity(docs, labels, F.col("doc_id") < 1200).collect()}
    assert np.mean([(found[k] >= 0.5) == bool(toxic) for k, _, toxic in made if k >= 1200]) > 0.95


def test_main_text_of_pages(spark):
    page = "<html><head><title>t</title></head><body><ul class='menu'><li>Home<li>About</ul><div>Welcome to our site</div><div id=main><p>{}<p>Caf&eacute; &amp;\n more {}</div><div class='comments'>nice {}</div><script>x<y</script>"
    made = [(k, "http://a.example/x", page.format(f"First words of story {k} go here", k, k)) for k in range(8)]
    made += [(90, "http://a.example/y", None), (91, None, "<p>Only this"), (92, "http://a.example/z", "")]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert all(found[k] == f"First words of story {k} go here\nCafé & more {k}" for k in range(8))
    assert (found[90], found[91], found[92]) == ("", "Only this", "")


def test_main_text_below_many_levels(spark):
    deep = "<p class=teaser>Short teaser {0}</p>" + "<div>" * 1500 + "<p>The article number {0} has many more words than the teaser {0}</p>" + "</div>" * 1500
    made = [(k, "http://a.example/x", deep.format(k)) for k in range(6)]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {k: f"The article number {k} has many more words than the teaser {k}" for k in range(6)}


def test_page_template_is_told_by_its_texts(spark):
    page = "<body class='has-sidebar'><article><header><h1>Title {0}</h1></header><div class=x>We changed our terms</div><h2 class='section-header'>Part {0}</h2><p>Words of story {0} go here</p></article></body>"
    # The second layout has one page in fifty.
    rare = "<body><div class=y>Call us now</div><section><p>Other words of page {0} go here</p><div class=z>All rights are ours</div></section></body>"
    made = [(k, "http://a.example/x", (rare if k % 50 == 0 else page).format(k)) for k in range(200)]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Other words of page {k} go here" if k % 50 == 0 else f"Title {k}\nPart {k}\nWords of story {k} go here" for k in range(200)}


@pytest.mark.parametrize("page, text", [
    # A head that the body ends, as its end tag may be left out.
    ("<html><head><title>t</title><body><p>Words of story {0} go here</p>", "Words of story {0} go here"),
    ("<article><h1>Day {0}</h1><p>Short {0}.</article><footer>Imprint {0} of our house with all its many rooms and names</footer>", "Day {0}\nShort {0}."),
    # Adverts and comments vary as the article does.
    ("<article><header><h1>Title {0}</h1></header><p>Words of story {0} go here</p><div class=ad>Buy {0}</div><section class=comments><p>Nice {0}</p></section></article>", "Title {0}\nWords of story {0} go here"),
    # A heading that all pages share, one without a section, and a notice.
    ("<article><h2>Introduction</h2><p>Words of story {0} go here</p><div class=x>We changed our terms</div><h2>Contact</h2></article>", "Introduction\nWords of story {0} go here"),
])
@pytest.mark.parametrize("pages", [1, 8])
def test_main_text_of_common_layouts(spark, page, text, pages):
    if pages == 1 and "terms" in page:
        pytest.skip("one page can't tell its template")
    made = [(k, "http://a.example/x", page.format(k)) for k in range(pages)]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {k: text.format(k) for k in range(pages)}


def test_time_to_parse_unclosed_tags_grows_with_the_page():
    for html in ("<b>" * 50000 + "x", "<b>" * 50000 + "</i>" * 50000, "<p><div>" + "<b>" * 50000 + "<hr>" * 50000):
        start = time.process_time()
        parse(html)
        assert time.process_time() - start < 10


def test_licences_by_whole_text_and_line(spark):
    mit = licence_texts()["MIT"]
    made = [(1, "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace("SUBLICENSE", "SUBLICENCE")), (2, "text\nLicensed under CC BY 4.0\nmore"), (3, None), (4, mit + " and more"), (5, "")]
    found = {r.doc_id: (r.license, r.notices) for r in scan_licences(spark.createDataFrame(made, "doc_id long, text string"), known_licences(spark)).collect()}
    assert found == {1: ("MIT", []), 2: (None, ["CC-BY-4.0"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_every_known_licence_is_found_however_its_copy_is_set(spark):
    known = licence_texts()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(known)
    made = []
    for name, text in known.items():
        made.append((name, "Copyright 2019 Some Body. All rights reserved.\n\n" + text))
        made.append((name, "\n".join(f" *  {line}" for line in text.replace("https:", "http:").upper().splitlines())))
        made.append((None, text + "\nand one more condition"))
        made.append((None, text[: len(text) // 2]))
    owned = known["BSD-3-Clause"].replace("the copyright holder nor", "Some House, Inc. nor").replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "SOME HOUSE")
    made += [("BSD-3-Clause", "New BSD License\n\n" + owned.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "))]
    made += [("Apache-2.0", known["Apache-2.0"].split("APPENDIX")[0])]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(made)] * 2, "doc_id long, text string")
    found = scan_licences(docs, known_licences(spark)).collect()
    assert len(found) == 2 * len(made)
    assert [(r.doc_id, r.license) for r in found if r.license != made[r.doc_id][0]] == []


def test_empty_tables(spark, docs, tokenizer, tmp_path):
    none = docs.limit(0)
    path = f"file://{tmp_path}/none"
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        quality_rules(none), read_records(write_records(none, path, tokenizer, 2), path), pack(none, tokenizer, 1), near_duplicates(none, 4, 4),
        contamination(none, items), class_model.class_scores(none, F.lit(True)), identify_language(none, F.lit(True)),
        score_toxicity(none, labels, F.lit(True)), scan_licences(none, known_licences(spark)),
        extract_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert {r.n_hit for r in contamination(docs, items).collect()} == {0}

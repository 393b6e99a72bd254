"""Phrase mining and personal data against brute force. All texts and personal data are made up for these tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from barsmith.llm.collocations import collocations
from barsmith.llm.personal_data import find_personal_data
from barsmith.llm.queries import personal_data

WORDS = "river stone light garden window letter summer number table music engine paper silver market".split()
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_force(rows, longest, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for text, group in rows:
        lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total["und" if group is None else group] += len(words)
            for n in range(1, longest + 1):
                counts["und" if group is None else group].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = set()
    for group, f in counts.items():
        frequent = {g: a for g, a in f.items() if len(g) > 1 and a >= min_count}
        found = []
        for g, a in frequent.items():
            inside = [b for h, b in frequent.items() if len(h) > len(g) and any(h[k : k + len(g)] == g for k in range(len(h)))]
            if any(100 * b >= 50 * a for b in inside):
                continue
            score, _, left, right = min((1000000 * a * a // (f[g[:k]] * f[g[k:]]), k, f[g[:k]], f[g[k:]]) for k in range(1, len(g)))
            found.append((-score, -a, " ".join(g).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((group, rank, phrase.decode(), -a, left, right, total[group], -score))
    return out


@pytest.mark.parametrize("longest, top, share", [(3, 2000, 0.25), (4, 15, 0.0)])
def test_collocations_match_brute_force(spark, longest, top, share):
    draw = random.Random(8)
    made = ["New York", "new  york", "river\tstone light", "a b c d", "a b", "Ünï çödé"] + WORDS
    rows = [(draw.choice(["", " "]) + "".join(draw.choice(made) + draw.choice([" ", " ", " ", ", ", ".\n", " \t"]) for _ in range(40)), draw.choice(["en", "de", "", None])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("...", "xx"), ("again and again " * 9000, "long"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, phrase string").repartition(4)
    found = collocations(docs, longest=longest, top=top, share=share).collect()
    assert {tuple(r) for r in found} == brute_force(rows, longest, 10, top)
    assert len(found) > 20


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            right = {
                "email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            if right:
                yield m.start(), order, kind, m.end()


def test_personal_data_has_every_base_span(spark):
    draw = random.Random(9)
    pieces = ["a.b", "@", "mail", ".com", "+", "1", "49", " ", "-", "(", ")", ".", "..", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "999.1.2.3", "é", "\n", "😀", "_", "+49 (30) 123-4567", "0", "255"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 25))) for _ in range(4000)]
    texts += [None, "", "a@b.c@d.e_f@g.h", "1.2.3.4.5.6.7.8", "7" * 5000, "1 " * 20000, "x@" * 5000 + "y.z", texts[0]]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, spans string")
    found = find_personal_data(docs).collect()
    assert [r.text for r in found] == texts
    for r in found:
        assert [(s.start, s.kind, s.end) for s in r.spans if s.kind in BASE] == [(a, kind, b) for a, _, kind, b in sorted(base_spans(r.text or ""))], r.text
    assert find_personal_data(docs.limit(0)).collect() == []


@pytest.mark.parametrize("text, kind, value", [
    ("IBAN: GB82 WEST 1234 5698 7654 32 OK", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban GB82WEST12345698765433", None, None),
    ("Your account no. 12345-678 is open", "account", "12345-678"),
    ("see https://ann:pass1@host.example/x", "login", "ann:pass1"),
    ('token = "0123456789abcdef0123" here', "secret", "0123456789abcdef0123"),
    ("a token of thanks: everyone", None, None),
])
def test_identifiers_after_their_cues(spark, text, kind, value):
    found = [s for s in find_personal_data(spark.createDataFrame([(text,)], "text string")).first().spans if s.kind not in BASE]
    assert [(s.kind, text[s.start : s.end]) for s in found] == ([(kind, value)] if kind else [])


def test_report_of_personal_data(spark, tmp_path):
    text = "a@b.c 10.0.0.1 😀 +49 30 1234567 token = 0123456789abcdef"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r[1:]) for r in personal_data(spark, str(tmp_path)).collect()}
    base = "email:0:5,ip:6:14,phone:17:31"
    assert found[1] == (1, 1, 0, 1, hashlib.sha256(base.encode()).hexdigest(), f"{base},secret:40:56")
    assert found[2] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")

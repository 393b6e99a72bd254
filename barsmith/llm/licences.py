"""License scans by canonical digest.

A text is brought to a canonical form: lower case, no copyright lines or list numbers, one spelling
for words and phrases that have several, and single spaces for everything but letters and digits. The
digest of a whole document, and that of each of its lines, is looked up among the digests of known
licence texts and notices. Only entire texts match, so a mention of a licence is no hit.

Whole texts are files of ``licence_texts``, named by SPDX identifier. Notices are the usual sentences
with each licence's names.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal in licence texts: each word and the one it is written as.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analyse": "analyze", "centre": "center", "favour": "favor", "honour": "honor", "http": "https",
    "judgement": "judgment", "labour": "labor", "licence": "license", "licenced": "licensed", "merchantibility": "merchantability",
    "organisation": "organization", "recognise": "recognize", "sublicence": "sublicense", "whilst": "while", "wilful": "willful",
}

#: Phrases that differ with the owner or the year of a copy: patterns of canonical text, and what stands for them.
PHRASES = {
    r"neither the names? of .{1,150}? nor the names of (its|their|any) contributors": "neither the name of the owner nor the names of its contributors",
    r"provided by .{1,100}? as is and any express": "provided by the owner as is and any express",
    r"in no event shall .{1,100}? be liable for any direct": "in no event shall the owner be liable for any direct",
    r"\b(59 temple place|51 franklin st(reet)?|675 mass ave) .{1,60}? usa\b": "",
}

#: Names of each licence, as notices have them.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "Artistic-1.0-Perl": ["Artistic License 1.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD 3-Clause \"New\" or \"Revised\" License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "EPL 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT License (MIT)", "Expat License"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
for _short, _name, _versions in [
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)), ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")), ("MPL", "Mozilla Public License", ("1.1", "2.0")),
]:
    for _version in _versions:
        _numbers = {_version, _version.removesuffix(".0")}
        NAMES[f"{_short}-{_version}"] = [
            name for n in sorted(_numbers) for name in (f"{_name}, version {n}", f"{_name} version {n}", f"{_name} v{n}", f"{_name} {n}", f"GNU {_short} v{n}", f"{_short} v{n}", f"{_short}v{n}", f"{_short} {n}")
        ]
for _terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    _words = "-".join({"BY": "Attribution", "SA": "ShareAlike", "ND": "NoDerivatives", "NC": "NonCommercial"}[t] for t in _terms.split("-"))
    for _version, _scope in (("2.0", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        _full = f"Creative Commons {_words} {_version}"
        NAMES[f"CC-{_terms}-{_version}"] = [f"CC {_terms} {_version}", f"CC-{_terms}-{_version} License", _full, f"{_full} License", f"{_full} {_scope}", f"{_full} {_scope} License"]

_SUBJECTS = ["", *[f"This {x} is " for x in ("article", "code", "document", "file", "program", "project", "software", "text", "work")]]
_VERBS = ("distributed", "licensed", "published", "released")
#: Texts up to this length come with and without their licence's name above them.
_UNTITLED = 4000
#: What many copies of long licences end with; advice on their use may follow.
_END = "END OF TERMS AND CONDITIONS"


def licence_texts() -> dict[str, str]:
    """The whole text of each licence that has a file."""
    found = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("barsmith.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")}
    return dict(sorted(found.items()))


def canonical(text: Column) -> Column:
    """The canonical form of a text, as above."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\n]*(copyright|©|\(c\))(?=[^\n]*(\d{4}|©|\(c\)|\[yyyy\]|all rights reserved))[^\n]*$", " ")
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$", " ")
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\p{N}\n]*(\d{1,2}|[a-z])[.)](?=\s)", " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    words = F.split(F.trim(text), " ")
    standard = F.create_map(*[F.lit(x) for pair in SPELLINGS.items() for x in pair])
    text = F.array_join(F.transform(words, lambda w: F.coalesce(standard[w], w)), " ")
    plain = text
    for pattern, phrase in PHRASES.items():
        text = F.regexp_replace(text, pattern, phrase)
    # Licences with such phrases speak of warranties; most other texts need no search for them.
    return F.when(plain.contains("warrant"), text).otherwise(plain)


def digest(text: Column) -> Column:
    """The digest of a text's canonical form; null if nothing is left of it."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """Known licence texts and notices as a table (license, text); users may add rows of their own."""
    rows = []
    for name, text in licence_texts().items():
        rows.append((name, text))
        if _END in text:
            rows.append((name, text[: text.index(_END)]))
            rows.append((name, text[: text.index(_END) + len(_END)]))
        if len(text) <= _UNTITLED:
            rows += [(name, f"{the}{title}\n{text}") for title in NAMES[name] for the in ("", "The ")]
    for name, titles in NAMES.items():
        rows.append((name, f"SPDX-License-Identifier: {name}"))
        rows += [(name, f"{subject}{verb} under {the}{title}") for title, subject, verb, the in product(titles, _SUBJECTS, _VERBS, ("", "a ", "the ", "the terms of the "))]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: ``key``, ``digest`` of the whole text, ``license`` (that of the
    whole text, or null) and ``notices`` (sorted licences of single lines).

    ``known`` has columns license and text. If several licences share a text, the first by name
    counts. A null or empty text has no digest and no licence. Repeated rows each get their result;
    an empty table on either side gives no hits. Other columns are not read.
    """
    marks = known.select(digest(F.col("text")).alias("_digest"), "license").where("_digest is not null").groupBy("_digest").agg(F.min("license").alias("license"))
    docs = docs.select(key, F.col(text).cast("string").alias("_text"))
    identity = [F.xxhash64(key, "_text").alias("_a"), F.xxhash64(F.lit(1), "_text", key).alias("_b")]
    lines = docs.select(*identity, F.explode(F.array_distinct(F.split("_text", "\n"))).alias("_line")).select("_a", "_b", digest(F.col("_line")).alias("_digest"))
    notices = lines.join(marks, "_digest").groupBy("_a", "_b").agg(F.array_sort(F.collect_set("license")).alias("notices"))
    whole = docs.select(key, *identity, digest(F.col("_text")).alias("_digest")).join(marks, "_digest", "left")
    return whole.join(notices, ["_a", "_b"], "left").select(
        key, F.col("_digest").alias("digest"), "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))

"""Personal data in texts: anchors found in one pass, and expanded by a small parser each.

An Aho-Corasick automaton finds what such data cannot be without: at-signs, plus signs, digits,
``://``, and words that announce an identifier. From each anchor a parser for its kind finds the
borders of the span and checks it (number ranges, check digits, lengths). Text without anchors is
read once and costs no more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.llm.staging import add_columns
from barsmith.llm.words import text_runs

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "account", "login", "secret")

#: Words that announce an identifier, and its kind.
CUES = {
    "iban": "iban",
    "account": "account", "acct": "account", "konto": "account", "cuenta": "account", "compte": "account",
    "password": "secret", "passwd": "secret", "secret": "secret", "token": "secret", "api_key": "secret", "apikey": "secret",
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_IBAN = re.compile(r"[ :]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: (?:number|no|nr)\.?)?[ :#]{1,3}([0-9][0-9-]{4,15}[0-9])(?![0-9])", re.IGNORECASE)
_LOGIN = re.compile(r"://([^\s/@:]{1,64}:[^\s/@]{1,64})@[A-Za-z0-9]")
_SECRET = re.compile(r"[\"']? {0,3}[=:] {0,3}[\"']?([A-Za-z0-9_+/-]{16,})")


def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        found.add_word(anchor, (anchor if anchor in "@+://" else "0", len(anchor)))
    for cue, kind in CUES.items():
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban_length(value: str) -> int:
    """Length of the longest run of whole groups whose check digits are right, or zero."""
    while value:
        plain = value.replace(" ", "")
        if len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return len(value)
        value = value.rpartition(" ")[0]
    return 0


def find_spans(text: str, anchors) -> list[tuple[int, int, int]]:
    """All spans of a text: start, place of the kind in ``KINDS``, end."""
    found = []
    mail = ip = card = 0
    for last, (kind, size) in anchors.iter(text):
        at = last + 1 - size
        if kind == "0":
            # A search from inside a run of digits finds nothing that one from its start doesn't.
            if at >= ip:
                match = _IP.match(text, at)
                if match:
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match.group().split(".")):
                        found.append((at, 1, match.end()))
                ip = (match or _DIGITS.match(text, at)).end()
            if at >= card:
                match = _CARD.match(text, at)
                card = match.end() if match else at + 1
                if match:
                    digits = _NOT_DIGITS.sub("", match.group())
                    if 12 <= len(digits) <= 19 and _luhn(digits):
                        found.append((at, 2, card))
        elif kind == "@":
            start = at
            while start > mail and text[start - 1] in _LOCAL:
                start -= 1
            match = _DOMAIN.match(text, at + 1) if start < at else None
            if match:
                mail = match.end()
                found.append((start, 0, mail))
        elif kind == "+":
            match = _PHONE.match(text, at)
            if match and 9 <= len(_NOT_DIGITS.sub("", match.group())) <= 15:
                found.append((at, 3, match.end()))
        elif kind == "://":
            match = _LOGIN.match(text, at)
            if match:
                found.append((match.start(1), 6, match.end(1)))
        elif not (at and text[at - 1].isalnum()):
            match = {"iban": _IBAN, "account": _ACCOUNT, "secret": _SECRET}[kind].match(text, last + 1)
            if match:
                value = match.group(1)
                length = _iban_length(value) if kind == "iban" else len(value)
                if length and (kind != "secret" or (re.search("[0-9]", value) and re.search("[A-Za-z]", value))):
                    found.append((match.start(1), KINDS.index(kind), match.start(1) + length))
    return sorted(set(found))


def find_personal_data(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``spans`` added: kind, start and end (exclusive, in code points) of personal data.

    Spans are in order of their start, then of their kind in ``KINDS``. Spans of one kind do not
    overlap, those of two kinds may. A null or empty text has none; long texts are read whole;
    repeated rows get equal results; an empty table gives an empty one. A column of ``docs`` that is
    named ``spans`` is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(column: pa.Array) -> Iterator[list[dict]]:
        anchors = _automaton()
        for first, last in text_runs(column):
            for value in column[first:last].to_pylist():
                yield [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(value or "", anchors)]

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"spans": pa.array(rows(batch.column(batch.schema.get_field_index(text))), kind)}

    return add_columns(docs, compute, "spans array<struct<kind:string,start:long,end:long>>", drop=() if keep_text else (text,))

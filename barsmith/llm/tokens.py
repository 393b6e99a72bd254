"""Token ids of texts, by a public tokenizer file of the ``tokenizers`` library.

A tokenizer that drops white space encodes each part of a text between white space on its own,
and most parts repeat. So the distinct parts of a batch are encoded once, and the ids of the
texts put together from theirs. The result is that of encoding each whole text.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barsmith.llm.words import LOWER, WHITE_SPACE, span_hashes, spans, text_blocks, text_runs

_LETTER_OR_DIGIT = np.zeros(256, bool)
_LETTER_OR_DIGIT[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Punctuation that ends a letter or digit before it; ``|`` also stands inside special tokens.
_CUT = np.zeros(256, bool)
_CUT[0x21:0x7F] = ~_LETTER_OR_DIGIT[0x21:0x7F]
_CUT[ord("|")] = False

_SPLIT = "|"
_TOGETHER = 1000
#: Distinct parts whose ids an encoder remembers.
_REMEMBERED = 1 << 20


def text_encoder(path: str, run: str) -> TextEncoder:
    """The encoder of one run in this Python worker, so that its tasks share what it remembers."""
    held = vars(sys).setdefault("_text_encoders", {})
    if run not in held:
        held.clear()
        held[run] = TextEncoder(path)
    return held[run]


class TextEncoder:
    """Encodes columns of texts by the tokenizer file at ``path``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_file(path)
        self.width = np.dtype("<u2" if self.full.get_vocab_size() <= 1 << 16 else "<u4")
        split = self.full.encode(_SPLIT, add_special_tokens=False).ids
        if len(split) != 1 or self._ids(["a b"]) != self._ids(["a \n b"]):
            raise ValueError("the tokenizer keeps white space, so it can't encode texts in parts")
        self.split = split[0]
        # Plain lower-case words pass the normalizer and the splitter unchanged.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.empty(0, np.int32)
        self.sizes = np.empty(0, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.full.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row, and how many each part has."""
        ids: list[np.ndarray] = []
        where: list[np.ndarray] = []
        plain = np.array([p.isascii() and p.isalpha() for p in parts], bool)
        alone = np.array([_SPLIT in p for p in parts], bool)

        def take(found: np.ndarray, of: np.ndarray) -> None:
            ids.append(found), where.append(of)

        at = np.flatnonzero(plain)
        for i in range(0, len(at), _TOGETHER):
            chunk = at[i : i + _TOGETHER]
            e = self.plain.encode(" ".join([parts[k].lower() for k in chunk]), add_special_tokens=False)
            take(np.array(e.ids, np.int64), chunk[np.array(e.word_ids, np.int64)])
        at = np.flatnonzero(~plain & ~alone)
        for i in range(0, len(at), _TOGETHER):
            chunk = at[i : i + _TOGETHER]
            found = np.array(self._ids([f" {_SPLIT} ".join([parts[k] for k in chunk])])[0], np.int64)
            ends = found == self.split
            take(found[~ends], chunk[np.cumsum(ends)[~ends]])
        at = np.flatnonzero(alone)
        for k, found in zip(at, self._ids([parts[k] for k in at])):
            take(np.array(found, np.int64), np.full(len(found), k))
        if not ids:
            return np.empty(0, np.int64), np.zeros(len(parts), np.int64)
        owner = np.concatenate(where)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(ids)[order], np.bincount(owner, minlength=len(parts))

    def columns(self, column: pa.Array, end: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For runs of rows: first row, row after the last, ids of their texts in a row, and where
        each text's ids begin and end. ``end`` closes each text; a null is an empty text."""
        for start, stop in text_runs(column):
            for first, last, ids, offsets in self._run(column[start:stop], end):
                yield start + first, start + last, ids, offsets

    def _run(self, column: pa.Array, end: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        blocks, hashes = [], []
        for first, last, data, offsets in text_blocks(column):
            cuts = np.zeros(len(data), bool)
            cuts[1:] = _LETTER_OR_DIGIT[data[:-1]] & _CUT[data[1:]]
            inner = offsets[1:-1]
            cuts[inner[inner < len(data)]] = False
            starts, ends, owners = spans(data, offsets, WHITE_SPACE, cuts)
            # Case is dropped by the tokenizer, but counts inside special tokens.
            folded = data if b"<|" in data.tobytes() else LOWER[data]
            hashes.append(span_hashes(folded, starts, ends))
            blocks.append((first, last, data, starts, ends, owners))
        if not blocks:
            return
        distinct = pa.array(np.concatenate(hashes)).dictionary_encode()
        codes = distinct.indices.to_numpy()
        keys = distinct.dictionary.to_pylist()
        if len(self.slots) > _REMEMBERED:
            self._forget()
        new = np.array([k not in self.slots for k in keys], bool)
        # Codes are given in order of appearance, so each new maximum is a part's first place.
        places = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[new] if len(codes) else codes
        parts: list[str] = []
        seen = 0
        for _, _, data, starts, ends, _ in blocks:
            raw = data.tobytes()
            own = places[(places >= seen) & (places < seen + len(starts))] - seen
            parts += [raw[a:b].decode() for a, b in zip(starts[own].tolist(), ends[own].tolist())]
            seen += len(starts)
        found, lengths = self._encode(parts)
        for k in np.flatnonzero(new):
            self.slots[keys[k]] = len(self.slots)
        self.ids = np.concatenate((self.ids, found.astype(np.int32)))
        self.sizes = np.concatenate((self.sizes, lengths))
        codes = np.array([self.slots[k] for k in keys], np.int64)[codes] if len(keys) else codes
        ids, sizes = self.ids, self.sizes
        begins = np.cumsum(sizes) - sizes
        seen = 0
        for first, last, _, starts, _, owners in blocks:
            own = codes[seen : seen + len(starts)]
            seen += len(starts)
            # An end follows the last part of each text.
            n = sizes[own]
            lengths = np.bincount(owners, n, minlength=last - first).astype(np.int64) + 1
            stops = np.cumsum(lengths)
            out = np.full(stops[-1], end, self.width)
            inside = np.ones(len(out), bool)
            inside[stops - 1] = False
            total = int(n.sum())
            out[inside] = ids[np.repeat(begins[own] - (np.cumsum(n) - n), n) + np.arange(total)]
            yield first, last, out, np.concatenate(([0], stops))


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of an array as a binary column, little-endian."""
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * data.itemsize).astype(np.int32)), pa.py_buffer(data)]
    )

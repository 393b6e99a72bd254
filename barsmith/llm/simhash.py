"""Near duplicates by SimHash fingerprints that differ in few bits.

Links are found by the generalised pigeonhole principle. The 64 bits are grouped into partitions,
correlated bits together, and partition i gets a threshold t(i) such that the sum of t(i) + 1 is
one more than the greatest distance: two fingerprints within that distance are then within t(i)
bits on some partition. Thresholds, and the number of partitions, are those with the least
expected work, by dynamic programming over candidate counts estimated from a bounded sample.

A fingerprint is filed under its partition's bits with every choice of t(i) of them blanked, so
two that are within t(i) bits share a file. Within each file, distances are then checked. Equal
fingerprints are one entry, and a large file returns one link for each member it connects.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import components
from barsmith.llm.staging import add_columns, stage

#: Fingerprints from which bit correlations and candidate counts are estimated.
SAMPLE = 4096
#: Work of filing one entry, in comparisons.
_ENTRY_WORK = 8.0
#: Members up to which all pairs of a file are compared at once with those of other files.
_SMALL = 8


def fingerprint(text: str | bytes, words: int, seed: int = 42) -> int:
    """The SimHash of a text's shingles of ``words`` words, A-Z in lower case.

    A bit is set if more than half of the shingles' hashes set it. A text of fewer words is one
    shingle; one without words has fingerprint zero.
    """
    parts = (text.encode() if isinstance(text, str) else text).lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    sizes = np.array([len(p) for p in parts]) + 1
    ends = np.cumsum(sizes)
    starts = (ends - sizes)[: max(len(parts) - words + 1, 1)].tolist()
    ends = (ends - 1)[min(words, len(parts)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in zip(starts, ends)), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def partition_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Groups of nearly equal size; each grows by the bit most correlated with its own."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    spread = np.maximum(np.sqrt((bits**2).sum(axis=0)), 1e-9)
    near = np.abs(bits.T @ bits) / spread / spread[:, None]
    free, groups = set(range(64)), []
    for k in range(parts):
        left = sorted(free)
        group = [left[int(near[np.ix_(left, left)].sum(axis=1).argmax())]]
        free.remove(group[0])
        while len(group) < len(left) // (parts - k):
            left = sorted(free)
            group.append(left[int(near[np.ix_(left, group)].sum(axis=1).argmax())])
            free.remove(group[-1])
        groups.append(group)
    return groups


def choose_masks(sample: np.ndarray, total: int, distance: int) -> list[int]:
    """The bit masks under which fingerprints are filed, for the least expected work."""
    pairs = max(len(sample) * (len(sample) - 1) / 2, 1)
    best: tuple[float, list[int]] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = partition_bits(sample, parts)
        work = np.full((parts, distance + 2), np.inf)
        for i, group in enumerate(groups):
            own = sample & np.uint64(sum(1 << b for b in group))
            near = np.zeros(65)
            for k in range(0, len(own), 256):
                apart = np.bitwise_count(own[k : k + 256, None] ^ own[None, :])
                near += np.bincount(apart.ravel(), minlength=65)
            near[0] -= len(own)
            near /= 2 * pairs
            # Chance alone, which a sample of this size may not show.
            near = np.maximum(near, [comb(len(group), d) / 2.0 ** len(group) for d in range(65)])
            work[i, 0] = 0.0
            for t in range(min(distance, len(group) - 1) + 1):
                meet = sum(near[d] * comb(len(group) - d, t - d) for d in range(t + 1))
                work[i, t + 1] = total * comb(len(group), t) * _ENTRY_WORK + total * total / 2 * meet
        # least[i][s]: the least work of the first i partitions with s shares of the distance.
        least = [[(0.0, ())] + [(np.inf, ())] * (distance + 1)]
        for i in range(parts):
            least.append([min(((least[i][s - u][0] + work[i, u], least[i][s - u][1] + (u,)) for u in range(s + 1)), key=lambda x: x[0]) for s in range(distance + 2)])
        cost, shares = least[-1][-1]
        if cost < best[0]:
            masks = []
            for group, share in zip(groups, shares):
                whole = sum(1 << b for b in group)
                masks += [whole - sum(1 << b for b in blank) for blank in combinations(group, share - 1)] if share else []
            best = cost, masks
    return best[1]


def _spread(members: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members of one large file within the distance, one for each member."""
    rest = members
    while len(rest):
        root, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            step, front = front[:64], front[64:]
            near = np.zeros(len(rest), bool)
            for one in step:
                near |= np.bitwise_count(rest ^ one) <= distance
            if near.any():
                yield np.full(int(near.sum()), root), rest[near]
                front, rest = np.concatenate((front, rest[near])), rest[~near]


def links_in_files(keys: np.ndarray, members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between members with the same key; keys are in runs."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(first, len(keys)))
    large = sizes > _SMALL
    a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    small = np.repeat(~large, sizes)
    k, m = keys[small], members[small]
    for shift in range(1, _SMALL):
        at = np.flatnonzero(k[shift:] == k[:-shift])
        at = at[np.bitwise_count(m[at] ^ m[at + shift]) <= distance]
        a.append(m[at]), b.append(m[at + shift])
    for start, size in zip(first[large], sizes[large]):
        for x, y in _spread(np.unique(members[start : start + size]), distance):
            a.append(x), b.append(y)
    return np.concatenate(a), np.concatenate(b)


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints in ``prints`` within the distance."""
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).toArrow()["fingerprint"].to_numpy().view(np.uint64)
    masks = choose_masks(sample, total, distance) if total > 1 else [0]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    filed = prints.select("fingerprint", F.explode(F.array(*[F.lit(m) for m in signed])).alias("mask"))
    filed = filed.select(F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out(keys: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
            a, b = links_in_files(keys, members, distance)
            pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b))), axis=1) if len(a) else np.stack((a, b))
            return pa.RecordBatch.from_arrays([pa.array(x.copy().view(np.int64)) for x in pairs], names=["a", "b"])

        for batch in batches:
            keys, members = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            # The last file may go on in the next batch.
            last = int(np.searchsorted(keys, keys[-1]))
            if held and (last or held[0][0][0] != keys[0]):
                ends = int(np.searchsorted(keys, held[0][0][0], "right"))
                ends = max(ends, last)
                held.append((keys[:ends], members[:ends]))
                yield out(np.concatenate([k for k, _ in held]), np.concatenate([m for _, m in held]))
                keys, members, held = keys[ends:], members[ends:], []
            elif last:
                yield out(keys[:last], members[:last])
                keys, members = keys[last:], members[last:]
            if len(keys):
                held.append((keys, members))
        if held:
            yield out(np.concatenate([k for k, _ in held]), np.concatenate([m for _, m in held]))

    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int, distance: int, key: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``fingerprint`` (long) and ``component_id``.

    Texts whose fingerprints differ in at most ``distance`` bits are linked, and ``component_id``
    is the least ``key`` of all that links reach, the text itself included. Null, empty and blank
    texts have fingerprint zero and are linked like others; so are repeated rows. Ids that are null
    do not count; a component without ids has a null. An empty table gives an empty one. Columns of
    ``docs`` with an added name are replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = batch.column(batch.schema.get_field_index(text))
        prints = (fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in texts)
        return {"fingerprint": pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))}

    marked = stage(add_columns(docs.drop("component_id"), compute, "fingerprint long", drop=() if keep_text else (text,)), "fingerprints", "zstd")
    prints = stage(marked.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    roots = components(near_fingerprints(prints.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = stage(rooted, "rooted")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint")

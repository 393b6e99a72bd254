"""Token ids in files of length-delimited binary records, with an index for reads in any order.

A record is, all little-endian: the payload's length (8 bytes), the masked checksum of those 8
bytes (4), the payload, and its masked checksum (4). The payload is the document's id (8 bytes,
the lowest integer for null) and its token ids (2 or 4 bytes each). The index is a Parquet table
with each record's file and place.

Each attempt of a task writes a file of its own name, and only the index of finished tasks is
kept; so a lost executor leaves at most files that no index names.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tokens import binary_column, text_encoder

_NO_ID = -(1 << 63)
_READ_BYTES = 1 << 23


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data that holds checksums stays good."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def unframe(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The payload of the record at a place and the next record's place; None if it is cut off."""
    if at + 12 > len(data):
        return None
    length, check = struct.unpack_from("<QI", data, at)
    if masked(data[at : at + 8]) != check:
        raise ValueError("a record's length does not match its checksum")
    end = at + 12 + length
    if end + 4 > len(data):
        return None
    payload = data[at + 12 : end]
    if masked(payload) != struct.unpack_from("<I", data, end)[0]:
        raise ValueError("a record does not match its checksum")
    return payload, end + 4


def write_records(docs: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and write record files under ``path`` in ascending order of ``key``.

    Returns the index that it writes to ``path``/index: ``doc_id``, ``part`` (files in order of
    ids), ``file``, ``at`` (the record's first byte), ``n_tokens`` and ``width`` (bytes an id).
    ``end`` closes each document, so a null or empty text has one token. Rows that repeat an id
    have a record each; a null id comes first; an empty table gives an empty index. Other columns
    are not read.
    """
    run = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, folder = fs.FileSystem.from_uri(path)
        encoder = text_encoder(tokenizer, run)
        part = TaskContext.get().partitionId()
        store.create_dir(f"{folder}/records", recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}.rec"
        at = 0
        with store.open_output_stream(f"{folder}/records/{name}") as out:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for first, last, tokens, offsets in encoder.columns(batch.column(1), end):
                    places = []
                    for k in range(last - first):
                        head = struct.pack("<q", _NO_ID if ids[first + k] is None else ids[first + k])
                        record = frame(head + tokens[offsets[k] : offsets[k + 1]].tobytes())
                        out.write(record)
                        places.append(at)
                        at += len(record)
                    n = last - first
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[first:last], pa.int64()), pa.array([part] * n, pa.int32()), pa.array([name] * n),
                         pa.array(places, pa.int64()), pa.array(np.diff(offsets)), pa.array([tokens.itemsize] * n, pa.int32())],
                        names=["doc_id", "part", "file", "at", "n_tokens", "width"],
                    )

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "doc_id long, part int, file string, at long, n_tokens long, width int"
    rows.mapInArrow(write, schema).write.parquet(f"{path}/index")
    return docs.sparkSession.read.schema(schema).parquet(f"{path}/index")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """Every record of the files that ``index`` names, in one pass over each file.

    Rows: ``doc_id``, ``start`` (tokens of all records before it), ``n_tokens`` and ``ids``, the
    token ids as little-endian unsigned 32-bit integers. Raises an error if a checksum is wrong.
    """
    spark = index.sparkSession
    files = index.groupBy("part", "file", "width").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0] + [f["n"] for f in files])
    todo = spark.createDataFrame([(f["file"], int(s), f["width"]) for f, s in zip(files, starts)], "file string, start long, width int")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for row in batch.to_pylist():
                start, rest = row["start"], b""
                with store.open_input_stream(f"{folder}/records/{row['file']}") as source:
                    while more := source.read(_READ_BYTES):
                        rest, at, found = rest + more, 0, []
                        while record := unframe(rest, at):
                            payload, at = record
                            found.append((struct.unpack_from("<q", payload)[0], np.frombuffer(payload, f"<u{row['width']}", offset=8)))
                        rest = rest[at:]
                        if not found:
                            continue
                        sizes = np.array([len(t) for _, t in found])
                        stops = np.cumsum(sizes)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([None if d == _NO_ID else d for d, _ in found], pa.int64()), pa.array(start + stops - sizes),
                             pa.array(sizes), binary_column(np.concatenate([t for _, t in found]).astype("<u4"), np.concatenate(([0], stops)))],
                            names=["doc_id", "start", "n_tokens", "ids"],
                        )
                        start += int(stops[-1])
                if rest:
                    raise ValueError(f"{row['file']} ends within a record")

    # One file a task: a few bytes of work description stand for a whole file.
    return todo.repartition(max(len(files), 1), "start").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")

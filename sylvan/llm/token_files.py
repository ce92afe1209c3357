"""Token ids in compressed files from which single documents can be read.

A file is a row of independent zstandard frames, followed by a table of their
sizes and checksums in a frame that plain decoders skip (the seekable format of
zstandard). The ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.units import tokenizer_units
from sylvan.llm.words import text_slices
from sylvan.plans.storage import materialize

#: A frame is closed when it holds this many bytes of ids; longer documents have frames of their own.
FRAME_BYTES = 1 << 18
#: Stretches of text whose ids a task remembers; about 100 MB.
KEPT_STRETCHES = 500_000
_SKIPPED, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "doc_id long, file string, part int, place long, at long, n_tokens long"


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; Spark writes local ones with a single slash."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


class FrameWriter:
    """Writes byte strings into frames; none is cut unless it is longer than a frame."""

    def __init__(self, stream):
        self.stream, self.open, self.size, self.table = stream, [], 0, []

    def write(self, data: bytes) -> None:
        if self.open and self.size + len(data) > FRAME_BYTES:
            self._close_frame()
        for first in range(0, len(data), FRAME_BYTES):
            piece = data[first : first + FRAME_BYTES]
            self.open.append(piece)
            self.size += len(piece)
            if self.size >= FRAME_BYTES:
                self._close_frame()

    def _close_frame(self) -> None:
        data = b"".join(self.open)
        frame = zstandard.ZstdCompressor(level=3).compress(data)
        self.stream.write(frame)
        self.table.append(struct.pack("<III", len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.open, self.size = [], 0

    def finish(self) -> None:
        """Close the last frame and write the table of frames."""
        if self.open:
            self._close_frame()
        footer = struct.pack("<IBI", len(self.table), 0x80, _SEEKABLE)
        entries = b"".join(self.table)
        self.stream.write(struct.pack("<II", _SKIPPED, len(entries) + len(footer)) + entries + footer)


class FrameReader:
    """Reads stretches of a file's content and decompresses only the frames they lie in."""

    def __init__(self, file):
        self.file, self.number, self.data = file, -1, b""
        size = file.size()
        count, _, magic = struct.unpack("<IBI", self._raw(size - 9, 9))
        if magic != _SEEKABLE:
            raise ValueError("the file has no table of frames at its end")
        table = np.frombuffer(self._raw(size - 9 - 12 * count, 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.packed, self.plain = (np.r_[0, np.cumsum(table[:, k])] for k in (0, 1))
        self.checksums = table[:, 2]

    def _raw(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def read(self, at: int, n: int) -> bytes:
        out, end = [], at + n
        while at < end:
            k = int(np.searchsorted(self.plain, at, side="right")) - 1
            if k != self.number:
                raw = self._raw(int(self.packed[k]), int(self.packed[k + 1] - self.packed[k]))
                self.data, self.number = zstandard.ZstdDecompressor().decompress(raw), k
                if xxhash.xxh64_intdigest(self.data) & 0xFFFFFFFF != self.checksums[k]:
                    raise ValueError(f"frame {k} does not match its checksum")
            first = at - int(self.plain[k])
            out.append(self.data[first : first + end - at])
            at += len(out[-1])
        return b"".join(out)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of all documents, each closed by ``end``, in order of their ids; return the index.

    ``folder`` is a URI that all tasks can write to; ``tokenizer`` is the JSON
    text of a tokenizer. Each task writes one file, under a name of its own, so
    a task that runs again leaves the first file unused instead of damaged; only
    files that the index names count. The index has one row per document:
    ``doc_id``, ``file``, ``at`` (its first id's place in that file), ``start``
    (ids of all documents before it) and ``n_tokens``.

    Null texts count as empty: they have the end token alone. Rows without an
    id come first; rows that repeat an id follow each other, by text.
    Other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches):
        units, last = tokenizer_units(tokenizer, KEPT_STRETCHES), np.array([end], "<u4").tobytes()
        task = TaskContext.get()
        system, path = _opened(folder)
        system.create_dir(path, recursive=True)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.ids.zst"
        at = place = 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as stream:
            writer = FrameWriter(stream)
            for rows, texts in (part for batch in batches for part in text_slices(batch, "text")):
                counts = []
                for ids in units.encode_batch(texts.to_pylist()):
                    writer.write(ids + last)
                    counts.append(len(ids) // 4 + 1)
                n = len(counts)
                starts = at + np.r_[0, np.cumsum(counts, dtype=np.int64)]
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "file": pa.array([name] * n, pa.string()),
                    "part": pa.array(np.full(n, task.partitionId(), np.int32)), "place": pa.array(np.arange(place, place + n)),
                    "at": pa.array(starts[:-1]), "n_tokens": pa.array(counts, pa.int64()),
                })
                at, place = int(starts[-1]), place + n
            writer.finish()

    index, _ = materialize(rows.mapInArrow(write, _INDEX), "token-index")
    # one row for each file: its ids, and those of the files before it
    sizes = {r.part: r.n for r in index.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    before, total = [], 0
    for part in range(max(sizes, default=-1) + 1):
        before.append(total)
        total += sizes.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(x).cast("long") for x in before or [0]]), F.col("part") + 1)
    return index.withColumn("start", offset + F.col("at"))


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read the documents that ``index`` names; add ``ids_crc32``, the checksum of all their ids, and ``ids``.

    Rows of a file are read in one go and in order, so each frame is decompressed once.
    """

    def read(batches) -> Iterator[pa.RecordBatch]:
        system, path = _opened(folder)
        name = reader = None
        for batch in batches:
            out = []
            for row in batch.select(["file", "at", "n_tokens"]).to_pylist():
                if row["file"] != name:
                    name = row["file"]
                    reader = FrameReader(system.open_input_file(f"{path}/{name}"))
                out.append(reader.read(4 * row["at"], 4 * row["n_tokens"]))
            yield batch.append_column("ids_crc32", pa.array(map(crc32, out), pa.int64())).append_column("ids", pa.array(out, pa.binary()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    ordered = index.repartition("file").sortWithinPartitions("file", "at")
    return ordered.mapInArrow(read, f"{schema}, ids_crc32 long, ids binary")

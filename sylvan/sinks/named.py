"""Text files with names of their own, written in parallel however large one of them is.

Lines are sorted by file and position over all tasks. Every task writes, and
compresses, the stretch of each file that it holds. One task per file then joins
the finished stretches; it copies bytes and neither sorts nor formats.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.plans.storage import delete_own, materialize

#: Stretches up to this size travel as rows; longer ones are written beside the files.
INLINE_BYTES = 1 << 20
_COPY_BYTES = 1 << 23
_PARTS = "file string, section int, place long, rows long, data binary, path string"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all tasks can reach."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def write_named(
    lines: DataFrame, folder: str, order: Sequence[Column] | None = None, frames: DataFrame | None = None, copies: DataFrame | None = None
) -> DataFrame:
    """Write ``lines`` (``file``, ``value`` and the columns of ``order``) into files under ``folder``.

    Returns one row per file: ``file``, its path below ``folder``; ``rows``, its
    lines without head and foot; and ``bytes``. Names that end in ``.gz`` are compressed.
    Without ``order``, lines keep the order in which the table's partitions hold them.

    ``frames`` gives files a ``head`` and a ``foot`` (lines, or null) and creates those
    that have no lines. ``copies`` adds finished files as they are: ``file``, ``path``
    to copy from and ``rows``. A file that exists already is replaced in one step.
    """
    spark = lines.sparkSession
    scratch = f"{folder.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    if order is not None:
        lines = lines.repartitionByRange("file", *order).sortWithinPartitions("file", *order)
    stretches, _ = materialize(lines.select("file", "value").mapInArrow(lambda batches: _stretches(batches, scratch), _PARTS), "stretches")
    none = lambda kind: F.lit(None).cast(kind)
    parts = stretches
    if frames is not None:
        ends = F.array(*(F.struct(F.lit(k).alias("section"), F.encode(F.concat(F.col(c), F.lit("\n")), "UTF-8").alias("data")) for k, c in ((0, "head"), (2, "foot"))))
        ends = frames.select("file", F.inline(ends))
        parts = parts.unionByName(ends.select("file", "section", F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("rows"), "data", none("string").alias("path")))
    if copies is not None:
        whole = copies.select("file", F.lit(1).alias("section"), F.lit(0).cast("long").alias("place"), F.col("rows").cast("long"), none("binary").alias("data"), "path")
        parts = parts.unionByName(whole)
    written, _ = materialize(parts.groupBy("file").applyInArrow(lambda table: _joined(table, folder, scratch), "file string, rows long, bytes long"), "files")
    delete_own(spark, scratch)
    return written


class _Stretch:
    """The lines of one file that one task holds."""

    def __init__(self, file: str, scratch: str, place: int):
        self.file, self.scratch, self.place = file, scratch, place
        self.rows, self.path, self.stream, self.kept = 0, None, None, []

    def write(self, values: pa.Array) -> None:
        for first in range(0, len(values), 10_000):
            part = values.slice(first, 10_000).to_pylist()
            data = "".join(f"{value}\n" for value in part).encode()
            self.kept.append(gzip.compress(data, 6, mtime=0) if self.file.endswith(".gz") else data)
            self.rows += len(part)
            if sum(map(len, self.kept)) > INLINE_BYTES:
                self._spill()

    def _spill(self) -> None:
        if self.stream is None:
            system, path = open_folder(self.scratch)
            system.create_dir(path, recursive=True)
            name = f"{self.place}-{TaskContext.get().taskAttemptId()}"
            self.path, self.stream = f"{self.scratch}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)
        self.stream.write(b"".join(self.kept))
        self.kept = []

    def finish(self) -> pa.RecordBatch:
        if self.stream is not None:
            self._spill()
            self.stream.close()
        data = None if self.stream is not None else b"".join(self.kept)
        row = {"file": self.file, "section": 1, "place": self.place, "rows": self.rows, "data": data, "path": self.path}
        kinds = pa.schema([("file", pa.string()), ("section", pa.int32()), ("place", pa.int64()), ("rows", pa.int64()), ("data", pa.binary()), ("path", pa.string())])
        return pa.RecordBatch.from_pylist([row], kinds)


def _stretches(batches: Iterator[pa.RecordBatch], scratch: str) -> Iterator[pa.RecordBatch]:
    place, open_one = TaskContext.get().partitionId() << 32, None
    for batch in batches:
        runs, first = pc.run_end_encode(batch["file"]), 0
        for file, last in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            if open_one is None or open_one.file != file:
                if open_one is not None:
                    yield open_one.finish()
                open_one, place = _Stretch(file, scratch, place), place + 1
            open_one.write(batch["value"].slice(first, last - first))
            first = last
    if open_one is not None:
        yield open_one.finish()


def _joined(table: pa.Table, folder: str, scratch: str) -> pa.Table:
    """Join the parts of one file, in order, and give it its name."""
    table = table.sort_by([("section", "ascending"), ("place", "ascending")])
    name = table["file"][0].as_py()
    system, root = open_folder(folder)
    beside = f"{open_folder(scratch)[1]}/{uuid.uuid4().hex}"
    size = 0
    system.create_dir(open_folder(scratch)[1], recursive=True)
    with system.open_output_stream(beside, compression=None) as out:
        for part in table.to_pylist():
            data = part["data"]
            if part["path"]:
                origin, path = open_folder(part["path"])
                with origin.open_input_stream(path, compression=None) as source:
                    while block := source.read(_COPY_BYTES):
                        size += out.write(block)
            elif data is not None:
                size += out.write(gzip.compress(data, 6, mtime=0) if part["section"] != 1 and name.endswith(".gz") else data)
    target = f"{root}/{name}"
    system.create_dir(target.rsplit("/", 1)[0], recursive=True)
    system.move(beside, target)
    return pa.table({"file": [name], "rows": pa.array([sum(table["rows"].to_pylist())], pa.int64()), "bytes": pa.array([size], pa.int64())})


def zip_files(write: Callable[[str], DataFrame], folder: str, spark: SparkSession) -> DataFrame:
    """Pack the files that ``write`` makes in a scratch folder into zip archives under ``folder``.

    ``write`` returns the rows of ``write_named``. A file's folder names its archive.
    Returns ``file``, ``rows`` and ``bytes`` of the archives.
    """
    scratch = f"{folder.rstrip('/')}/_members-{uuid.uuid4().hex}"
    members = write(scratch).select(F.regexp_extract("file", "^(.*)/", 1).alias("archive"), F.regexp_extract("file", "([^/]+)$", 1).alias("member"), "rows")
    packed, _ = materialize(members.groupBy("archive").applyInArrow(lambda table: _zipped(table, folder, scratch), "file string, rows long, bytes long"), "archives")
    delete_own(spark, scratch)
    return packed


def _zipped(table: pa.Table, folder: str, scratch: str) -> pa.Table:
    name = table["archive"][0].as_py()
    system, root = open_folder(folder)
    members = open_folder(scratch)[1]
    beside = f"{members}/{uuid.uuid4().hex}"
    with system.open_output_stream(beside, compression=None) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for member in sorted(table["member"].to_pylist()):
            with system.open_input_stream(f"{members}/{name}/{member}", compression=None) as source, archive.open(zipfile.ZipInfo(member), "w", force_zip64=True) as target:
                while block := source.read(_COPY_BYTES):
                    target.write(block)
    size = system.get_file_info(beside).size
    system.create_dir(f"{root}/{name}".rsplit("/", 1)[0], recursive=True)
    system.move(beside, f"{root}/{name}")
    return pa.table({"file": [name], "rows": pa.array([sum(table["rows"].to_pylist())], pa.int64()), "bytes": pa.array([size], pa.int64())})

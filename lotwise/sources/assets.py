"""Static assets with fixed file names that web apps fetch: charts, histories and map tiles.

Spark's writers generate their own file names, so tasks write these directly to a local or mounted folder, or through
Arrow's file systems (HDFS, S3, GCS, Azure). Each file is staged and then moved into place. A reader therefore
sees either the old file or the new one, and writes are idempotent if a task is retried or run twice.
"""

from __future__ import annotations

import json
import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import lotwise
from lotwise.functions.columns import ColumnOrName
from lotwise.sources.storage import hash_repartition

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(lotwise)

# HTTP response headers by file extension. Object stores save these as object metadata.
CONTENT_HEADERS = {
    ".json": {"Content-Type": "application/json"},
    ".geojson": {"Content-Type": "application/geo+json"},
    ".pbf": {
        "Content-Type": "application/vnd.mapbox-vector-tile",
        "Content-Encoding": "gzip",
    },
}
MAX_NAME_LENGTH = 200
# The fraction of all cores used to write files to a single local or mounted folder.
WRITER_SHARE = 1 / 3
_REPORT_ROWS = 10_000
_READ_BYTES = 2**20


class AssetFolder:
    """A folder that every task can write named files to. ``staging`` must be on the same file system."""

    def __init__(self, uri: str, staging: str) -> None:
        self.uri = uri
        self.staging = staging

    def child(self, name: str) -> AssetFolder:
        """Return a subfolder with the same staging location."""
        return AssetFolder(f"{self.uri}/{name}", self.staging)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file in this folder for reading."""
        file_system, root = _file_system(self.uri)
        return file_system.open_input_file(f"{root}/{name}")

    def reader(self) -> Callable[[str], Iterator[bytes]]:
        """Connect and return a function that reads a file in chunks."""
        file_system, root = _file_system(self.uri)

        def read(name: str) -> Iterator[bytes]:
            with file_system.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                while chunk := stream.read(_READ_BYTES):
                    yield chunk

        return read

    def writer(self) -> Callable[[str, Iterable[bytes]], int]:
        """Connect and return a function that creates or overwrites a file from chunks and returns its size."""
        file_system, root = _file_system(self.uri)
        staging_dir = f"{_file_system(self.staging)[1]}/{uuid.uuid4().hex}"
        file_system.create_dir(staging_dir)
        temp_path, last_folder, is_local = (
            f"{staging_dir}/draft",
            None,
            self.uri.startswith("file:"),
        )
        move = _move_local if is_local else file_system.move

        def write(name: str, content: Iterable[bytes]) -> int:
            nonlocal last_folder
            if is_local:
                size = _write_local(temp_path, content)
            else:
                headers = CONTENT_HEADERS.get(os.path.splitext(name)[1])
                with file_system.open_output_stream(
                    temp_path, compression=None, metadata=headers
                ) as stream:
                    size = sum(map(stream.write, content))
            folder = f"{root}/{name}".rpartition("/")[0]
            if folder != last_folder:
                file_system.create_dir(folder)
                last_folder = folder
            move(temp_path, f"{root}/{name}")
            return size

        return write


def _write_local(path: str, content: Iterable[bytes]) -> int:
    """Write through a raw file descriptor, since setting up a stream takes longer than writing a small file."""
    fd = os.open(path, os.O_WRONLY | os.O_CREAT | os.O_TRUNC, 0o666)
    size = 0
    try:
        for chunk in content:
            remaining = bytes(chunk)
            size += len(remaining)
            while remaining:
                remaining = remaining[os.write(fd, remaining) :]
    finally:
        os.close(fd)
    return size


def _move_local(draft: str, path: str) -> None:
    """Move a file by hard link, which locks only its folder. Cross-folder renames share a file-system-wide lock."""
    try:
        os.link(draft, path)
    except OSError:
        # The target already exists, or the file system does not support hard links.
        os.replace(draft, path)
    else:
        os.unlink(draft)


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@"))


def safe_file_name(key: ColumnOrName) -> Column:
    """Encode a key as a unique file name, preserving letters, digits and hyphens. Overlong keys are hashed."""
    encoded = F.url_encode(key)
    for character, escape in {"+": "%20", "*": "%2A", ".": "%2E", "_": "%5F"}.items():
        encoded = F.replace(encoded, F.lit(character), F.lit(escape))
    return F.when(F.length(encoded) <= MAX_NAME_LENGTH, encoded).otherwise(
        F.concat(F.lit("~"), F.sha2(key, 256))
    )


def to_record_batches(
    rows: Iterator[dict], schema: pa.Schema | None = None
) -> Iterator[pa.RecordBatch]:
    """Convert a task's file metadata rows into Arrow record batches of bounded size to return to Spark."""
    while batch := list(islice(rows, _REPORT_ROWS)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def repartition_for_write(
    rows: DataFrame, folder: AssetFolder, *keys: str
) -> DataFrame:
    """Partition materialized rows that are each written as a file directly under ``folder``.

    A local or mounted folder serializes file creation, so extra tasks would only contend for its lock on
    cores that other steps could use. An object store has no such lock, and gets full parallelism.
    """
    if not folder.uri.startswith("file:"):
        return hash_repartition(rows, *keys)
    return rows.coalesce(
        max(
            2,
            math.ceil(rows.sparkSession.sparkContext.defaultParallelism * WRITER_SHARE),
        )
    )


def write_files(
    chunks: DataFrame,
    folder: AssetFolder,
    *,
    opening: bytes = b"",
    separator: bytes = b"",
    closing: bytes = b"",
    whole: bool = False,
) -> DataFrame:
    """Write ``(name, piece_no, content)`` rows as files, and return each file's ``name`` and ``byte_size``.

    Files are written lazily, when the result is evaluated. Chunks are rendered before the shuffle, so the writing
    task only appends their bytes in order. Set ``whole`` to skip the shuffle when each chunk is a complete file.
    """

    def add_delimiters(file_chunks: Iterator[tuple[str, bytes]]) -> Iterator[bytes]:
        pending = opening + next(file_chunks)[1]
        for _, content in file_chunks:
            yield pending
            pending = separator + content
        yield pending + closing

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = folder.writer()
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["content"].to_pylist())
        )
        files = groupby(rows, itemgetter(0))
        return to_record_batches(
            {"name": name, "byte_size": write(name, add_delimiters(group))}
            for name, group in files
        )

    ordered = (
        chunks
        if whole
        else hash_repartition(chunks, "name").sortWithinPartitions("name", "piece_no")
    )
    contents = ordered.select("name", F.col("content").cast("binary"))
    return contents.mapInArrow(write_partition, "name string, byte_size bigint")


def write_tombstones(files: DataFrame, folder: AssetFolder, empty: bytes) -> int:
    """Overwrite the files in the ``name`` column with ``empty`` content, and return the file count.

    Previously published files are never deleted, so a misconfiguration cannot wipe a folder.
    """
    return write_files(
        files.withColumns({"piece_no": F.lit(0), "content": F.lit(empty)}), folder
    ).count()


def copy_files(
    files: DataFrame, source: AssetFolder, destination: AssetFolder
) -> DataFrame:
    """Return the input rows, copying the files in the ``name`` column when the result is evaluated."""

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = source.reader()
        write = destination.writer()
        for batch in batches:
            for name in batch["name"].drop_null().to_pylist():
                write(name, read(name))
            yield batch

    return hash_repartition(files, *files.columns).mapInArrow(
        copy_partition, files.schema
    )


def count_json_objects(files: DataFrame, folder: AssetFolder) -> DataFrame:
    """Return ``(name, object_count)`` per JSON file in ``name``. Counts braces, so assumes no string values."""

    def count_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = folder.reader()
        for batch in batches:
            counts = (
                sum(chunk.count(b"{") for chunk in read(name))
                for name in batch["name"].to_pylist()
            )
            yield batch.append_column("object_count", pa.array(counts, pa.int64()))

    return hash_repartition(files.select("name"), "name").mapInArrow(
        count_objects, "name string, object_count bigint"
    )


def filter_existing_files(files: DataFrame, folder: AssetFolder) -> DataFrame:
    """Keep the ``(name, byte_size)`` rows whose file exists in the folder with the expected size."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _file_system(folder.uri)
        for batch in batches:
            file_infos = file_system.get_file_info(
                [f"{root}/{name}" for name in batch["name"].to_pylist()]
            )
            yield batch.filter(
                [
                    info.size == size
                    for info, size in zip(file_infos, batch["byte_size"].to_pylist())
                ]
            )

    return files.mapInArrow(filter_partition, files.schema)


def write_json_array(
    rows: DataFrame, folder: AssetFolder, name: str, indent: int | None = None
) -> int:
    """Write ordered, pre-aggregated rows as a single JSON array of objects, and return the row count.

    The rows are streamed to the driver one partition at a time.
    """
    count = 0
    opening, separator, closing = (
        ("[", ", ", "]") if indent is None else ("[\n", ",\n", "\n]")
    )

    def iter_json_chunks() -> Iterator[str]:
        nonlocal count
        for row in rows.toLocalIterator():
            element = json.dumps([row.asDict()], indent=indent, ensure_ascii=False)[
                len(opening) : -len(closing)
            ]
            yield (separator if count else opening) + element
            count += 1
        yield closing if count else "[]"

    folder.writer()(name, map(str.encode, iter_json_chunks()))
    return count


def read_json_array(spark: SparkSession, path: str, element_type: str) -> DataFrame:
    """Read a JSON array file as one row per object, with its 1-based position in ``seq``."""
    elements = F.from_json("value", f"array<{element_type}>", {"mode": "FAILFAST"})
    rows = spark.read.text(path, wholetext=True).select(
        F.posexplode(elements).alias("place", "element")
    )
    return rows.select((F.col("place") + 1).cast("bigint").alias("seq"), "element.*")

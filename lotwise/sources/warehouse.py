"""Versioned tables that stay readable if a job fails mid-write.

Overwriting a directory in place deletes the old table before the new one exists. Instead, every write goes
to a new versioned directory and is committed once Spark writes its ``_SUCCESS`` marker::

    live/parcels/00000001.replace.none.5f1c09aa/          full snapshot
    live/parcels/00000002.upsert-parcel_id.7.03be77d2/    parcels changed by micro-batch 7

A table consists of its latest snapshot plus subsequent appends and upserts. Nothing is ever deleted;
``Table.superseded`` lists what a retention job may remove. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwise.sources.assets import AssetFolder
from lotwise.sources.storage import (
    Location,
    materialize,
    new_scratch_path,
    shared_folder,
)

logger = logging.getLogger(__name__)

COMPLETE_MARKER = "_SUCCESS"
# Each upsert adds a join at read time, so the table is compacted after this many.
MAX_UPSERTS = 6
# Each append adds a directory to list and small files to open, so the table is compacted after this many.
MAX_APPENDS = 64

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "ignoreNullFields": False,
}


class _Write(NamedTuple):
    path: str
    number: int
    kind: str
    key: list[str]
    batch: int | None


class Table:
    """A Parquet or JSON Lines table.

    Write methods accept a micro-batch ID as ``batch`` and skip committed batches, making replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        schema: StructType | str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._newest_first())

    def folders(self) -> list[str]:
        """Return the directories that make up the current version, oldest first."""
        return [write.path for write in self._current()]

    def superseded(self) -> list[str]:
        """Return the directories of earlier versions, which new readers no longer need."""
        current_writes = self._current()
        return sorted(
            write.path
            for write in self._newest_first()
            if write.number < current_writes[0].number
        )

    def read(self) -> DataFrame:
        """Read the current version. A table with a declared schema reads as empty before its first write."""
        writes = self._current()
        if not writes:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been stored at {self.path}")
            return self.spark.createDataFrame([], self.schema).limit(0)
        if not any(write.key for write in writes):
            return self._scan(writes, self.schema)
        df = self._scan(writes[:1], self.schema)
        for write in writes[1:]:
            changes = self._scan([write], df.schema)
            df = (
                _upsert_rows(df, changes, write.key)
                if write.key
                else df.unionByName(changes)
            )
        return df

    def replace(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored result."""
        self._write(rows, "replace", batch)
        return self._scan(self._current(), self.schema or rows.schema)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append ``rows`` to the table."""
        if len(self._current()) >= MAX_APPENDS:
            self._write(self.read().unionByName(rows), "replace", batch)
        else:
            self._write(rows, "append", batch)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], batch: int | None = None
    ) -> None:
        """Upsert ``rows`` on ``key``. Keys in ``rows`` must be unique and non-null."""
        if len(self._current()) > MAX_UPSERTS:
            self._write(
                _upsert_rows(self.read(), materialize(rows), key), "replace", batch
            )
        else:
            self._write(rows, "-".join(["upsert", *key]), batch)

    def next_folder(self) -> str:
        """Return the path for the next snapshot, for writers that create the ``COMPLETE_MARKER`` themselves."""
        return self._next_folder("replace", None)

    def _next_folder(self, kind: str, batch: int | None) -> str:
        """Build the next write's path. A random suffix avoids collisions with output from failed attempts."""
        version = next((write.number for write in self._newest_first()), 0) + 1
        return f"{self.path}/{version:08d}.{kind}.{'none' if batch is None else batch}.{uuid.uuid4().hex[:8]}"

    def _newest_first(self) -> Iterator[_Write]:
        """Yield committed writes, newest first. Stopping early avoids checking older directories."""
        for path in Location(self.spark, f"{self.path}/*.*.*.*").matches_from_last():
            if Location(self.spark, f"{path}/{COMPLETE_MARKER}").exists():
                version, action, batch, _ = path.rpartition("/")[2].split(".")
                kind, *key = action.split("-")
                yield _Write(
                    path,
                    int(version),
                    kind,
                    key,
                    None if batch == "none" else int(batch),
                )

    def _current(self) -> list[_Write]:
        writes = []
        for write in self._newest_first():
            writes.insert(0, write)
            if write.kind == "replace":
                break
        return writes

    def _holds(self, batch: int) -> bool:
        """Return whether a micro-batch is committed. IDs increase, so the search stops at the first ID <= ``batch``."""
        committed_ids = (
            write.batch for write in self._newest_first() if write.batch is not None
        )
        return (
            next((batch_id for batch_id in committed_ids if batch_id <= batch), None)
            == batch
        )

    def _write(self, rows: DataFrame, kind: str, batch: int | None) -> None:
        if batch is not None and self._holds(batch):
            # A replayed micro-batch must still be computed in full, or the stream's state is not committed.
            rows.write.format("noop").mode("append").save()
        else:
            output_path = self._next_folder(kind, batch)
            rows.write.format(self.file_format).options(**_WRITE_OPTIONS).save(
                output_path
            )
            logger.info("stored %s", output_path)

    def _scan(self, writes: list[_Write], schema: StructType | str | None) -> DataFrame:
        return self.spark.read.load(
            [write.path for write in writes], self.file_format, schema, mode="FAILFAST"
        )


def _upsert_rows(rows: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        rows.join(updates, list(key), "left_anti")
        .select(rows.columns)
        .unionByName(updates)
    )


class Warehouse:
    """The root directory for all job output. ``root`` defaults to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        if root is not None and not root.strip():
            raise ValueError("the output location is set but empty")
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "output")).uri()
        if self.root.startswith("file:") and not shared_folder(spark).startswith(
            ("file:", "/")
        ):
            raise ValueError(
                f"executors share no local folders on this cluster, so they cannot write to {self.root}"
            )
        self.public = AssetFolder(self.path("public"), self.path("_incoming"))

    def path(self, name: str) -> str:
        """Return the full path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return a Parquet table such as ``core/parcels`` or ``derived/current_assessments``."""
        return Table(self.spark, self.path(name), schema=schema)

    def prepared(self, name: str, schema: str, file_format: str = "json") -> Table:
        """Return a prepared table with a declared schema, stored as Parquet or JSON Lines with explicit nulls."""
        return Table(self.spark, self.path(f"prepared/{name}"), file_format, schema)

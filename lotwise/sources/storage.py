"""Shared storage utilities: Hadoop file system paths, and scratch tables that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from lotwise.session import settings_filled_in

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 200_000
# In-memory size, which can be ten times the size on disk.
MAX_BROADCAST_BYTES = 48 * 2**20

# A scratch table's shuffle files are never read again, so clean them up without waiting for garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Location:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return sorted(
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        )

    def matches_from_last(self) -> Iterator[str]:
        """Iterate over the glob matches in reverse order, fetching each path lazily."""
        statuses = self._files.globStatus(self._path) or ()
        return (
            statuses[index].getPath().toString()
            for index in reversed(range(len(statuses)))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        """Create an empty marker file and any missing parent folders."""
        self._files.createNewFile(self._path)

    def discard_at_exit(self) -> None:
        """Mark this folder for deletion on exit. Only use on folders that the application has just created."""
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete this folder now if it was marked by ``discard_at_exit``; otherwise do nothing."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)


_scratch_tables: ContextVar[list[Location]] = ContextVar("scratch_tables")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session gets a temporary one instead."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(Path(tempfile.mkdtemp(prefix="lotwise-")).as_uri())
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_folder(spark)}/lotwise-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared folder and read it back.

    This truncates lineage without depending on executor-local storage. It also gives the planner the actual size
    of the result, and enables column pruning in downstream steps.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    with settings_filled_in(spark, _RELEASE_SHUFFLES):
        rows.write.parquet(path)
    folder = Location(spark, path)
    folder.discard_at_exit()
    _scratch_tables.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables this thread creates in the block when it ends, rather than at application exit."""
    token = _scratch_tables.set(created_tables := [])
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for folder in created_tables:
            folder.discard()


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch tables it created."""
    with scratch_scope():
        materialized = materialize(build())
        folder = _scratch_tables.get().pop()
    _scratch_tables.get([]).append(folder)
    return materialized


def materialize_with_count(
    rows: DataFrame, count_expr: Column
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with the value of ``count_expr``, observed during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, count_expr.alias("measure")))
    return materialized, observation.get["measure"]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and measure one side of a join. Broadcast it if small, otherwise hint a sort-merge join.

    Spark's size estimates can be wrong in both directions. It assumes an aggregate is as large as its input, and
    shuffles the other side needlessly. It also ignores ``explode``, so it may broadcast 100 times its threshold.
    """
    return broadcast_if_small_with_count(df)[0]


def broadcast_if_small_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``broadcast_if_small``, but also return the row count."""
    observation = Observation()
    size = F.coalesce(F.sum(_estimate_size_bytes(F.struct("*"), df.schema)), F.lit(0))
    materialized = materialize(
        df.observe(observation, F.count("*").alias("rows"), size.alias("bytes"))
    )
    row_count = observation.get["rows"]
    is_small = (
        row_count <= MAX_BROADCAST_ROWS
        and observation.get["bytes"] <= MAX_BROADCAST_BYTES
    )
    return (
        F.broadcast(materialized) if is_small else materialized.hint("merge")
    ), row_count


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in Spark's row format as a fixed overhead plus its payload."""
    if (size := _fixed_size_bytes(data_type)) is not None:
        return F.lit(size).cast("bigint")
    if isinstance(data_type, StructType):
        payload_size = sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif not isinstance(data_type, ArrayType):
        payload_size = F.octet_length(value.cast("string"))
    elif (size := _fixed_size_bytes(data_type.elementType)) is not None:
        payload_size = F.array_size(value).cast("bigint") * size
    else:
        zero = F.lit(0).cast("bigint")
        payload_size = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    return F.coalesce(payload_size.cast("bigint"), F.lit(0)) + 16


def _fixed_size_bytes(data_type: DataType) -> int | None:
    if isinstance(data_type, StructType):
        sizes = [_fixed_size_bytes(field.dataType) for field in data_type]
        return None if None in sizes else sum(sizes) + 16
    return (
        None
        if isinstance(
            data_type, StringType | BinaryType | ArrayType | MapType | VariantType
        )
        else 8
    )


def task_count(spark: SparkSession) -> int:
    """Return a task count that uses every core and is at least the configured number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def hash_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows whose processing cost depends on the tiles or files they produce, not on their size.

    The partition count is explicit, because adaptive query execution would otherwise coalesce partitions by size.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys)

"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.parsing import to_utc_ntz
from lotwise.sources.schemas import INPUT_TABLES

# Evenly distributed repartition keys for tables whose rows contain whole documents or geometries to parse.
_REPARTITION_KEYS = {
    "raw_files": "file_id",
    "parcels": "objectid",
    "boundaries": "boundary_id",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if not data_dir:
        raise ValueError("the input location is not set")
    df = spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    return spread(df, _REPARTITION_KEYS[name]) if name in _REPARTITION_KEYS else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint of the paths, sizes and modification times of an input table's files."""
    files = spark.read.format("binaryFile").load(
        f"{data_dir}/{name}.parquet", recursiveFileLookup=True
    )
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the UTF-8 files at ``<landing_dir>/<dataset>/<name>`` into the ``raw_files`` schema.

    ``file_id`` is a hash of the file name and modification time, so it stays stable as other files arrive.
    """
    files = spark.read.format("binaryFile").load(landing_dir, recursiveFileLookup=True)
    file_name = F.substring_index("path", "/", -2)
    return files.select(
        F.xxhash64(file_name, "modificationTime").alias("file_id"),
        F.substring_index(file_name, "/", 1).alias("dataset"),
        file_name.alias("file_name"),
        to_utc_ntz("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive parsing.

    Once the input reaches a few megabytes per core, Spark already splits the scan across all cores. Such
    scans are returned unchanged, so large inputs are never shuffled here.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.select().rdd.getNumPartitions() < num_cores
        else df
    )

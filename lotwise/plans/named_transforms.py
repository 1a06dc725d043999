"""Stored SQL transforms that let analysts add a derived table without writing Python.

A transform is a ``<name>.sql`` file containing one Spark SQL query. Its first line declares the target table
to overwrite. Further comment lines may declare warehouse tables to read, each registered as a temporary view,
and ``${name}`` is a placeholder for a setting::

    -- replaces: derived/negative_values
    -- reads: derived/current_assessments
    SELECT * FROM derived_current_assessments WHERE predicted_value < 0
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotwise.sources.storage import Location
from lotwise.sources.warehouse import Warehouse

__all__ = ["run_named_transform"]

logger = logging.getLogger(__name__)

TRANSFORM_FOLDER = resources.files(__package__) / "transforms"

_TARGET = re.compile(r"-- replaces: (derived/\w+)\s*\n")
_READS = re.compile(r"^-- reads: (\w+/\w+)\s*$", re.MULTILINE)
_SETTING = re.compile(r"\$\{([^}]*)\}")
_OUTCOMES = pa.schema(
    {"transform_name": pa.string(), "status": pa.string(), "row_count": pa.int64()}
)


def run_named_transform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] | None = None,
    folder: Traversable = TRANSFORM_FOLDER,
) -> DataFrame:
    """Run the named SQL transforms in order and return each one's status and output row count.

    All transforms run if ``names`` is omitted. ``data_dir`` is available as ``${bucket_name}/${dataset_name}``.
    An unknown name is reported as ``not_found`` and does not stop the remaining transforms.
    """
    warehouse = Warehouse(spark, output_dir)
    bucket_name, _, dataset_name = Location(spark, data_dir).uri().rpartition("/")
    sql_files = {
        file.name.removesuffix(".sql"): file
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }
    results = []
    for name in sorted(sql_files) if names is None else names:
        result = {"transform_name": name, "status": "not_found"}
        if file := sql_files.get(name):
            settings = {"bucket_name": bucket_name, "dataset_name": dataset_name}
            table = run_transform(file.read_text(encoding="utf-8"), settings, warehouse)
            result.update(status="ok", row_count=table.count())
        logger.info("transform %s: %s", name, result["status"])
        results.append(result)
    return spark.createDataFrame(pa.Table.from_pylist(results, _OUTCOMES))


def run_transform(
    text: str, settings: Mapping[str, str], warehouse: Warehouse
) -> DataFrame:
    """Substitute settings into a transform, overwrite its target table with the result, and return that table.

    Unknown settings are rejected because Spark would silently replace them with an empty string.
    """
    target_match = _TARGET.match(text)
    if not target_match:
        raise ValueError("a transform must start with '-- replaces: derived/<table>'")
    if unknown_settings := sorted(set(_SETTING.findall(text)) - set(settings)):
        raise ValueError(
            f"the transform names unknown settings: {', '.join(unknown_settings)}"
        )
    if unsafe_settings := sorted(
        name for name, value in settings.items() if re.search(r"[`'\"\\]|\$\{", value)
    ):
        raise ValueError(
            f"settings must not hold quotes or placeholders: {', '.join(unsafe_settings)}"
        )
    for table_name in _READS.findall(text):
        warehouse.table(table_name).read().createOrReplaceTempView(
            table_name.replace("/", "_")
        )
    query = _SETTING.sub(lambda placeholder: settings[placeholder[1]], text)
    return warehouse.table(target_match[1]).replace(warehouse.spark.sql(query))

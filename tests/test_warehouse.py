import json
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lotwise.sources import warehouse as warehouse_module
from lotwise.sources.storage import (
    Location,
    materialize,
    materialize_with_cleanup,
    shared_folder,
)
from lotwise.sources.warehouse import COMPLETE_MARKER, MAX_UPSERTS, Warehouse
from tests.support import assert_same_rows, make_df, collect_rows

COLUMNS = "key string, value bigint"


def test_failed_write_preserves_previous_version(spark, warehouse):
    table = warehouse.table("core/sample")
    table.replace(make_df(spark, COLUMNS, [("a", 1)]))
    key = F.when(F.col("id") == 7, F.raise_error("stop")).otherwise("b")
    failing_df = spark.range(8, numPartitions=4).select(
        key.alias("key"), F.col("id").alias("value")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)

    assert_same_rows(warehouse.table("core/sample").read(), [("a", 1)])
    assert_same_rows(
        table.replace(table.read().withColumn("value", F.col("value") + 1)), [("a", 2)]
    )
    assert len(table.superseded()) == 1


def test_upserts_replace_by_key_and_are_compacted(spark, warehouse):
    table = warehouse.table("core/sample")
    expected = {}
    for step in range(MAX_UPSERTS + 3):
        rows = {"always": step, f"own {step}": step, f"alternate {step % 2}": step}
        table.upsert(make_df(spark, COLUMNS, rows.items()), ["key"])
        expected |= rows

    assert_same_rows(warehouse.table("core/sample").read(), expected.items())
    assert len(table.folders()) == 2


def test_batch_replay_is_idempotent(spark, warehouse):
    table = warehouse.table("live/sample")
    for batch_id in (0, 1, 1):
        table.append(make_df(spark, COLUMNS, [("a", batch_id)]), batch_id)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_prepared_files_distinguish_null_from_empty_string(
    spark, warehouse, output, file_format
):
    rows = [("007", None), ("", 1), (None, 2)]
    assert_same_rows(
        warehouse.prepared("sample", COLUMNS, file_format).replace(
            make_df(spark, COLUMNS, rows)
        ),
        rows,
    )

    lines = [
        line
        for path in output.rglob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert [list(json.loads(line)) for line in lines] == (
        [["key", "value"]] * 3 if file_format == "json" else []
    )


def test_missing_table_raises_unless_schema_is_declared(warehouse):
    assert warehouse.table("core/none", schema=COLUMNS).read().count() == 0
    with pytest.raises(FileNotFoundError):
        warehouse.table("core/none").read()


def test_rejects_empty_output_location(spark):
    with pytest.raises(ValueError, match="output location"):
        Warehouse(spark, "")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_appends_are_compacted_and_replays_are_still_skipped(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_APPENDS", 2)
    table = warehouse.table("live/sample")
    for batch_id in (0, 1, 2, 2, 3):
        table.append(make_df(spark, COLUMNS, [("a", batch_id)]), batch_id)
    assert len(table.folders()) == 2
    assert_same_rows(table.read(), [("a", batch_id) for batch_id in range(4)])


def test_reads_and_writes_skip_superseded_versions(
    spark, warehouse, output, monkeypatch
):
    for version in range(1, 301):
        version_dir = output / f"live/sample/{version:08d}.replace.{version}.00000000"
        version_dir.mkdir(parents=True)
        (version_dir / COMPLETE_MARKER).touch()
    table = warehouse.table("live/sample")
    checked_uris = set()
    original_exists = Location.exists

    def spy_exists(location: Location) -> bool:
        checked_uris.add(location.uri())
        return original_exists(location)

    monkeypatch.setattr(Location, "exists", spy_exists)
    for value in (1, 2):
        table.replace(make_df(spark, COLUMNS, [("a", value)]), batch=301)
    assert_same_rows(table.read(), [("a", 1)])
    assert len(checked_uris) == 2
    assert len(table.superseded()) == 300


def test_cleanup_removes_only_intermediate_scratch_tables(spark, tmp_path):
    existing_df = materialize(spark.range(2))
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(existing_df))
        return intermediate_dfs[0]

    assert (
        collect_rows(materialize_with_cleanup(build).sort("id"))
        == collect_rows(existing_df.sort("id"))
        == [(0,), (1,)]
    )
    assert not any(
        Location(spark, path).exists() for path in intermediate_dfs[0].inputFiles()
    )
    Location(spark, str(tmp_path)).discard()
    assert tmp_path.exists()


def test_rejects_local_output_dir_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse_module, "shared_folder", lambda _: "hdfs:///scratch")
    with pytest.raises(ValueError, match="share no local folders"):
        Warehouse(spark, str(tmp_path))

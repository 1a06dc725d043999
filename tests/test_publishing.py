import json
import random
import re
import threading
from collections import defaultdict
from itertools import chain
from unittest.mock import Mock
from urllib.parse import unquote

import pytest
from pyspark import TaskContext

from lotwise.operators.assessments import explode_history_pages
from lotwise.plans import history, maps, release, sql_terms
from lotwise.sources import assets
from lotwise.sources.assets import AssetFolder, safe_file_name
from tests.awkward_tables import geojson
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    evaluate,
    collect_rows,
    table,
    write_inputs,
)


def assessment(property_id: str, year: int, market_value: float) -> dict:
    return {
        "property_id": property_id,
        "market_value": str(market_value),
        "assessment_date": f"{year}-03-01",
    }


def read_published_histories(output_dir) -> dict[str, list[tuple]]:
    return {
        unquote(path.name.removesuffix(".json")): [
            tuple(entry.values()) for entry in json.loads(path.read_text())
        ]
        for path in (output_dir / "public/property_history").iterdir()
    }


def test_interrupted_write_preserves_existing_file(warehouse, output):
    def failing_chunks():
        yield b"half"
        raise OSError("stop")

    warehouse.public.writer()("a/b.json", [b"old"])
    with pytest.raises(OSError, match="stop"):
        warehouse.public.writer()("a/b.json", failing_chunks())
    assert [path.read_text() for path in (output / "public/a").iterdir()] == ["old"]


def test_distinct_ids_get_unique_safe_file_names(spark):
    ids = [
        "011",
        "011 ",
        " 011",
        "011+",
        "011%20",
        "../x",
        "..",
        "_x",
        "a*",
        "é",
        "a\\b:c",
        "é" * 300,
        "é" * 301,
    ]
    file_names = evaluate(spark, safe_file_name, ids)

    assert file_names[0] == "011"
    assert len(set(file_names)) == len(ids)
    assert all(re.fullmatch(r"[A-Za-z0-9%~-]{1,200}", name) for name in file_names)


def test_history_files_match_export_result(spark, data_dir, output):
    expected_histories = defaultdict(list)
    for property_id, _, year, value in sorted(
        collect_rows(history.export_property_history(spark, data_dir, str(output)))
    ):
        expected_histories[property_id].append((year, value))
    assert read_published_histories(output) == expected_histories


def test_writer_sets_content_type_and_encoding_metadata(monkeypatch, tmp_path):
    mock_fs = Mock(wraps=assets.fs.LocalFileSystem())
    monkeypatch.setattr(assets, "_file_system", lambda uri: (mock_fs, uri))
    for name in ("12/1/2.pbf", "1.json"):
        AssetFolder(str(tmp_path), str(tmp_path / "staging")).writer()(
            name, [b"content"]
        )

    assert [
        call.kwargs["metadata"] for call in mock_fs.open_output_stream.call_args_list
    ] == [
        {
            "Content-Type": "application/vnd.mapbox-vector-tile",
            "Content-Encoding": "gzip",
        },
        {"Content-Type": "application/json"},
    ]


def test_release_writes_tiles_and_histories_concurrently_and_requires_both(
    spark, tmp_path, output, monkeypatch
):
    start_barrier = threading.Barrier(2, timeout=120)
    original_write_pyramid = release.write_pyramid

    def failing_write_histories(*_):
        start_barrier.wait()
        raise OSError("stopped on purpose")

    def write_pyramid_after_barrier(*args):
        start_barrier.wait()
        return original_write_pyramid(*args)

    monkeypatch.setattr(release, "write_histories", failing_write_histories)
    monkeypatch.setattr(release, "write_pyramid", write_pyramid_after_barrier)
    with pytest.raises(OSError, match="on purpose"):
        release.publish_release(spark, write_inputs(tmp_path / "inputs"), str(output))
    assert not (output / "public/releases/current.json").exists()


def test_exported_features_match_map_pairs_with_geometry(spark, data_dir, output):
    columns = (
        "property_id, predicted_value, predicted_at::VARCHAR, market_value, outline"
    )
    reference_sql = (
        f"SELECT {columns} FROM {sql_terms.MAP_PAIRS} WHERE outline IS NOT NULL"
    )
    reference_rows = connect_duckdb(data_dir).sql(reference_sql).fetchall()
    expected = [
        (
            *attributes,
            geojson(shape)["type"],
            sum(map(len, chain(*shape))),
            geojson(shape)["coordinates"],
        )
        for *attributes, shape in reference_rows
    ]

    actual = collect_rows(maps.export_property_tile_info(spark, data_dir, str(output)))
    assert_same_rows(
        [(*row[:-1], json.loads(row[-1])["coordinates"]) for row in actual], expected
    )
    assert sum(
        len(json.loads(path.read_text())["features"])
        for path in output.rglob("*.geojson")
    ) == len(reference_rows)


@pytest.mark.parametrize(
    "job",
    [
        history.export_property_history,
        maps.export_property_tile_info,
        maps.generate_map_tiles,
    ],
)
def test_task_retries_after_partial_writes_produce_identical_files(
    spark, small_data_dir, tmp_path, monkeypatch, job
):
    original_writer = AssetFolder.writer

    def flaky_writer(folder: AssetFolder):
        def truncate_and_fail(chunks):
            yield next(iter(chunks))[:5]
            raise OSError("stopped on purpose")

        write = original_writer(folder)
        task_context = TaskContext.get()
        return (
            write
            if not task_context or task_context.attemptNumber()
            else lambda name, chunks: write(name, truncate_and_fail(chunks))
        )

    def read_file_contents(output_dir) -> list[bytes]:
        files = (
            path
            for path in output_dir.rglob("*")
            if path.suffix in (".json", ".geojson", ".pbf")
        )
        return sorted(
            path.read_bytes() for path in files if path.name != "current.json"
        )

    baseline_rows = collect_rows(job(spark, small_data_dir, str(tmp_path / "calm")))
    monkeypatch.setattr(AssetFolder, "writer", flaky_writer)
    assert_same_rows(
        job(spark, small_data_dir, str(tmp_path / "retried")), baseline_rows
    )
    assert read_file_contents(tmp_path / "retried") == read_file_contents(
        tmp_path / "calm"
    )
    assert any((tmp_path / "retried").rglob("draft"))

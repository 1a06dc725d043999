"""Tests for preparing, loading and merging deliveries. All malformed files are synthetic test data."""

import csv
import io
import json
import re

import pyarrow.parquet as pq
import pytest

from lotwise.plans import deliveries, extracts
from lotwise.sources.tables import read_table
from tests.awkward_tables import EdgeCaseGenerator, geojson
from tests.support import assert_matches_sql, assert_same_rows, write_inputs


def extract_numbers(text: str | None) -> list[float] | None:
    return text and [
        float(number) for number in re.findall(r"-?[0-9][0-9.eE+-]*", text)
    ]


def read_raw_files(data_dir: str, dataset: str) -> list[dict]:
    return [
        file
        for file in pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist()
        if file["dataset"] == dataset
    ]


@pytest.mark.parametrize(
    "job", [deliveries.upsert_property_roll, deliveries.merge_assessment_deliveries]
)
def test_merges_are_independent_of_file_order_and_batching(
    spark, warehouse, tmp_path, job
):
    input_tables = EdgeCaseGenerator(12).tables()
    files = [
        file | {"file_id": file_id}
        for file_id, file in enumerate(input_tables.pop("raw_files"))
    ]
    for batch_id, batch in enumerate([files[20:], files[:25]]):
        merged_df = job(
            spark,
            write_inputs(tmp_path / str(batch_id), raw_files=batch, **input_tables),
            warehouse.root,
        )
    assert_matches_sql(
        merged_df,
        job.__name__,
        write_inputs(tmp_path / "all", raw_files=files, **input_tables),
    )


def test_rejected_assessments_are_quarantined_once_with_their_reason(
    spark, warehouse, tmp_path
):
    invalid_records = {
        "unsound": "1,5",
        "no_account": ",5,2024-01-01",
        "no_date": "1,5,2024",
        "no_value": "1,0,2024-01-01",
    }
    lines = [
        "parcel_number,market_value,assessment_date",
        *invalid_records.values(),
        "1,5,2024-01-01",
    ]
    input_dir = write_inputs(
        tmp_path, raw_files=[{"dataset": "assessments", "body": "\n".join(lines)}]
    )
    for _ in range(2):
        merged_df = deliveries.merge_assessment_deliveries(
            spark, input_dir, warehouse.root
        )

    assert_same_rows(merged_df, [(2024, "1", 5.0, "inserted")])
    rejected_df = warehouse.table("quarantine/assessment_deliveries").read()
    assert_same_rows(rejected_df.select("reason", "record"), invalid_records.items())


def test_extracts_are_imported_as_input_tables(spark, tmp_path):
    geometry = geojson([[[[0, 0], [1, 0], [1, 1], [0, 0]]]])
    features = [
        {"properties": {"BRT_ID": brt_id}, "geometry": geometry}
        for brt_id in ("002", "001")
    ]
    (tmp_path / "map.geojson").write_text(json.dumps({"features": features}))
    (tmp_path / "rows.csv").write_text("Parcel_Number,extra,market_value\n001,x,\n")
    csv_path, geojson_path, tables_dir = (
        str(tmp_path / name) for name in ("rows.csv", "map.geojson", "tables")
    )

    extracts.import_roll(spark, csv_path, tables_dir)
    extracts.import_assessments(spark, csv_path, tables_dir)
    extracts.import_parcels(spark, geojson_path, tables_dir)
    extracts.import_boundaries(
        spark, {"census": geojson_path, "zipcode": geojson_path}, tables_dir
    )

    def read_non_null_fields(table_name: str) -> list[dict]:
        rows = read_table(spark, tables_dir, table_name).toArrow().to_pylist()
        return [
            {column: value for column, value in row.items() if value is not None}
            for row in rows
        ]

    assert read_non_null_fields("property_roll") == [
        {"parcel_number": "001", "market_value": ""}
    ]
    assert [list(row) for row in read_non_null_fields("assessments")] == [
        ["property_id", "market_value", "received_at"]
    ]
    assert {
        "brt_id": "001",
        "geog": "POLYGON ((0 0,1 0,1 1,0 0))",
    } in read_non_null_fields("parcels")
    boundaries = sorted(
        read_non_null_fields("boundaries"), key=lambda boundary: boundary["boundary_id"]
    )
    assert [
        json.loads(boundary["attributes"])["BRT_ID"] for boundary in boundaries
    ] == ["002", "001"] * 2

import json
import time

import pytest
from lotwise.plans.named_transforms import run_named_transform, run_transform
from tests.support import make_df, collect_rows


def fail(*_):
    raise OSError("stopped on purpose")


def test_transform_reads_warehouse_tables_as_views(spark, warehouse):
    source_table = warehouse.table("core/values")
    for value in (1, 2):
        source_table.upsert(
            make_df(spark, "key string, value bigint", [("a", value)]), ["key"]
        )
    text = "-- replaces: derived/total\n-- reads: core/values\nSELECT '${label}' AS a, sum(value) AS b FROM core_values"
    assert collect_rows(run_transform(text, {"label": "all"}, warehouse)) == [
        ("all", 2)
    ]


def test_rejects_path_traversal_in_transform_name(spark, small_data_dir, output):
    result = run_named_transform(
        spark, small_data_dir, str(output), ["../transforms/tax_year_bins"]
    )
    assert collect_rows(result) == [("../transforms/tax_year_bins", "not_found", None)]
    assert not output.exists()


@pytest.mark.parametrize(
    ("text", "value", "complaint"),
    [
        (
            "-- replaces: derived/x\nSELECT '${other}' AS a",
            "b",
            "unknown settings: other",
        ),
        (
            "-- replaces: derived/x\nSELECT '${env:HOME}' AS a",
            "b",
            "unknown settings: env:HOME",
        ),
        (
            "-- replaces: derived/x\nSELECT '${bucket_name}' AS a",
            "b' --",
            "must not hold quotes",
        ),
        ("-- replaces: core/x\nSELECT 1 AS a", "b", "must start with"),
    ],
)
def test_rejects_unsafe_transforms(warehouse, output, text, value, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_transform(text, {"bucket_name": value}, warehouse)
    assert not output.exists()

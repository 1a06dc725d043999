"""Test that publishing avoids unnecessary per-row and per-file work."""

import json
import os
from unittest.mock import Mock

import pytest

from lotwise.operators.assessments import latest
from lotwise.operators.ingest import core_assessments
from lotwise.sources.assets import AssetFolder
from lotwise.sources.storage import materialize
from lotwise.sources.tables import read_table
from tests.support import assert_same_rows, executed_plan, collect_rows, table


@pytest.mark.parametrize("summarise", [latest])
def test_core_table_numeric_columns_are_not_reparsed(spark, awkward_dir, summarise):
    assessments_df = read_table(spark, awkward_dir, "assessments")
    summary_df = summarise(materialize(core_assessments(assessments_df)))
    assert_same_rows(summary_df, collect_rows(summarise(assessments_df)))
    assert "RLIKE" not in executed_plan(summary_df)


@pytest.mark.parametrize("has_links", [True, False])
def test_local_writer_falls_back_to_rename_only_when_hard_link_fails(
    tmp_path, monkeypatch, has_links
):
    monkeypatch.setattr(os, "replace", mock_replace := Mock(wraps=os.replace))
    if not has_links:
        monkeypatch.setattr(os, "link", Mock(side_effect=PermissionError))
    write = AssetFolder(f"file:{tmp_path}/public", f"file:{tmp_path}/staging").writer()

    assert [
        write("a", [b"old"]),
        write("b", [b"ot", b"", b"her"]),
        write("a", [b"new"]),
    ] == [3, 5, 3]
    assert {
        path.name: path.read_text() for path in tmp_path.rglob("*") if path.is_file()
    } == {"a": "new", "b": "other"}
    assert mock_replace.call_count == (1 if has_links else 3)

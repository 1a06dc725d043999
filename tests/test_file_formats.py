"""Tests for CSV and GeoJSON handling. All malformed files are synthetic test data."""

import csv
import io
import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import strategies as st
from lotwise.sources.tables import read_landed_files
from tests.support import collect_rows, table

POINT = {"type": "Point", "coordinates": [1, 2]}


csv_pieces = st.lists(
    st.sampled_from(["x", "é", " ", "\\", ",", ",", '"', '""', "\n", "\r\n"]),
    max_size=25,
)


def test_landed_files_are_read_as_raw_files_rows(spark, tmp_path):
    landed_path = tmp_path / "assessments/week 1.csv"
    landed_path.parent.mkdir()
    landed_path.write_bytes("owner\r\nPeña".encode())
    os.utime(landed_path, (86_400, 86_400))
    files_df = read_landed_files(spark, str(tmp_path))

    assert files_df.dtypes == table(spark, "raw_files", []).dtypes
    assert collect_rows(files_df)[0][1:] == (
        "assessments",
        "assessments/week 1.csv",
        datetime(1970, 1, 2),
        "owner\r\nPeña",
    )

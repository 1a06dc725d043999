"""Streams reach the same table whatever the batches, and when they are stopped between storing and committing."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotwise.sources.warehouse import MAX_UPSERTS, Table
from lotwise.streaming import assessments, deliveries
from tests.awkward_tables import EdgeCaseGenerator
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_input_table,
    collect_rows,
    get_reference_sql,
    write_inputs,
)

STREAMS = [(getattr(assessments, name), "assessments") for name in assessments.__all__]
STREAMS += [(getattr(deliveries, name), "raw_files") for name in deliveries.__all__]


@pytest.mark.parametrize(("job", "feed"), STREAMS)
def test_a_stream_resumes_without_losing_or_repeating_input(
    spark, tmp_path, output, monkeypatch, job, feed
):
    town = EdgeCaseGenerator(17).tables()
    whole = write_inputs(tmp_path / "whole", **town)
    arriving = tmp_path / "arriving"
    (arriving / f"{feed}.parquet").mkdir(parents=True)
    for name in town.keys() - {feed}:
        pq.write_table(make_input_table(name, town[name]), arriving / f"{name}.parquet")
    rows = make_input_table(feed, town[feed])

    def arrive(part: int) -> None:
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))),
            arriving / f"{feed}.parquet/{part}.parquet",
        )

    write = Table._write

    def write_and_stop(table: Table, content, kind: str, batch: int | None) -> None:
        write(table, content, kind, batch)
        if batch == 1 and "/live/" in table.path:
            raise OSError("stopped on purpose")

    arrive(2)
    arrive(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(Table, "_write", write_and_stop)
        job(spark, str(arriving), str(output), files_per_batch=1)
    arrive(1)
    resumed = job(spark, str(arriving), str(output), files_per_batch=1)

    assert resumed.count() > 0
    if get_reference_sql(job.__name__):
        assert_matches_sql(resumed, job.__name__, whole)
    else:
        assert_same_rows(resumed, collect_rows(job(spark, whole)))


def test_a_streamed_table_stays_right_when_its_upserts_are_compacted(
    spark, tmp_path, warehouse
):
    feed = EdgeCaseGenerator(19).tables()["assessments"]
    batches = MAX_UPSERTS + 3
    folder = tmp_path / "arriving/assessments.parquet"
    folder.mkdir(parents=True)
    for part in range(batches):
        pq.write_table(
            make_input_table("assessments", feed[part::batches]),
            folder / f"{part}.parquet",
        )

    latest = assessments.stream_latest_assessment(
        spark, str(folder.parent), warehouse.root, files_per_batch=1
    )
    assert_matches_sql(
        latest,
        "stream_latest_assessment",
        write_inputs(tmp_path / "whole", assessments=feed),
    )
    assert len(warehouse.table("live/latest_assessments").folders()) == 2

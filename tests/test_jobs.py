"""Every job runs on sample, awkward and empty tables, has a plan that scales, and agrees with its SQL."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from lotwise.jobs import JOBS
from tests.support import (
    assert_same_table,
    connect_duckdb,
    executed_plan,
    get_reference_sql,
    write_inputs,
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# SQL cannot list these jobs' fixed rows without any input; their own tests cover that.
SKIP_SQL_WHEN_EMPTY = {"roll_column_profile", "feature_correlations"}
# Without input, a job that has no SQL returns no rows, or these fixed ones.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_properties": 1,
    "compare_feature_sets": 6,
    "evaluate_model": 2,
    "price_model_terms": 5,
    "publish_release": 2,
}

CASES = [("sample", name) for name in JOBS if get_reference_sql(name)]
CASES += [(tables, name) for tables in ("awkward", "empty") for name in JOBS]


class Outcome(NamedTuple):
    rows: pa.Table
    plan: str


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def outcomes(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """The selected cases, run a few at a time: on such small tables one job leaves most cores idle."""
    frame_class = type(spark.range(0))
    written = threading.local()
    writer_of = frame_class.write.fget

    def recording_writer(rows):
        """What a job stores is planned too, and its result is often just a scan of that."""
        getattr(written, "plans", []).append(executed_plan(rows))
        return writer_of(rows)

    def run(tables: str, name: str) -> Outcome:
        written.plans = []
        result = JOBS[name](spark, folders[tables])
        return Outcome(
            result.toArrow(), "".join([*written.plans, executed_plan(result)])
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == test_job.__name__
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frame_class, "write", property(recording_writer))
        yield {
            (case["tables"], case["name"]): pool.submit(run, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job(outcomes, folders, tables, name):
    outcome = outcomes[tables, name].result()

    assert [step for step in UNSCALABLE_OPERATORS if step in outcome.plan] == []
    if get_reference_sql(name) and not (
        tables == "empty" and name in SKIP_SQL_WHEN_EMPTY
    ):
        assert_same_table(
            outcome.rows,
            connect_duckdb(folders[tables])
            .sql(get_reference_sql(name))
            .to_arrow_table(),
        )
    elif tables == "empty" and not get_reference_sql(name):
        assert len(outcome.rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

"""Test that joins distribute a hot account (a third of all rows) across tasks without auto-broadcast or AQE."""

import pytest
from pyspark.sql import functions as F

from lotwise.jobs import JOBS
from lotwise.operators import grouping
from lotwise.operators.grouping import HotKeys
from lotwise.plans import deliveries
from tests.support import assert_matches_sql, configured, write_inputs

NO_BROADCAST_OR_AQE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    accounts = ["hot" if i % 3 == 0 else str(i) for i in range(1500)]
    sale_fields = {"sale_date": "2025-12-01", "sale_price": "90000"}
    return write_inputs(
        tmp_path_factory.mktemp("skewed"),
        assessments=[
            {
                "property_id": key,
                "market_value": str(value),
                "assessment_date": "2025-11-01",
            }
            for value, key in enumerate(accounts, 1)
        ],
        value_estimates=[
            {"property_id": key, "predicted_value": 9.0 * value}
            for value, key in enumerate(accounts, 1)
        ],
        property_roll=[
            sale_fields | {"parcel_number": key} for key in sorted(set(accounts))
        ],
        map_requests=[{"kind": "detail", "parcel_number": key} for key in accounts],
    )


@pytest.mark.parametrize(
    "name",
    [
        "lookup_history",
        "assessment_at_sale",
        "stream_value_alerts",
        "review_gaps",
        "lookup_properties",
    ],
)
def test_hot_account_join_is_distributed_across_tasks(
    spark, skewed_dir, monkeypatch, name
):
    original_lookup = HotKeys.lookup
    task_row_counts = []

    def lookup_spy(hot_keys: HotKeys, *args):
        joined_df = original_lookup(hot_keys, *args)
        hot_rows_df = joined_df.select(
            F.spark_partition_id().alias("task"), *hot_keys.keys
        ).filter(F.col(*hot_keys.keys) == "hot")
        task_row_counts.extend(
            row["count"] for row in hot_rows_df.groupBy("task").count().collect()
        )
        return joined_df

    monkeypatch.setattr(grouping, "GROUP_LIMIT", 5)
    monkeypatch.setattr(HotKeys, "lookup", lookup_spy)
    with configured(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        assert_matches_sql(JOBS[name](spark, skewed_dir), name, skewed_dir)
    assert sum(task_row_counts) == 500
    assert max(task_row_counts) < 170


def test_rebuild_stale_tiles_joins_one_assessment_for_hot_account(
    spark, skewed_dir, monkeypatch
):
    joined_values = []

    def lookup_spy(df, *args):
        if "market_value" in df.columns:
            joined_values.extend(
                row.market_value for row in df.filter("property_id = 'hot'").collect()
            )
        return grouping.lookup(df, *args)

    monkeypatch.setattr(deliveries, "lookup", lookup_spy)
    deliveries.rebuild_stale_tiles(spark, skewed_dir)
    assert joined_values == ["1498"]

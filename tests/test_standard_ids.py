from lotwise.plans.audits import standardize_property_ids
from lotwise.sources import storage
from tests.support import assert_matches_sql, executed_plan, write_inputs


def test_roll_over_row_limit_is_not_broadcast_despite_small_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 100)
    inputs = write_inputs(
        tmp_path,
        property_roll=[{"parcel_number": str(number)} for number in range(200)],
        assessments=[
            {"property_id": key} for key in ("00-7", "00-7", "999", "TMP7", "", None)
        ],
    )
    result = standardize_property_ids(spark, inputs)
    assert_matches_sql(result, "standardize_property_ids", inputs)
    assert "BroadcastHashJoin" not in executed_plan(result)

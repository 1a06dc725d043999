"""DuckDB reference queries for the delivery jobs."""

from lotwise.plans.sql_terms import (
    ACCOUNTS,
    DELIVERED_ASSESSMENTS,
    DELIVERED_PARCELS,
    PARCELS,
    VALID_RECORDS,
    YEARLY_ASSESSMENTS,
    field,
    covering_tiles,
    yearly_assessments,
)

_OUTPUT_COLUMNS = "objectid, location, zip_code, owner_1, market_value, sale_price, sale_date, garage_spaces"
_TRACKED_COLUMNS = "owner_1, market_value, sale_price, sale_date, category_code, total_livable_area, interior_condition"


def _record_versions(columns: str) -> str:
    return f"""(
        SELECT {field("parcel_number")} AS property_id, landed_at, file_id, record_no,
            {", ".join(f"{field(name)} AS {name}" for name in columns.split(", "))}
        FROM {VALID_RECORDS} WHERE dataset = 'properties' AND property_id <> ''
        UNION ALL BY NAME SELECT property_id, {columns} FROM {ACCOUNTS}
    )"""


UPSERT_PROPERTY_ROLL = f"""
SELECT property_id,
    CASE
        WHEN file_id IS NULL THEN 'kept'
        WHEN property_id IN (SELECT parcel_number FROM property_roll) THEN 'replaced'
        ELSE 'inserted'
    END AS outcome,
    file_id, {_OUTPUT_COLUMNS}
FROM {_record_versions(_OUTPUT_COLUMNS)}
WINDOW newest_first AS (PARTITION BY property_id ORDER BY landed_at DESC NULLS LAST, file_id DESC, record_no DESC)
QUALIFY row_number() OVER newest_first = 1
"""

MERGE_ASSESSMENT_DELIVERIES = f"""
SELECT merged.*,
    CASE
        WHEN earlier.assessed_value IS NULL THEN 'inserted'
        WHEN earlier.assessed_value <> merged.assessed_value THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM {yearly_assessments(f"(FROM assessments UNION ALL BY NAME FROM {DELIVERED_ASSESSMENTS})")} merged
LEFT JOIN {YEARLY_ASSESSMENTS} earlier USING (tax_year, property_id)
"""

ROLL_CHANGE_LOG = f"""
SELECT file_id, record_no, field_name, property_id,
    lag(coalesce(value, '')) OVER history AS old_value, coalesce(value, '') AS new_value
FROM {_record_versions(_TRACKED_COLUMNS)} UNPIVOT INCLUDE NULLS (value FOR field_name IN ({_TRACKED_COLUMNS}))
WINDOW history AS (PARTITION BY property_id, field_name ORDER BY landed_at NULLS FIRST, file_id, record_no)
QUALIFY old_value <> new_value
"""

STALE_MAP_TILES = f"""
WITH delivered AS (SELECT parcel_id, outline FROM {DELIVERED_PARCELS}),
outlines AS (FROM delivered UNION ALL SELECT parcel_id, outline FROM {PARCELS} SEMI JOIN delivered USING (parcel_id))
SELECT z, x, y, count(DISTINCT parcel_id) AS parcel_count FROM {covering_tiles("outlines", "parcel_id")} GROUP BY ALL
"""

"""DuckDB reference query for the expected final state of the streaming parcel table."""

from lotwise.plans.sql_terms import DELIVERED_PARCELS, PARCELS, attribute, vertex_count

STREAM_PARCEL_DELIVERIES = f"""
SELECT parcel_id, file_id, count(file_id) OVER (PARTITION BY parcel_id) AS delivery_count,
    objectid, brt_id, address, owner1, {vertex_count("outline")} AS vertex_count
FROM (
    SELECT parcel_id, landed_at, file_id, feature_no, outline, {attribute("objectid")} AS objectid,
        {attribute("brt_id")} AS brt_id, {attribute("address")} AS address, {attribute("owner1")} AS owner1
    FROM {DELIVERED_PARCELS}
    UNION ALL BY NAME FROM {PARCELS} WHERE parcel_id <> ''
)
QUALIFY row_number() OVER (
    PARTITION BY parcel_id ORDER BY landed_at DESC NULLS LAST, file_id DESC, feature_no DESC, objectid DESC
) = 1
"""

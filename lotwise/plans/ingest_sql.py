"""DuckDB reference queries for the ingestion jobs."""

from lotwise.plans.sql_terms import (
    DELIVERED_ASSESSMENTS,
    PARCELS,
    bounds,
    typed,
    vertex_count,
)

LOAD_PARCELS = f"""
SELECT parcel_id AS property_id, * EXCLUDE (geog, outline),
    CASE WHEN outline IS NOT NULL THEN if(geog LIKE '%MULTI%', 'MultiPolygon', 'Polygon') END AS geometry_type,
    len(flatten(outline)) AS ring_count, {vertex_count("outline")} AS vertex_count, {bounds("outline")}
FROM {PARCELS}
"""

INGEST_ASSESSMENTS = f"""
SELECT file_id, record_no, property_id, market_value, market_value_date, assessment_date,
    value AS assessed_value, tax_year
FROM {typed(DELIVERED_ASSESSMENTS)}
"""

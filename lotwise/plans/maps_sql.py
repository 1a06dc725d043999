"""DuckDB reference queries for the map jobs."""

from lotwise.plans.sql_terms import (
    ESTIMATES,
    MAX_PREDICTIONS,
    OUTLINED_PARCELS,
    YEARLY_ASSESSMENTS,
    covering_tiles,
)

PROPERTY_TILE_TABLE = f"""
WITH yearly AS {YEARLY_ASSESSMENTS}
SELECT objectid, e.property_id, address, geog,
    predicted AS current_assessed_value, assessed_value AS tax_year_assessed_value
FROM {OUTLINED_PARCELS}
JOIN {MAX_PREDICTIONS} e ON e.property_id = brt_id
LEFT JOIN (FROM yearly WHERE tax_year = (SELECT max(tax_year) FROM yearly)) y ON y.property_id = brt_id
"""

ASSIGN_TILES = f"SELECT * FROM {covering_tiles(OUTLINED_PARCELS, 'objectid')}"

VALUE_CLASSES = f"""
SELECT property_id, predicted_value,
    CASE
        WHEN coalesce(trunc(predicted), 0) <= 0 THEN 0
        WHEN predicted < 50000 THEN 1 WHEN predicted < 100000 THEN 2 WHEN predicted < 200000 THEN 3
        WHEN predicted < 350000 THEN 4 WHEN predicted < 600000 THEN 5 ELSE 6
    END AS value_class,
    ['#aaaaaa', '#ffffb2', '#fecc5c', '#fd8d3c', '#f03b20', '#bd0026', '#67001f'][value_class + 1] AS color
FROM {ESTIMATES}
"""

FIT_VALUE_BREAKS = f"""
WITH RECURSIVE sample AS (SELECT coalesce(list(predicted), []) AS amounts FROM {ESTIMATES} WHERE predicted >= 1),
steps AS (
    SELECT 0 AS step, [0, 50000, 100000, 200000, 350000, 600000, 1e300]::DOUBLE[] AS edges
    UNION ALL
    SELECT step + 1, [coalesce(exp((centres[i - 1] + centres[i]) / 2), edges[i]) FOR i IN range(1, 8)]
    FROM (
        SELECT step, edges,
            [list_avg([ln(v) FOR v IN amounts IF v >= edges[c] AND v < edges[c + 1]]) FOR c IN range(1, 7)] AS centres
        FROM steps, sample WHERE step < 20
    )
)
SELECT c::INT AS value_class, nullif(edges[c], 0) AS lower_bound, nullif(edges[c + 1], 1e300) AS upper_bound,
    len([v FOR v IN amounts IF v >= edges[c] AND v < edges[c + 1]]) AS property_count
FROM steps, sample, range(1, 7) classes(c) WHERE step = 20
"""

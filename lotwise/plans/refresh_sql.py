"""DuckDB reference query for the weekly refresh's record counts."""

from lotwise.plans.sql_terms import HOMES, OBSERVATIONS, PARCELS, TYPED_ASSESSMENTS

WEEKLY_REFRESH = f"""
WITH valued AS (FROM {TYPED_ASSESSMENTS} WHERE value > 0), homes AS {HOMES}
SELECT 'core_properties' AS output_name, count(*) AS record_count FROM property_roll
UNION ALL SELECT 'core_assessments', count(*) FROM assessments
UNION ALL SELECT 'core_parcels', count(*) FROM parcels
UNION ALL SELECT 'current_assessments', count(*) FROM homes
UNION ALL SELECT 'prediction_chart', count(*) FROM homes
UNION ALL SELECT 'tax_year_bins', count(*) FROM valued
UNION ALL SELECT 'tax_year_chart', count(*) FROM valued WHERE tax_year = (SELECT max(tax_year) FROM valued)
UNION ALL SELECT 'property_history', count(DISTINCT property_id) FROM {OBSERVATIONS}
UNION ALL SELECT 'property_tile_info', count(*)
FROM homes JOIN {PARCELS} ON brt_id = parcel_number
WHERE brt_id <> '' AND outline IS NOT NULL AND brt_id IN (SELECT property_id FROM assessments)
"""

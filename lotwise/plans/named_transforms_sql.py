"""DuckDB reference query for the stored transforms' run report."""

from lotwise.plans import charts_sql

RUN_NAMED_TRANSFORM = f"""
SELECT 'tax_year_bins' AS transform_name, 'ok' AS status, count(*) AS row_count
FROM ({charts_sql.TAX_YEAR_ASSESSMENT_BINS})
UNION ALL SELECT 'prediction_bins', 'ok', count(*) FROM ({charts_sql.CURRENT_ASSESSMENT_BINS})
"""

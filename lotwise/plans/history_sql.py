"""DuckDB reference queries for the assessment history jobs."""

from lotwise.plans.sql_terms import LATEST_ASSESSMENTS, OBSERVATIONS, YEARLY_ASSESSMENTS

TAX_YEAR_ASSESSMENTS = f"SELECT * FROM {YEARLY_ASSESSMENTS}"

LATEST_ASSESSMENT = (
    f"SELECT property_id, market_value, market_value_date FROM {LATEST_ASSESSMENTS}"
)

YEAR_OVER_YEAR_CHANGES = f"""
SELECT later.property_id, later.tax_year, later.assessed_value,
    earlier.tax_year AS previous_year, earlier.assessed_value AS previous_value,
    later.assessed_value - previous_value AS delta, delta / previous_value * 100 AS pct
FROM {YEARLY_ASSESSMENTS} later
ASOF JOIN {YEARLY_ASSESSMENTS} earlier ON later.property_id = earlier.property_id AND later.tax_year > earlier.tax_year
"""

ASSESSMENT_OBSERVATIONS = f"SELECT * FROM {OBSERVATIONS}"

EXPORT_PROPERTY_HISTORY = f"""
SELECT property_id, row_number() OVER (PARTITION BY property_id ORDER BY year, market_value) AS seq, year, market_value
FROM {OBSERVATIONS}
"""

LOOKUP_HISTORY = f"""
SELECT parcel_number, coalesce(seq, 0) AS seq, year, market_value
FROM (SELECT DISTINCT parcel_number FROM map_requests WHERE kind = 'detail' AND parcel_number <> '')
LEFT JOIN ({EXPORT_PROPERTY_HISTORY}) ON property_id = parcel_number
"""

HEAVY_ACCOUNTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, property_id) AS seq, property_id,
    count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM assessments WHERE property_id <> ''
GROUP BY property_id
QUALIFY seq <= 10
"""

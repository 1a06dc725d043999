"""DuckDB reference queries for the expected final state of the streaming assessment tables."""

from lotwise.plans.sql_terms import (
    MAX_PREDICTIONS,
    LATEST_ASSESSMENTS,
    TYPED_ASSESSMENTS,
    bin_start,
    typed,
)

STREAM_TAX_YEAR_BINS = f"""
SELECT tax_year, {bin_start("value")} + 50000 AS upper_bound, {bin_start("value")} AS lower_bound,
    count(*) AS property_count
FROM {typed("(SELECT DISTINCT * EXCLUDE (received_at) FROM assessments)")} WHERE value > 0
GROUP BY ALL
"""

STREAM_LATEST_ASSESSMENT = f"""
SELECT property_id, l.market_value, l.market_value_date, count(*) AS row_count, max(received_at) AS last_received_at
FROM {LATEST_ASSESSMENTS} l JOIN assessments USING (property_id)
GROUP BY ALL
"""

STREAM_WEEKLY_INTAKE = f"""
SELECT date_trunc('week', received_at)::DATE AS week_start, count(*) AS row_count,
    count(*) FILTER (usable IS NOT TRUE) AS unusable_count,
    count(*) FILTER (usable AND received_at > assessed_at + INTERVAL 720 HOUR) AS late_count,
    coalesce(sum(value) FILTER (usable), 0) AS total_value
FROM (SELECT *, property_id <> '' AND value > 0 AND assessed_at IS NOT NULL AS usable FROM {TYPED_ASSESSMENTS})
GROUP BY ALL
"""

STREAM_VALUE_ALERTS = f"""
SELECT DISTINCT property_id, tax_year, value AS market_value, predicted AS predicted_value,
    (value - predicted) / predicted * 100 AS pct
FROM {TYPED_ASSESSMENTS} JOIN {MAX_PREDICTIONS} USING (property_id)
WHERE predicted > 0 AND value > 0 AND (value > 2 * predicted OR value < predicted / 2)
    AND tax_year >= (SELECT year(max(predicted_at)) FROM value_estimates)
"""

"""DuckDB reference queries for the dashboard jobs."""

from lotwise.plans.sql_terms import ESTIMATES, TYPED_ASSESSMENTS, bin_start

TAX_YEAR_ASSESSMENT_BINS = f"""
SELECT tax_year, lower_bound + 50000 AS upper_bound, lower_bound, count(*) AS property_count
FROM (SELECT tax_year, {bin_start("value")} AS lower_bound FROM {TYPED_ASSESSMENTS} WHERE value > 0)
GROUP BY ALL
"""

CURRENT_ASSESSMENT_BINS = f"""
SELECT lower_bound + 50000 AS upper_bound, lower_bound, count(*) AS property_count
FROM (SELECT {bin_start("predicted")} AS lower_bound FROM {ESTIMATES} WHERE predicted IS NOT NULL)
GROUP BY ALL
"""

_DATED_BINS = f"(FROM ({TAX_YEAR_ASSESSMENT_BINS}) WHERE tax_year IS NOT NULL)"
_MIDPOINT_MEAN = "floor(sum((lower_bound + 25000) * property_count) / sum(property_count) + 0.5)::BIGINT"

EXPORT_TAX_YEAR_CHART = f"""
WITH bins AS {_DATED_BINS}
SELECT row_number() OVER (ORDER BY lower_bound) AS seq, tax_year, lower_bound, upper_bound, property_count
FROM bins WHERE tax_year = (SELECT max(tax_year) FROM bins)
"""

EXPORT_PREDICTION_CHART = f"SELECT row_number() OVER (ORDER BY lower_bound) AS seq, * FROM ({CURRENT_ASSESSMENT_BINS})"

YEAR_COVERAGE = f"""
SELECT tax_year, row_number() OVER (ORDER BY tax_year) AS seq, sum(property_count)::BIGINT AS property_count,
    row_number() OVER (ORDER BY sum(property_count) DESC, tax_year) = 1 AS is_default
FROM {_DATED_BINS} WHERE tax_year NOT IN (2021, 2023)
GROUP BY tax_year
"""

CITY_DISTRIBUTION = f"""
WITH bins AS (SELECT *, least(8, floor(lower_bound / 125000) + 1) AS bucket FROM {_DATED_BINS}),
fullest AS (SELECT tax_year FROM bins GROUP BY tax_year ORDER BY sum(property_count) DESC, tax_year LIMIT 1)
SELECT bucket::INT AS bucket, tax_year, coalesce(sum(property_count), 0)::BIGINT AS cnt
FROM (SELECT tax_year, unnest(generate_series(1, 8)) AS bucket FROM fullest) LEFT JOIN bins USING (tax_year, bucket)
GROUP BY ALL
"""

ASSESSED_CHART_SERIES = f"""
SELECT tax_year, row_number() OVER (PARTITION BY tax_year ORDER BY bar) AS seq, bar AS lower_bound,
    CASE bar WHEN 1500000 THEN '≥$1.5M' WHEN 0 THEN '<$50K' ELSE '$' || (bar / 1000)::INT || 'K' END AS label,
    sum(property_count)::BIGINT AS property_count
FROM (SELECT *, least(lower_bound, 1500000) AS bar FROM {_DATED_BINS})
GROUP BY tax_year, bar
"""

PREDICTED_CHART_SERIES = f"""
SELECT row_number() OVER (ORDER BY bar) AS seq,
    CASE bar
        WHEN -1050000 THEN '≤-$1M' WHEN 1500000 THEN '≥$1.5M' WHEN 0 THEN '$0'
        ELSE if(bar < 0, '-$', '$') || abs(bar / 1000)::INT || 'K'
    END AS label,
    sum(property_count)::BIGINT AS property_count, bar < 0 AS is_negative
FROM (SELECT *, greatest(-1050000, least(lower_bound, 1500000)) AS bar FROM ({CURRENT_ASSESSMENT_BINS}))
GROUP BY bar
"""

OVERVIEW_KPIS = f"""
SELECT *, avg_assessed - avg_predicted AS avg_gap
FROM (
    SELECT tax_year, sum(property_count)::BIGINT AS property_count, {_MIDPOINT_MEAN} AS avg_assessed,
        (SELECT {_MIDPOINT_MEAN} FROM ({CURRENT_ASSESSMENT_BINS})) AS avg_predicted
    FROM {_DATED_BINS} GROUP BY tax_year
)
"""

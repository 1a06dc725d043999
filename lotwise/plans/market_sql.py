"""DuckDB reference queries for the market studies."""

from lotwise.plans.sql_terms import (
    ACCOUNTS,
    HOMES,
    SALES,
    TYPED_ASSESSMENTS,
    YEARLY_ASSESSMENTS,
    parse_utc_timestamp,
    number,
)

_RATIOS = f"""(
    SELECT DISTINCT objectid, zip_code, price, {number("market_value")} AS value, value / price AS ratio
    FROM {SALES} WHERE value > 0
)"""

ZIP_VALUE_TRENDS = f"""
WITH yearly AS {YEARLY_ASSESSMENTS}
SELECT zip_code, y.tax_year, count(*) AS property_count, sum(y.assessed_value) AS total_value,
    median(y.assessed_value) AS median_value, count(earlier.assessed_value) AS paired_count,
    median(y.assessed_value / earlier.assessed_value) AS median_growth
FROM yearly y JOIN {ACCOUNTS} USING (property_id)
LEFT JOIN yearly earlier ON earlier.property_id = y.property_id AND earlier.tax_year = y.tax_year - 1
WHERE zip_code <> '' GROUP BY ALL
"""

SALES_RATIO_STUDY = f"""
SELECT zip_code, count(*) AS sale_count, middle AS median_ratio, avg(ratio) AS mean_ratio,
    sum(value) / sum(price) AS weighted_ratio, 100 * avg(abs(ratio - middle)) / middle AS cod,
    mean_ratio / weighted_ratio AS prd
FROM (SELECT *, median(ratio) OVER (PARTITION BY zip_code) AS middle FROM {_RATIOS} WHERE zip_code <> '')
GROUP BY zip_code, middle
"""

RATIO_BY_PRICE_DECILE = f"""
SELECT decile, count(*) AS sale_count, min(price) AS min_price, max(price) AS max_price,
    median(ratio) AS median_ratio, avg((value > price)::INT) AS over_share
FROM (SELECT *, (10 * (rank() OVER (ORDER BY price) - 1) // count(*) OVER () + 1)::INT AS decile FROM {_RATIOS})
GROUP BY decile
"""

ASSESSMENT_AT_SALE = f"""
SELECT s.property_id, year(sold_at) AS sale_year, price AS sale_price, tax_year,
    value AS assessed_value, value / price AS ratio
FROM (SELECT property_id, {parse_utc_timestamp("sale_date")} AS sold_at, {number("sale_price")} AS price FROM {ACCOUNTS}) s
LEFT JOIN (FROM {TYPED_ASSESSMENTS} WHERE value > 0) a ON a.property_id = s.property_id AND assessed_at <= sold_at
WHERE sold_at IS NOT NULL AND price > 5000 AND price < 2000000
QUALIFY row_number() OVER (PARTITION BY s.property_id ORDER BY assessed_at DESC, value DESC) = 1
"""

TRIM_SALE_OUTLIERS = f"""
WITH RECURSIVE passes AS (
    SELECT zip_code, price / area AS unit_price, 0 AS pass
    FROM (SELECT DISTINCT objectid, zip_code, price, area FROM {SALES} WHERE zip_code <> '')
    UNION ALL
    SELECT zip_code, unit_price, pass + 1
    FROM (
        SELECT *, ln(unit_price) AS measure,
            abs(measure - avg(measure) OVER zip) - 3 * stddev_pop(measure) OVER zip > 1e-9 AS far
        FROM passes WINDOW zip AS (PARTITION BY zip_code)
    )
    QUALIFY bool_or(far) OVER (PARTITION BY zip_code) AND NOT far
)
SELECT zip_code, max(count(*)) OVER zip AS sale_count, count(*) AS kept_count, pass AS rounds,
    min(unit_price) AS min_price_sqft, max(unit_price) AS max_price_sqft
FROM passes GROUP BY zip_code, pass
WINDOW zip AS (PARTITION BY zip_code)
QUALIFY pass = max(pass) OVER zip
"""

TIME_ADJUST_SALES = f"""
WITH dated AS (
    SELECT DISTINCT objectid, parcel_number, zip_code, price, ln(price / area) AS level,
        date_diff('month', {parse_utc_timestamp("sale_date")}, DATE '2025-12-01')::INTEGER AS months_ago
    FROM {HOMES} WHERE price > 5000 AND price < 2000000 AND months_ago BETWEEN 0 AND 191
),
zips AS (
    SELECT zip_code, regr_slope(level, -months_ago) AS own FROM dated WHERE zip_code <> ''
    GROUP BY zip_code HAVING count(DISTINCT months_ago) >= 24
),
city AS (SELECT if(count(DISTINCT months_ago) > 1, regr_slope(level, -months_ago), 0) AS overall FROM dated)
SELECT objectid, parcel_number AS property_id, zip_code, price AS sale_price, months_ago,
    if(own IS NULL, 'city', 'zip') AS basis, coalesce(own, overall) AS monthly_trend,
    price * exp(monthly_trend * months_ago) AS adjusted_price
FROM dated LEFT JOIN zips USING (zip_code), city
"""

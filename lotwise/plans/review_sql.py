"""DuckDB reference queries for the review jobs."""

from lotwise.plans.sql_terms import (
    ACCOUNTS,
    ESTIMATES,
    HOMES,
    MAX_PREDICTIONS,
    LATEST_ASSESSMENTS,
    TYPED_ASSESSMENTS,
    leading_integer,
    with_coordinates,
    trim_whitespace,
)

REVIEW_GAPS = f"""
SELECT property_id, predicted_value, value AS market_value, nullif(value, 0) - nullif(predicted, 0) AS delta,
    delta / predicted * 100 AS pct, sign(delta)::INT AS delta_sign
FROM {ESTIMATES} JOIN {LATEST_ASSESSMENTS} USING (property_id)
"""

ASSESSMENT_CHANGES = f"""
SELECT property_id, tax_year, value AS tax_year_value, predicted AS current_value, predicted - value AS delta,
    delta / nullif(value, 0) * 100 AS pct, sign(delta)::INT AS delta_sign
FROM {MAX_PREDICTIONS} LEFT JOIN (FROM {TYPED_ASSESSMENTS} WHERE value IS NOT NULL AND tax_year IS NOT NULL) USING (property_id)
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY assessed_at DESC, value DESC) = 1
"""

OWNER_SUMMARIES = f"""
SELECT * EXCLUDE (difference), CASE WHEN difference >= 0 THEN 'above' WHEN difference < 0 THEN 'below' END AS direction,
    trunc(abs(difference))::BIGINT AS amount, abs(floor(difference / market_value * 100 + 0.5))::BIGINT AS pct
FROM (
    SELECT property_id,
        if(predicted > 0, predicted, NULL) AS predicted_value, if(value > 0, value, NULL) AS market_value,
        if(predicted > 0 AND value > 0, predicted - value, NULL) AS difference
    FROM {ESTIMATES} JOIN {LATEST_ASSESSMENTS} USING (property_id)
)
"""

GAP_DISTRIBUTION = f"""
SELECT lower_bound, lower_bound + 50000 AS upper_bound, count(*) AS property_count, avg(gap) AS mean_gap
FROM (
    SELECT value - predicted AS gap, floor(gap / 50000) * 50000 AS lower_bound
    FROM {MAX_PREDICTIONS} JOIN {LATEST_ASSESSMENTS} USING (property_id) WHERE value <> 0 AND predicted <> 0
)
GROUP BY ALL
"""

REVIEW_QUEUE = f"""
SELECT zip_code, row_number() OVER (PARTITION BY zip_code ORDER BY abs(value - predicted) DESC, property_id) AS seq,
    property_id, location, value AS market_value, predicted AS predicted_value,
    value - predicted AS delta, delta / predicted * 100 AS pct
FROM {ACCOUNTS} JOIN {MAX_PREDICTIONS} USING (property_id) JOIN {LATEST_ASSESSMENTS} USING (property_id)
WHERE zip_code <> '' AND value > 0 AND predicted > 0
QUALIFY seq <= 100
"""

PROPERTY_LISTING = f"""
SELECT coalesce(nullif(parcel_number, ''), 'N/A') AS account,
    array_to_string([
        if(letters[i] ~ '[a-z]' AND coalesce(letters[i - 1], '') !~ '[a-z0-9_]', upper(letters[i]), letters[i])
        FOR i IN generate_series(1, len(letters))
    ], '') AS address,
    coalesce(if(amount < 0, '-$', '$') || format('{{:,}}', abs(amount)), '—') AS value_text,
    coalesce(zip_code, '') AS zip_code,
    coalesce({trim_whitespace("split_part(split_part(description, '(', 1), '/', 1)")}, 'Unknown') AS building_type
FROM (
    SELECT *, string_split(lower(coalesce(location, '')), '') AS letters,
        {leading_integer("market_value")} AS amount, nullif(building_code_description, '') AS description
    FROM property_roll
)
"""

LOOKUP_PROPERTIES = f"""
SELECT DISTINCT request_id, parcel_number, coalesce(location, '') AS location,
    {leading_integer("market_value")} AS market_value, coalesce(zip_code, '') AS zip_code,
    coalesce(owner_1, '') AS owner_1, coalesce(owner_2, '') AS owner_2, {leading_integer("sale_price")} AS sale_price,
    nullif(sale_date, '') AS sale_date, nullif(year_built, '') AS year_built,
    coalesce(building_code_description, '') AS building_code_description
FROM map_requests JOIN {ACCOUNTS} USING (parcel_number) WHERE kind = 'detail'
"""

ZIP_PEERS = f"""
WITH located AS (
    SELECT property_id, zip_code, location, {leading_integer("market_value")} AS value
    FROM {ACCOUNTS} WHERE zip_code <> ''
)
SELECT s.property_id, row_number() OVER (PARTITION BY s.property_id ORDER BY p.value DESC, p.property_id) AS seq,
    zip_code, p.property_id AS peer_id, p.location AS peer_location, p.value AS peer_value
FROM located s JOIN located p USING (zip_code)
WHERE p.value > 0 AND p.property_id <> s.property_id
QUALIFY seq <= 5
"""

NEAREST_COMPARABLE_SALES = f"""
WITH homes AS (
    SELECT DISTINCT parcel_number, category_code, x, y, price, is_sale
    FROM {with_coordinates(HOMES)} WHERE objectid IN (SELECT objectid FROM {ACCOUNTS})
)
SELECT property_id, row_number() OVER (PARTITION BY property_id ORDER BY distance_ft, comparable_id) AS seq,
    comparable_id, distance_ft, sale_price
FROM (
    SELECT h.parcel_number AS property_id, s.parcel_number AS comparable_id, s.price AS sale_price,
        floor(sqrt((h.x - s.x) ** 2 + (h.y - s.y) ** 2) + 0.5)::BIGINT AS distance_ft
    FROM homes h JOIN homes s USING (category_code) WHERE s.is_sale AND h.parcel_number <> s.parcel_number
)
WHERE distance_ft <= 1000
QUALIFY seq <= 5
"""

ACCOUNT_LINEAGE = f"""
WITH RECURSIVE accounts AS {ACCOUNTS},
links AS (
    SELECT property_id, cross_reference AS parent FROM accounts
    WHERE parent <> property_id AND parent IN (SELECT property_id FROM accounts)
),
family AS (
    SELECT property_id, property_id AS root_id, 0::BIGINT AS depth FROM accounts ANTI JOIN links USING (property_id)
    UNION ALL
    SELECT links.property_id, root_id, depth + 1 FROM family JOIN links ON parent = family.property_id
)
SELECT property_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS family_size,
    root_id IS NULL AS looped
FROM (SELECT property_id FROM accounts) LEFT JOIN family USING (property_id)
"""

"""DuckDB reference queries for the jobs that prepare the model's input."""

from lotwise.plans.sql_terms import HOMES, SALES, number

_CATEGORIES = (
    "number_of_bathrooms",
    "interior_condition",
    "quality_grade",
    "garage_spaces",
    "central_air",
    "zip_code",
)
_MEASURES = ("median_hh_incomee", "pct_college_educated", "pct_labor_forcee")
_FEATURES = ", ".join(["ln(area) AS log_livable_area", *_CATEGORIES, *_MEASURES])
_HOMES_WITH_CENSUS = f"""(
    SELECT h.*, c.* EXCLUDE (zip_code) FROM {HOMES} h LEFT JOIN census_zip c ON h.zip_code = c.zip_code::VARCHAR
)"""

ASSESSMENT_INPUTS = (
    f"SELECT parcel_number AS property_id, {_FEATURES} FROM {_HOMES_WITH_CENSUS}"
)

TRAINING_SET = f"""
SELECT parcel_number AS property_id, price AS sale_price, {_FEATURES} FROM {_HOMES_WITH_CENSUS} WHERE is_sale
"""

SPLIT_TRAINING = f"""
SELECT objectid, parcel_number AS property_id,
    ('0x' || left(md5(coalesce(parcel_number, '')), 8))::BIGINT % 100 < 20 AS held_out
FROM {SALES}
"""

_IMPUTED_MEASURES = ", ".join(
    f"coalesce({name}, (SELECT avg({name}) FROM sales), 0) AS {name}"
    for name in _MEASURES
)
_CATEGORY_INDEXES = ", ".join(
    f"list_position((SELECT list(DISTINCT {name} ORDER BY {name} NULLS FIRST) FROM sales), {name}) - 1 AS {name}_index"
    for name in _CATEGORIES
)

ENCODE_FEATURES = f"""
WITH homes AS {_HOMES_WITH_CENSUS}, sales AS (FROM homes WHERE is_sale)
SELECT *, {" + ".join(f"({name}_index IS NULL)::INT" for name in _CATEGORIES)} AS unseen_count
FROM (SELECT DISTINCT objectid, ln(area) AS log_livable_area, {_IMPUTED_MEASURES}, {_CATEGORY_INDEXES} FROM homes)
"""

FEATURE_CORRELATIONS = f"""
WITH sales AS MATERIALIZED (
    SELECT row_number() OVER () AS sale, price AS sale_price, ln(area) AS log_livable_area, {", ".join(_MEASURES)},
        {number("number_of_bathrooms")} AS number_of_bathrooms,
        {number("number_of_bedrooms")} AS number_of_bedrooms,
        {number("number_of_rooms")} AS number_of_rooms,
        CASE WHEN {number("year_built")} > 0 THEN 2025 - {number("year_built")} END AS age, age * age AS age_squared
    FROM {_HOMES_WITH_CENSUS} WHERE is_sale
),
cells AS (FROM sales UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sale)))))
SELECT a.name AS feature_a, b.name AS feature_b, count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b ON a.sale = b.sale AND a.name < b.name
GROUP BY ALL
"""

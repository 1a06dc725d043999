"""DuckDB reference queries for the audit jobs."""

from lotwise.plans.sql_terms import (
    CSV_LINES,
    MAP_PAIRS,
    PARCELS,
    TYPED_ASSESSMENTS,
    parse_utc_timestamp,
    json_or_null,
    number,
    trim_whitespace,
)
from lotwise.sources.schemas import CSV_COLUMNS

RAW_FILE_AUDIT = f"""
WITH tables AS (
    SELECT file_id, header, max(record_no) AS records, count(*) FILTER (record_no > 0 AND NOT sound) AS unsound,
        if(dataset = 'properties', {list(CSV_COLUMNS["properties"])}, {list(CSV_COLUMNS["assessments"])}) AS expected
    FROM {CSV_LINES} GROUP BY file_id, header, dataset
),
collections AS (
    SELECT file_id, json_array_length({json_or_null("body")} -> 'features')::BIGINT AS features
    FROM raw_files WHERE dataset = 'parcels' AND json_type({json_or_null("body")} -> 'features') = 'ARRAY'
)
SELECT file_id, dataset,
    CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN coalesce(records, features) >= 0 THEN 'ok' ELSE 'unreadable' END
        AS status,
    coalesce(records, features, 0) AS record_count, coalesce(unsound, 0) AS unsound_count,
    len([c FOR c IN expected IF NOT list_contains(header, c)]) AS missing_columns,
    len([c FOR c IN list_distinct(header) IF NOT list_contains(expected, c)]) AS unknown_columns,
    CASE WHEN body <> '' THEN nullif(min(file_id) OVER (PARTITION BY dataset, body), file_id) END AS duplicate_of
FROM raw_files LEFT JOIN tables USING (file_id) LEFT JOIN collections USING (file_id)
"""

ROLL_COLUMN_PROFILE = f"""
SELECT column_name, count(*) - count(text) AS null_count, count(*) FILTER ({trim_whitespace("text")} = '') AS blank_count,
    count({number("text")}) AS number_count, count({parse_utc_timestamp("text")}) AS date_count,
    count(DISTINCT text) AS distinct_count, max(length(text)) AS max_length,
    min({number("text")}) AS min_number, max({number("text")}) AS max_number
FROM property_roll UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""

STANDARDIZE_PROPERTY_IDS = r"""
WITH written AS (
    SELECT 'property_roll' AS source_table, parcel_number AS raw_id FROM property_roll
    UNION ALL SELECT 'assessments', property_id FROM assessments
    UNION ALL SELECT 'parcels', brt_id FROM parcels
),
ids AS (
    SELECT source_table, raw_id, CASE WHEN regexp_full_match(digits, '[0-9]{1,9}') THEN lpad(digits, 9, '0') END
        AS property_id, count(*) AS row_count
    FROM (SELECT *, regexp_replace(raw_id, '[ \t\r\n-]', '', 'g') AS digits FROM written WHERE raw_id <> '')
    GROUP BY ALL
)
SELECT *, coalesce(property_id IN (SELECT property_id FROM ids WHERE source_table = 'property_roll'), false) AS on_roll
FROM ids
"""

MAP_COVERAGE_AUDIT = f"""
SELECT property_id, coalesce(r.n, 0) AS roll_rows, coalesce(e.n, 0) AS estimate_rows,
    coalesce(p.n, 0) AS parcel_rows, coalesce(a.n, 0) AS assessment_rows,
    CASE
        WHEN e.n IS NULL THEN 'no_estimate' WHEN p.n IS NULL THEN 'no_parcel' WHEN a.n IS NULL THEN 'no_assessment'
        WHEN outlines = 0 THEN 'no_outline' ELSE 'mapped'
    END AS status,
    if(status = 'mapped', e.n * outlines, 0) AS feature_count
FROM (SELECT parcel_number AS property_id, count(*) AS n FROM property_roll GROUP BY 1) r
FULL JOIN (SELECT property_id, count(*) AS n FROM value_estimates GROUP BY 1) e USING (property_id)
FULL JOIN (SELECT brt_id AS property_id, count(*) AS n, count(outline) AS outlines FROM {PARCELS} GROUP BY 1) p
    USING (property_id)
FULL JOIN (SELECT property_id, count(*) AS n FROM assessments GROUP BY 1) a USING (property_id)
WHERE property_id <> ''
"""

_RECONCILIATION_COLUMNS = """
    count(*) AS rows_read, count(*) FILTER (written) AS rows_written, rows_read - rows_written AS rows_skipped,
    count(DISTINCT nullif(property_id, '')) FILTER (written) AS property_count
"""

EXPORT_AUDIT = f"""
WITH valued AS (SELECT *, {parse_utc_timestamp("market_value_date")} AS valued_at FROM {TYPED_ASSESSMENTS} WHERE value > 0)
SELECT 'property_history' AS export_name, {_RECONCILIATION_COLUMNS}
FROM (SELECT property_id, property_id <> '' AND coalesce(valued_at, assessed_at) IS NOT NULL AS written FROM valued)
UNION ALL SELECT 'tax_year_chart', {_RECONCILIATION_COLUMNS}
FROM (SELECT property_id, tax_year = max(tax_year) OVER () AS written FROM valued)
UNION ALL SELECT 'property_tile_info', {_RECONCILIATION_COLUMNS}
FROM (SELECT property_id, outline IS NOT NULL AS written FROM {MAP_PAIRS})
"""

TRAINING_EXCLUSIONS = f"""
SELECT zip_code, reason, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY zip_code) AS zip_share
FROM (
    SELECT zip_code, {number("sale_price")} AS price,
        CASE
            WHEN coalesce(category_code, '') NOT IN ('1', '2', '3') THEN 'category'
            WHEN coalesce({number("total_livable_area")}, 0) <= 100 THEN 'area'
            WHEN price IS NULL THEN 'no_price'
            WHEN price <= 5000 THEN 'low_price'
            WHEN price >= 2000000 THEN 'high_price'
            WHEN coalesce(left(sale_date, 4), '') < '2010' THEN 'old_sale' ELSE 'used'
        END AS reason
    FROM property_roll
)
GROUP BY zip_code, reason
"""

-- replaces: derived/tax_year_assessment_bins
-- Assessment rows with a value above zero, counted by tax year and $50,000 of value.
-- A date with an offset is moved to UTC before its year is taken.
WITH trimmed AS (
    SELECT btrim(market_value, ' \t\r\n') AS amount, btrim(assessment_date, ' \t\r\n') AS moment
    FROM parquet.`${bucket_name}/${dataset_name}/assessments.parquet`
),

typed AS (
    SELECT
        try_cast(amount AS DOUBLE) AS value,
        CASE
            WHEN moment RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?Z?)?\z'
                THEN try_cast(moment AS TIMESTAMP_NTZ)
            WHEN moment RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?[+-]([01]\d|2[0-3])(:[0-5]\d)?\z'
                THEN try_cast(regexp_extract(moment, r'.{11}[\d:.]+', 0) AS TIMESTAMP_NTZ)
                    - CAST(rpad(regexp_extract(moment, r'[+-][\d:]+\z', 0), 6, ':00') AS INTERVAL HOUR TO MINUTE)
        END AS assessed_at
    FROM trimmed
    WHERE amount RLIKE r'\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z'
)

SELECT
    CAST(year(assessed_at) AS BIGINT) AS tax_year,
    floor(value / 50000) * 50000D + 50000 AS upper_bound,
    floor(value / 50000) * 50000D AS lower_bound,
    count(*) AS property_count
FROM typed
WHERE value > 0 AND value < 1e15
GROUP BY year(assessed_at), floor(value / 50000)

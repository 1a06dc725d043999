-- replaces: derived/current_assessment_bins
-- Predicted values counted by $50,000, zero and negative ones included.
WITH binned AS (
    SELECT floor(predicted_value / 50000) * 50000D AS lower_bound
    FROM parquet.`${bucket_name}/${dataset_name}/value_estimates.parquet`
    WHERE abs(predicted_value) < 1e15
)

SELECT lower_bound + 50000 AS upper_bound, lower_bound, count(*) AS property_count
FROM binned
GROUP BY lower_bound

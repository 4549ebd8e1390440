-- Count, mean, sample deviation, min, interpolated quartiles and max of the numeric churn columns.
WITH m AS (
    SELECT 'tenure' AS measure, CAST(tenure AS DOUBLE) AS value FROM churn_customers
    UNION ALL SELECT 'MonthlyCharges', MonthlyCharges FROM churn_customers
    UNION ALL SELECT 'TotalCharges', TRY_CAST(trim(TotalCharges) AS DOUBLE) FROM churn_customers
)
SELECT measure, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM m WHERE value IS NOT NULL GROUP BY measure

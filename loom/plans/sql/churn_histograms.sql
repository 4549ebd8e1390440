-- Ten equal-width bins per numeric churn column, empty bins included.
WITH m AS (
    SELECT 'tenure' AS measure, CAST(tenure AS DOUBLE) AS value FROM churn_customers
    UNION ALL SELECT 'MonthlyCharges', MonthlyCharges FROM churn_customers
    UNION ALL SELECT 'TotalCharges', TRY_CAST(trim(TotalCharges) AS DOUBLE) FROM churn_customers
), b AS (
    SELECT measure, min(value) AS lo, max(value) AS hi FROM m WHERE value IS NOT NULL GROUP BY measure
), bins AS (
    SELECT measure, lo, hi, (hi - lo) / 10 AS w, unnest(range(1, 11)) AS bin FROM b
), edges AS (
    SELECT measure, bin, CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * w END AS lower,
           CASE WHEN hi = lo THEN lo ELSE lo + bin * w END AS upper, hi = lo AS flat
    FROM bins
)
SELECT e.measure, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       CAST(count(m.value) AS BIGINT) AS rows
FROM edges e LEFT JOIN m ON m.measure = e.measure AND m.value IS NOT NULL AND (
       (e.flat AND e.bin = 1)
    OR (NOT e.flat AND m.value >= e.lower AND (m.value < e.upper OR (e.bin = 10 AND m.value <= e.upper))))
GROUP BY e.measure, e.bin, e.lower, e.upper

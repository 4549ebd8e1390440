-- Per predictor, the distance between the values of trained and of arriving customers.
WITH trained AS (
    SELECT DISTINCT ON (customerID) * FROM churn_customers
), arrived AS (
    SELECT DISTINCT ON (file_key, line_no) * FROM score_arrivals
    WHERE starts_with(file_key, 'incoming/') AND ends_with(file_key, '.csv')
), cells AS (
    SELECT 1 AS t, 0 AS a, v.* FROM trained, LATERAL (VALUES
            ('tenure', CAST(tenure AS DOUBLE), NULL),
            ('MonthlyCharges', CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END, NULL),
            ('TotalCharges', CASE WHEN NOT isnan(TRY_CAST(trim(TotalCharges) AS DOUBLE)) THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END, NULL),
            ('gender', NULL, CAST(gender AS VARCHAR)),
            ('SeniorCitizen', NULL, CAST(SeniorCitizen AS VARCHAR)),
            ('Partner', NULL, CAST(Partner AS VARCHAR)),
            ('Dependents', NULL, CAST(Dependents AS VARCHAR)),
            ('PhoneService', NULL, CAST(PhoneService AS VARCHAR)),
            ('MultipleLines', NULL, CAST(MultipleLines AS VARCHAR)),
            ('InternetService', NULL, CAST(InternetService AS VARCHAR)),
            ('OnlineSecurity', NULL, CAST(OnlineSecurity AS VARCHAR)),
            ('OnlineBackup', NULL, CAST(OnlineBackup AS VARCHAR)),
            ('DeviceProtection', NULL, CAST(DeviceProtection AS VARCHAR)),
            ('TechSupport', NULL, CAST(TechSupport AS VARCHAR)),
            ('StreamingTV', NULL, CAST(StreamingTV AS VARCHAR)),
            ('StreamingMovies', NULL, CAST(StreamingMovies AS VARCHAR)),
            ('Contract', NULL, CAST(Contract AS VARCHAR)),
            ('PaperlessBilling', NULL, CAST(PaperlessBilling AS VARCHAR)),
            ('PaymentMethod', NULL, CAST(PaymentMethod AS VARCHAR))) v(predictor, x, level)
    UNION ALL
    SELECT 0, 1, v.* FROM arrived, LATERAL (VALUES
            ('tenure', CAST(tenure AS DOUBLE), NULL),
            ('MonthlyCharges', CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END, NULL),
            ('TotalCharges', CASE WHEN NOT isnan(TRY_CAST(trim(TotalCharges) AS DOUBLE)) THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END, NULL),
            ('gender', NULL, CAST(gender AS VARCHAR)),
            ('SeniorCitizen', NULL, CAST(SeniorCitizen AS VARCHAR)),
            ('Partner', NULL, CAST(Partner AS VARCHAR)),
            ('Dependents', NULL, CAST(Dependents AS VARCHAR)),
            ('PhoneService', NULL, CAST(PhoneService AS VARCHAR)),
            ('MultipleLines', NULL, CAST(MultipleLines AS VARCHAR)),
            ('InternetService', NULL, CAST(InternetService AS VARCHAR)),
            ('OnlineSecurity', NULL, CAST(OnlineSecurity AS VARCHAR)),
            ('OnlineBackup', NULL, CAST(OnlineBackup AS VARCHAR)),
            ('DeviceProtection', NULL, CAST(DeviceProtection AS VARCHAR)),
            ('TechSupport', NULL, CAST(TechSupport AS VARCHAR)),
            ('StreamingTV', NULL, CAST(StreamingTV AS VARCHAR)),
            ('StreamingMovies', NULL, CAST(StreamingMovies AS VARCHAR)),
            ('Contract', NULL, CAST(Contract AS VARCHAR)),
            ('PaperlessBilling', NULL, CAST(PaperlessBilling AS VARCHAR)),
            ('PaymentMethod', NULL, CAST(PaymentMethod AS VARCHAR))) v(predictor, x, level)
), counts AS (
    SELECT predictor, x, level, sum(t) AS t, sum(a) AS a FROM cells GROUP BY ALL
), totals AS (
    SELECT predictor,
           coalesce(sum(t) FILTER (x IS NOT NULL OR level IS NOT NULL), 0) AS trained_rows,
           coalesce(sum(a) FILTER (x IS NOT NULL OR level IS NOT NULL), 0) AS arrived_rows,
           coalesce(sum(t) FILTER (x IS NULL AND level IS NULL), 0) AS trained_nulls,
           coalesce(sum(a) FILTER (x IS NULL AND level IS NULL), 0) AS arrived_nulls,
           coalesce(sum(a) FILTER (level IS NOT NULL AND t = 0), 0) AS unseen
    FROM counts GROUP BY predictor
), running AS (
    SELECT predictor, x, sum(t) OVER w AS t, sum(a) OVER w AS a FROM counts WHERE x IS NOT NULL
    WINDOW w AS (PARTITION BY predictor ORDER BY x)
), distances AS (
    SELECT predictor, max(abs(t / nullif(trained_rows, 0) - a / nullif(arrived_rows, 0))) AS distance
    FROM running JOIN totals USING (predictor) GROUP BY predictor
    UNION ALL
    SELECT predictor, sum(abs(t / nullif(trained_rows, 0) - a / nullif(arrived_rows, 0))) / 2
    FROM counts JOIN totals USING (predictor) WHERE level IS NOT NULL GROUP BY predictor
)
SELECT predictor, CAST(trained_rows AS BIGINT) AS trained_rows, CAST(arrived_rows AS BIGINT) AS arrived_rows,
       CAST(trained_nulls AS BIGINT) AS trained_nulls, CAST(arrived_nulls AS BIGINT) AS arrived_nulls, distance,
       CASE WHEN predictor NOT IN ('tenure', 'MonthlyCharges', 'TotalCharges') THEN CAST(unseen AS BIGINT) END AS unseen
FROM totals LEFT JOIN distances USING (predictor)

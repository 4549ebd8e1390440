-- Exact distinct non-null values per churn column, compared as stored.
SELECT 'customerID' AS "column", CAST(count(DISTINCT customerID) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'gender' AS "column", CAST(count(DISTINCT gender) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'SeniorCitizen' AS "column", CAST(count(DISTINCT SeniorCitizen) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'Partner' AS "column", CAST(count(DISTINCT Partner) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'Dependents' AS "column", CAST(count(DISTINCT Dependents) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'tenure' AS "column", CAST(count(DISTINCT tenure) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'PhoneService' AS "column", CAST(count(DISTINCT PhoneService) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'MultipleLines' AS "column", CAST(count(DISTINCT MultipleLines) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'InternetService' AS "column", CAST(count(DISTINCT InternetService) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'OnlineSecurity' AS "column", CAST(count(DISTINCT OnlineSecurity) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'OnlineBackup' AS "column", CAST(count(DISTINCT OnlineBackup) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'DeviceProtection' AS "column", CAST(count(DISTINCT DeviceProtection) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'TechSupport' AS "column", CAST(count(DISTINCT TechSupport) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'StreamingTV' AS "column", CAST(count(DISTINCT StreamingTV) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'StreamingMovies' AS "column", CAST(count(DISTINCT StreamingMovies) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'Contract' AS "column", CAST(count(DISTINCT Contract) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'PaperlessBilling' AS "column", CAST(count(DISTINCT PaperlessBilling) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'PaymentMethod' AS "column", CAST(count(DISTINCT PaymentMethod) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'MonthlyCharges' AS "column", CAST(count(DISTINCT MonthlyCharges) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'TotalCharges' AS "column", CAST(count(DISTINCT TotalCharges) AS BIGINT) AS distinct_values FROM churn_customers
UNION ALL
SELECT 'Churn' AS "column", CAST(count(DISTINCT Churn) AS BIGINT) AS distinct_values FROM churn_customers

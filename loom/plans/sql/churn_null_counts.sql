-- Missing values per churn column; charges text that is not a number counts as missing.
SELECT 'customerID' AS "column", CAST(count(*) FILTER (WHERE customerID IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'gender' AS "column", CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'SeniorCitizen' AS "column", CAST(count(*) FILTER (WHERE SeniorCitizen IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'Partner' AS "column", CAST(count(*) FILTER (WHERE Partner IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'Dependents' AS "column", CAST(count(*) FILTER (WHERE Dependents IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'tenure' AS "column", CAST(count(*) FILTER (WHERE tenure IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'PhoneService' AS "column", CAST(count(*) FILTER (WHERE PhoneService IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'MultipleLines' AS "column", CAST(count(*) FILTER (WHERE MultipleLines IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'InternetService' AS "column", CAST(count(*) FILTER (WHERE InternetService IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'OnlineSecurity' AS "column", CAST(count(*) FILTER (WHERE OnlineSecurity IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'OnlineBackup' AS "column", CAST(count(*) FILTER (WHERE OnlineBackup IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'DeviceProtection' AS "column", CAST(count(*) FILTER (WHERE DeviceProtection IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'TechSupport' AS "column", CAST(count(*) FILTER (WHERE TechSupport IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'StreamingTV' AS "column", CAST(count(*) FILTER (WHERE StreamingTV IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'StreamingMovies' AS "column", CAST(count(*) FILTER (WHERE StreamingMovies IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'Contract' AS "column", CAST(count(*) FILTER (WHERE Contract IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'PaperlessBilling' AS "column", CAST(count(*) FILTER (WHERE PaperlessBilling IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'PaymentMethod' AS "column", CAST(count(*) FILTER (WHERE PaymentMethod IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'MonthlyCharges' AS "column", CAST(count(*) FILTER (WHERE MonthlyCharges IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'TotalCharges' AS "column", CAST(count(*) FILTER (WHERE TRY_CAST(trim(TotalCharges) AS DOUBLE) IS NULL) AS BIGINT) AS nulls FROM churn_customers
UNION ALL
SELECT 'Churn' AS "column", CAST(count(*) FILTER (WHERE Churn IS NULL) AS BIGINT) AS nulls FROM churn_customers

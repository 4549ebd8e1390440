-- Stayers and churners per level of each categorical predictor.
SELECT 'gender' AS "column", CAST(gender AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'SeniorCitizen' AS "column", CAST(SeniorCitizen AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'Partner' AS "column", CAST(Partner AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'Dependents' AS "column", CAST(Dependents AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'PhoneService' AS "column", CAST(PhoneService AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'MultipleLines' AS "column", CAST(MultipleLines AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'InternetService' AS "column", CAST(InternetService AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'OnlineSecurity' AS "column", CAST(OnlineSecurity AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'OnlineBackup' AS "column", CAST(OnlineBackup AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'DeviceProtection' AS "column", CAST(DeviceProtection AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'TechSupport' AS "column", CAST(TechSupport AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'StreamingTV' AS "column", CAST(StreamingTV AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'StreamingMovies' AS "column", CAST(StreamingMovies AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'Contract' AS "column", CAST(Contract AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'PaperlessBilling' AS "column", CAST(PaperlessBilling AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2
UNION ALL
SELECT 'PaymentMethod' AS "column", CAST(PaymentMethod AS VARCHAR) AS level, CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS stayed, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned FROM churn_customers GROUP BY 2

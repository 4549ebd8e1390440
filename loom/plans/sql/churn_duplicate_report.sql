-- Groups of rows equal in everything but the id: smallest id, size and distinct ids.
SELECT min(customerID) AS kept_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT customerID) AS BIGINT) AS distinct_ids
FROM churn_customers
GROUP BY gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn
HAVING count(*) >= 2

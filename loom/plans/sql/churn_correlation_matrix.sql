-- Pairwise-complete Pearson correlations of the numeric churn columns and the label.
WITH v AS (
    SELECT CAST(tenure AS DOUBLE) AS tenure, MonthlyCharges,
           TRY_CAST(trim(TotalCharges) AS DOUBLE) AS TotalCharges,
           CAST(SeniorCitizen AS DOUBLE) AS SeniorCitizen,
           CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END AS churn
    FROM churn_customers
)
SELECT 'tenure' AS x, 'tenure' AS y, CAST(count(*) FILTER (WHERE tenure IS NOT NULL AND tenure IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(tenure) FILTER (WHERE tenure IS NOT NULL) > 0 AND var_pop(tenure) FILTER (WHERE tenure IS NOT NULL) > 0
            THEN corr(tenure, tenure) END AS corr FROM v
UNION ALL
SELECT 'tenure' AS x, 'MonthlyCharges' AS y, CAST(count(*) FILTER (WHERE tenure IS NOT NULL AND MonthlyCharges IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(tenure) FILTER (WHERE MonthlyCharges IS NOT NULL) > 0 AND var_pop(MonthlyCharges) FILTER (WHERE tenure IS NOT NULL) > 0
            THEN corr(tenure, MonthlyCharges) END AS corr FROM v
UNION ALL
SELECT 'tenure' AS x, 'TotalCharges' AS y, CAST(count(*) FILTER (WHERE tenure IS NOT NULL AND TotalCharges IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(tenure) FILTER (WHERE TotalCharges IS NOT NULL) > 0 AND var_pop(TotalCharges) FILTER (WHERE tenure IS NOT NULL) > 0
            THEN corr(tenure, TotalCharges) END AS corr FROM v
UNION ALL
SELECT 'tenure' AS x, 'SeniorCitizen' AS y, CAST(count(*) FILTER (WHERE tenure IS NOT NULL AND SeniorCitizen IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(tenure) FILTER (WHERE SeniorCitizen IS NOT NULL) > 0 AND var_pop(SeniorCitizen) FILTER (WHERE tenure IS NOT NULL) > 0
            THEN corr(tenure, SeniorCitizen) END AS corr FROM v
UNION ALL
SELECT 'tenure' AS x, 'churn' AS y, CAST(count(*) FILTER (WHERE tenure IS NOT NULL AND churn IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(tenure) FILTER (WHERE churn IS NOT NULL) > 0 AND var_pop(churn) FILTER (WHERE tenure IS NOT NULL) > 0
            THEN corr(tenure, churn) END AS corr FROM v
UNION ALL
SELECT 'MonthlyCharges' AS x, 'tenure' AS y, CAST(count(*) FILTER (WHERE MonthlyCharges IS NOT NULL AND tenure IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(MonthlyCharges) FILTER (WHERE tenure IS NOT NULL) > 0 AND var_pop(tenure) FILTER (WHERE MonthlyCharges IS NOT NULL) > 0
            THEN corr(MonthlyCharges, tenure) END AS corr FROM v
UNION ALL
SELECT 'MonthlyCharges' AS x, 'MonthlyCharges' AS y, CAST(count(*) FILTER (WHERE MonthlyCharges IS NOT NULL AND MonthlyCharges IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(MonthlyCharges) FILTER (WHERE MonthlyCharges IS NOT NULL) > 0 AND var_pop(MonthlyCharges) FILTER (WHERE MonthlyCharges IS NOT NULL) > 0
            THEN corr(MonthlyCharges, MonthlyCharges) END AS corr FROM v
UNION ALL
SELECT 'MonthlyCharges' AS x, 'TotalCharges' AS y, CAST(count(*) FILTER (WHERE MonthlyCharges IS NOT NULL AND TotalCharges IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(MonthlyCharges) FILTER (WHERE TotalCharges IS NOT NULL) > 0 AND var_pop(TotalCharges) FILTER (WHERE MonthlyCharges IS NOT NULL) > 0
            THEN corr(MonthlyCharges, TotalCharges) END AS corr FROM v
UNION ALL
SELECT 'MonthlyCharges' AS x, 'SeniorCitizen' AS y, CAST(count(*) FILTER (WHERE MonthlyCharges IS NOT NULL AND SeniorCitizen IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(MonthlyCharges) FILTER (WHERE SeniorCitizen IS NOT NULL) > 0 AND var_pop(SeniorCitizen) FILTER (WHERE MonthlyCharges IS NOT NULL) > 0
            THEN corr(MonthlyCharges, SeniorCitizen) END AS corr FROM v
UNION ALL
SELECT 'MonthlyCharges' AS x, 'churn' AS y, CAST(count(*) FILTER (WHERE MonthlyCharges IS NOT NULL AND churn IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(MonthlyCharges) FILTER (WHERE churn IS NOT NULL) > 0 AND var_pop(churn) FILTER (WHERE MonthlyCharges IS NOT NULL) > 0
            THEN corr(MonthlyCharges, churn) END AS corr FROM v
UNION ALL
SELECT 'TotalCharges' AS x, 'tenure' AS y, CAST(count(*) FILTER (WHERE TotalCharges IS NOT NULL AND tenure IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(TotalCharges) FILTER (WHERE tenure IS NOT NULL) > 0 AND var_pop(tenure) FILTER (WHERE TotalCharges IS NOT NULL) > 0
            THEN corr(TotalCharges, tenure) END AS corr FROM v
UNION ALL
SELECT 'TotalCharges' AS x, 'MonthlyCharges' AS y, CAST(count(*) FILTER (WHERE TotalCharges IS NOT NULL AND MonthlyCharges IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(TotalCharges) FILTER (WHERE MonthlyCharges IS NOT NULL) > 0 AND var_pop(MonthlyCharges) FILTER (WHERE TotalCharges IS NOT NULL) > 0
            THEN corr(TotalCharges, MonthlyCharges) END AS corr FROM v
UNION ALL
SELECT 'TotalCharges' AS x, 'TotalCharges' AS y, CAST(count(*) FILTER (WHERE TotalCharges IS NOT NULL AND TotalCharges IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(TotalCharges) FILTER (WHERE TotalCharges IS NOT NULL) > 0 AND var_pop(TotalCharges) FILTER (WHERE TotalCharges IS NOT NULL) > 0
            THEN corr(TotalCharges, TotalCharges) END AS corr FROM v
UNION ALL
SELECT 'TotalCharges' AS x, 'SeniorCitizen' AS y, CAST(count(*) FILTER (WHERE TotalCharges IS NOT NULL AND SeniorCitizen IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(TotalCharges) FILTER (WHERE SeniorCitizen IS NOT NULL) > 0 AND var_pop(SeniorCitizen) FILTER (WHERE TotalCharges IS NOT NULL) > 0
            THEN corr(TotalCharges, SeniorCitizen) END AS corr FROM v
UNION ALL
SELECT 'TotalCharges' AS x, 'churn' AS y, CAST(count(*) FILTER (WHERE TotalCharges IS NOT NULL AND churn IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(TotalCharges) FILTER (WHERE churn IS NOT NULL) > 0 AND var_pop(churn) FILTER (WHERE TotalCharges IS NOT NULL) > 0
            THEN corr(TotalCharges, churn) END AS corr FROM v
UNION ALL
SELECT 'SeniorCitizen' AS x, 'tenure' AS y, CAST(count(*) FILTER (WHERE SeniorCitizen IS NOT NULL AND tenure IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(SeniorCitizen) FILTER (WHERE tenure IS NOT NULL) > 0 AND var_pop(tenure) FILTER (WHERE SeniorCitizen IS NOT NULL) > 0
            THEN corr(SeniorCitizen, tenure) END AS corr FROM v
UNION ALL
SELECT 'SeniorCitizen' AS x, 'MonthlyCharges' AS y, CAST(count(*) FILTER (WHERE SeniorCitizen IS NOT NULL AND MonthlyCharges IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(SeniorCitizen) FILTER (WHERE MonthlyCharges IS NOT NULL) > 0 AND var_pop(MonthlyCharges) FILTER (WHERE SeniorCitizen IS NOT NULL) > 0
            THEN corr(SeniorCitizen, MonthlyCharges) END AS corr FROM v
UNION ALL
SELECT 'SeniorCitizen' AS x, 'TotalCharges' AS y, CAST(count(*) FILTER (WHERE SeniorCitizen IS NOT NULL AND TotalCharges IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(SeniorCitizen) FILTER (WHERE TotalCharges IS NOT NULL) > 0 AND var_pop(TotalCharges) FILTER (WHERE SeniorCitizen IS NOT NULL) > 0
            THEN corr(SeniorCitizen, TotalCharges) END AS corr FROM v
UNION ALL
SELECT 'SeniorCitizen' AS x, 'SeniorCitizen' AS y, CAST(count(*) FILTER (WHERE SeniorCitizen IS NOT NULL AND SeniorCitizen IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(SeniorCitizen) FILTER (WHERE SeniorCitizen IS NOT NULL) > 0 AND var_pop(SeniorCitizen) FILTER (WHERE SeniorCitizen IS NOT NULL) > 0
            THEN corr(SeniorCitizen, SeniorCitizen) END AS corr FROM v
UNION ALL
SELECT 'SeniorCitizen' AS x, 'churn' AS y, CAST(count(*) FILTER (WHERE SeniorCitizen IS NOT NULL AND churn IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(SeniorCitizen) FILTER (WHERE churn IS NOT NULL) > 0 AND var_pop(churn) FILTER (WHERE SeniorCitizen IS NOT NULL) > 0
            THEN corr(SeniorCitizen, churn) END AS corr FROM v
UNION ALL
SELECT 'churn' AS x, 'tenure' AS y, CAST(count(*) FILTER (WHERE churn IS NOT NULL AND tenure IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(churn) FILTER (WHERE tenure IS NOT NULL) > 0 AND var_pop(tenure) FILTER (WHERE churn IS NOT NULL) > 0
            THEN corr(churn, tenure) END AS corr FROM v
UNION ALL
SELECT 'churn' AS x, 'MonthlyCharges' AS y, CAST(count(*) FILTER (WHERE churn IS NOT NULL AND MonthlyCharges IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(churn) FILTER (WHERE MonthlyCharges IS NOT NULL) > 0 AND var_pop(MonthlyCharges) FILTER (WHERE churn IS NOT NULL) > 0
            THEN corr(churn, MonthlyCharges) END AS corr FROM v
UNION ALL
SELECT 'churn' AS x, 'TotalCharges' AS y, CAST(count(*) FILTER (WHERE churn IS NOT NULL AND TotalCharges IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(churn) FILTER (WHERE TotalCharges IS NOT NULL) > 0 AND var_pop(TotalCharges) FILTER (WHERE churn IS NOT NULL) > 0
            THEN corr(churn, TotalCharges) END AS corr FROM v
UNION ALL
SELECT 'churn' AS x, 'SeniorCitizen' AS y, CAST(count(*) FILTER (WHERE churn IS NOT NULL AND SeniorCitizen IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(churn) FILTER (WHERE SeniorCitizen IS NOT NULL) > 0 AND var_pop(SeniorCitizen) FILTER (WHERE churn IS NOT NULL) > 0
            THEN corr(churn, SeniorCitizen) END AS corr FROM v
UNION ALL
SELECT 'churn' AS x, 'churn' AS y, CAST(count(*) FILTER (WHERE churn IS NOT NULL AND churn IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop(churn) FILTER (WHERE churn IS NOT NULL) > 0 AND var_pop(churn) FILTER (WHERE churn IS NOT NULL) > 0
            THEN corr(churn, churn) END AS corr FROM v

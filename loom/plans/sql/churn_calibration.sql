-- Per scoring model and tenth of probability: rows, mean predicted probability, observed churn rate.
WITH labels AS (
    SELECT DISTINCT customerID, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label FROM churn_customers
), scores AS (
    SELECT DISTINCT customerID, model_name, probability FROM churn_scores WHERE probability IS NOT NULL
)
SELECT s.model_name, CAST(least(floor(s.probability * 10) + 1, 10) AS INTEGER) AS bin,
       CAST(count(*) AS BIGINT) AS rows, avg(s.probability) AS mean_probability,
       avg(CAST(l.label AS DOUBLE)) AS churn_rate
FROM scores s JOIN labels l USING (customerID)
GROUP BY 1, 2

-- Step-wise average precision of each model's churn probabilities.
WITH labels AS (
    SELECT DISTINCT customerID, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label FROM churn_customers
), scores AS (
    SELECT DISTINCT customerID, model_name, probability FROM churn_scores WHERE probability IS NOT NULL
), s AS (
    SELECT s.model_name, s.customerID, s.probability, l.label,
           CASE WHEN s.probability >= 0.5 THEN 1 ELSE 0 END AS predicted
    FROM scores s JOIN labels l USING (customerID)
), t AS (
    SELECT model_name, probability, count(*) AS cnt, sum(label) AS pos FROM s GROUP BY 1, 2
), r AS (
    SELECT *, sum(cnt) OVER (PARTITION BY model_name ORDER BY probability DESC) AS ccnt,
              sum(pos) OVER (PARTITION BY model_name ORDER BY probability DESC) AS cpos
    FROM t
), ap AS (
    SELECT model_name, CAST(sum(cnt) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
           CASE WHEN sum(pos) > 0 THEN sum(pos * cpos / ccnt) / sum(pos) END AS average_precision
    FROM r GROUP BY model_name
)
SELECT model_name, rows, positives, average_precision FROM ap

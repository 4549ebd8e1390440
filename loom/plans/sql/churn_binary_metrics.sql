-- Confusion counts and class-1 metrics per scoring model at threshold 0.5.
WITH labels AS (
    SELECT DISTINCT customerID, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label FROM churn_customers
), scores AS (
    SELECT DISTINCT customerID, model_name, probability FROM churn_scores WHERE probability IS NOT NULL
), s AS (
    SELECT s.model_name, s.customerID, s.probability, l.label,
           CASE WHEN s.probability >= 0.5 THEN 1 ELSE 0 END AS predicted
    FROM scores s JOIN labels l USING (customerID)
), c AS (
    SELECT model_name,
           count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
           count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
           count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn
    FROM s GROUP BY model_name
), m AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
    FROM c
)
SELECT model_name, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
       precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0.0 END AS accuracy
FROM m

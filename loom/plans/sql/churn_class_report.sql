-- Per-class precision, recall, f1 and support with macro and weighted means, per model.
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
), k AS (
    SELECT model_name,
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
           CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
           tn + fp AS s0, tp + fn AS s1
    FROM c
), f AS (
    SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
              CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1 FROM k
)
SELECT model_name, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT model_name, 'weighted avg',
       CASE WHEN s0 + s1 > 0 THEN (p0 * s0 + p1 * s1) / (s0 + s1) ELSE 0.0 END,
       CASE WHEN s0 + s1 > 0 THEN (r0 * s0 + r1 * s1) / (s0 + s1) ELSE 0.0 END,
       CASE WHEN s0 + s1 > 0 THEN (f0 * s0 + f1 * s1) / (s0 + s1) ELSE 0.0 END,
       CAST(s0 + s1 AS BIGINT) FROM f

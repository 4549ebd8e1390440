-- Models ranked by average precision on the customers every model scored.
WITH labels AS (
    SELECT DISTINCT customerID, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label FROM churn_customers
), scores AS (
    SELECT DISTINCT customerID, model_name, probability FROM churn_scores WHERE probability IS NOT NULL
), s AS (
    SELECT s.model_name, s.customerID, s.probability, l.label,
           CASE WHEN s.probability >= 0.5 THEN 1 ELSE 0 END AS predicted
    FROM scores s JOIN labels l USING (customerID)
    WHERE s.customerID IN (
        SELECT customerID FROM scores GROUP BY customerID
        HAVING count(*) = (SELECT count(DISTINCT model_name) FROM churn_scores))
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
SELECT ap.model_name, ap.rows AS customers, ap.average_precision,
       CASE WHEN m.precision + m.recall > 0 THEN 2 * m.precision * m.recall / (m.precision + m.recall) ELSE 0.0 END AS f1,
       CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0.0 END AS accuracy,
       CAST(row_number() OVER (ORDER BY ap.average_precision DESC NULLS LAST, ap.model_name) AS INTEGER) AS rank
FROM ap JOIN m USING (model_name)

-- Log, calendar first difference and the running-sum inverse per region.
WITH ledger AS (
    SELECT CASE WHEN regexp_full_match(Time, '[0-9]{4}M[0-9]{1,2}')
                 AND CAST(split_part(Time, 'M', 2) AS INTEGER) BETWEEN 1 AND 12
                THEN make_date(CAST(split_part(Time, 'M', 1) AS INTEGER),
                               CAST(split_part(Time, 'M', 2) AS INTEGER), 1) END AS month,
           Entity AS entity, Scenario AS scenario, Account AS account, UD2 AS product,
           UD3 AS region, replace(UD4, ' ', '') AS retailer, Amount AS amount,
           UD2 || '_' || UD3 || '_' || replace(UD4, ' ', '') AS item
    FROM sales_ledger
), region_panel AS (
    SELECT region, month, sum(amount) AS amount, CAST(count(*) AS BIGINT) AS postings
    FROM ledger WHERE month IS NOT NULL AND region IS NOT NULL GROUP BY region, month
), spans AS (
    SELECT region, min(month) AS first_month, max(month) AS last_month FROM region_panel GROUP BY region
), cal AS (
    SELECT s.region, s.last_month, CAST(unnest(generate_series(s.first_month, s.last_month, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM spans s
), region_cal AS (
    SELECT c.region, c.month, c.last_month, p.amount
    FROM cal c LEFT JOIN region_panel p ON p.region = c.region AND p.month = c.month
), logs AS (
    SELECT region, month, amount, CASE WHEN amount > 0 THEN ln(amount) END AS log_amount FROM region_cal
), diffs AS (
    SELECT *, log_amount - lag(log_amount) OVER (PARTITION BY region ORDER BY month) AS diff,
           first_value(log_amount) OVER (PARTITION BY region ORDER BY month) AS first_log,
           row_number() OVER (PARTITION BY region ORDER BY month) AS rn
    FROM logs
), runs AS (
    SELECT *, sum(CASE WHEN rn > 1 AND diff IS NULL THEN 1 ELSE 0 END) OVER w AS missing,
           sum(coalesce(diff, 0.0)) OVER w AS total
    FROM diffs WINDOW w AS (PARTITION BY region ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT region, month, amount, log_amount, diff,
       CASE WHEN missing = 0 AND first_log IS NOT NULL THEN exp(first_log + total) END AS restored
FROM runs

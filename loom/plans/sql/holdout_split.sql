-- Per region and calendar month: months from the end, training and context flags.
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
)
SELECT region, month, amount, CAST(date_diff('month', month, last_month) + 1 AS INTEGER) AS from_end,
       date_diff('month', month, last_month) + 1 > 3 AS in_train,
       date_diff('month', month, last_month) + 1 BETWEEN 4 AND 9 AS in_context
FROM region_cal

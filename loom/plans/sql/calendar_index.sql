-- Each item on a monthly calendar from its first to its last month, gaps NULL.
WITH ledger AS (
    SELECT CASE WHEN regexp_full_match(Time, '[0-9]{4}M[0-9]{1,2}')
                 AND CAST(split_part(Time, 'M', 2) AS INTEGER) BETWEEN 1 AND 12
                THEN make_date(CAST(split_part(Time, 'M', 1) AS INTEGER),
                               CAST(split_part(Time, 'M', 2) AS INTEGER), 1) END AS month,
           Entity AS entity, Scenario AS scenario, Account AS account, UD2 AS product,
           UD3 AS region, replace(UD4, ' ', '') AS retailer, Amount AS amount,
           UD2 || '_' || UD3 || '_' || replace(UD4, ' ', '') AS item
    FROM sales_ledger
), item_panel AS (
    SELECT item, month, sum(amount) AS amount, CAST(count(*) AS BIGINT) AS postings
    FROM ledger WHERE month IS NOT NULL AND item IS NOT NULL GROUP BY item, month
), spans AS (
    SELECT item, min(month) AS first_month, max(month) AS last_month FROM item_panel GROUP BY item
), cal AS (
    SELECT item, first_month, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM spans
)
SELECT c.item, c.month, CAST(date_diff('month', c.first_month, c.month) AS INTEGER) AS position, p.amount
FROM cal c LEFT JOIN item_panel p ON p.item = c.item AND p.month = c.month

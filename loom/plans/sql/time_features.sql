-- Calendar lags 1, 2, 3 and 12 and calendar fields per regional panel row.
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
)
SELECT p.region, p.month, p.amount,
       (SELECT amount FROM region_panel q WHERE q.region = p.region AND q.month = p.month - INTERVAL 1 MONTH) AS lag_1,
       (SELECT amount FROM region_panel q WHERE q.region = p.region AND q.month = p.month - INTERVAL 2 MONTH) AS lag_2,
       (SELECT amount FROM region_panel q WHERE q.region = p.region AND q.month = p.month - INTERVAL 3 MONTH) AS lag_3,
       (SELECT amount FROM region_panel q WHERE q.region = p.region AND q.month = p.month - INTERVAL 12 MONTH) AS lag_12,
       CAST(month(p.month) AS INTEGER) AS month_of_year, CAST(year(p.month) AS INTEGER) AS year
FROM region_panel p

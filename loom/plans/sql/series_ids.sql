-- Dense 0-based region ids ordered by first month, then region text.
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
SELECT region, min(month) AS first_month,
       CAST(row_number() OVER (ORDER BY min(month), region) - 1 AS INTEGER) AS series_id
FROM region_panel GROUP BY region

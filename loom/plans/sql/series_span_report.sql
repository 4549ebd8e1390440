-- Per item: first and last month, months present, span, gaps, training months, non-positive months.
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
)
SELECT item, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS BIGINT) AS months,
       CAST(date_diff('month', min(month), max(month)) + 1 AS INTEGER) AS span,
       CAST(date_diff('month', min(month), max(month)) + 1 - count(*) AS INTEGER) AS gaps,
       CAST(greatest(date_diff('month', min(month), max(month)) + 1 - 3, 0) AS INTEGER) AS train_months,
       CAST(count(*) FILTER (WHERE amount IS NULL OR amount <= 0) AS BIGINT) AS non_positive
FROM item_panel GROUP BY item

-- Items kept by a seeded md5 hash below 0.2, with their months.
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
SELECT item, CAST(count(*) AS BIGINT) AS months FROM item_panel
WHERE CAST(('0x' || substr(md5('1729:' || item), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.2
GROUP BY item

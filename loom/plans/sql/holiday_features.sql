-- Distinct holidays and promotions per region and month from the event calendar.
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
), ev AS (
    SELECT DISTINCT Region, event_date, event_name, kind FROM event_calendar
)
SELECT p.region, p.month,
       CAST(count(DISTINCT (e.event_date, e.event_name)) FILTER (WHERE e.kind = 'holiday') AS BIGINT) AS holidays,
       CAST(count(DISTINCT (e.event_date, e.event_name)) FILTER (WHERE e.kind = 'promotion') AS BIGINT) AS promotions
FROM region_panel p
LEFT JOIN ev e ON date_trunc('month', e.event_date) = p.month AND (e.Region IS NULL OR e.Region = p.region)
GROUP BY p.region, p.month

-- Regional panel with weather covariates, zero where missing.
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
), weather AS (
    SELECT DISTINCT Region AS region,
           CASE WHEN regexp_full_match(Month, '[0-9]{4}M[0-9]{1,2}')
                 AND CAST(split_part(Month, 'M', 2) AS INTEGER) BETWEEN 1 AND 12
                THEN make_date(CAST(split_part(Month, 'M', 1) AS INTEGER),
                               CAST(split_part(Month, 'M', 2) AS INTEGER), 1) END AS month,
           High AS high, Low AS low, RainFall AS rainfall, Snowfall AS snowfall, Daylight_Hours AS daylight_hours
    FROM monthly_weather
)
SELECT p.region, p.month, p.amount,
       coalesce(CAST(w.high AS DOUBLE), 0.0) AS high, coalesce(CAST(w.low AS DOUBLE), 0.0) AS low,
       coalesce(CAST(w.rainfall AS DOUBLE), 0.0) AS rainfall, coalesce(CAST(w.snowfall AS DOUBLE), 0.0) AS snowfall,
       coalesce(CAST(w.daylight_hours AS DOUBLE), 0.0) AS daylight_hours
FROM region_panel p LEFT JOIN weather w ON w.region = p.region AND w.month = p.month

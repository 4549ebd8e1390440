-- Regions and months in sales and in weather, with row counts on each side.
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
), s AS (
    SELECT 'region' AS kind, region AS value, count(*) AS sales_rows FROM region_panel GROUP BY 2
    UNION ALL SELECT 'month', strftime(month, '%Y-%m-%d'), count(*) FROM region_panel GROUP BY 2
), wt AS (
    SELECT 'region' AS kind, region AS value, count(*) AS weather_rows FROM weather WHERE region IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'month', strftime(month, '%Y-%m-%d'), count(*) FROM weather WHERE month IS NOT NULL GROUP BY 2
)
SELECT coalesce(s.kind, wt.kind) AS kind, coalesce(s.value, wt.value) AS value,
       s.sales_rows IS NOT NULL AS in_sales, wt.weather_rows IS NOT NULL AS in_weather,
       CAST(coalesce(s.sales_rows, 0) AS BIGINT) AS sales_rows, CAST(coalesce(wt.weather_rows, 0) AS BIGINT) AS weather_rows
FROM s FULL OUTER JOIN wt ON s.kind = wt.kind AND s.value = wt.value

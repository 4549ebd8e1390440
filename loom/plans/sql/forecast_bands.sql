-- Six months of actuals to the history end and the three forecast months with p10, p50, p90.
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
), parsed AS (
    SELECT *, TRY_CAST(CASE WHEN json_valid(response) THEN json_extract(response, '$.predictions[0].quantiles."0.1"') END AS DOUBLE[]) AS q10,
              TRY_CAST(CASE WHEN json_valid(response) THEN json_extract(response, '$.predictions[0].quantiles."0.5"') END AS DOUBLE[]) AS q50,
              TRY_CAST(CASE WHEN json_valid(response) THEN json_extract(response, '$.predictions[0].quantiles."0.9"') END AS DOUBLE[]) AS q90,
              json_valid(response) AS ok_json
    FROM forecast_responses
), valid AS (
    SELECT * FROM parsed
    WHERE ok_json AND len(q10) = 3 AND len(q50) = 3 AND len(q90) = 3
      AND list_count(q10) = 3 AND list_count(q50) = 3 AND list_count(q90) = 3
), wins AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY series_key, covariate_set ORDER BY requested_at DESC, response) AS rn
        FROM valid) WHERE rn = 1
), fc AS (
    SELECT series_key, covariate_set, '0.1' AS quantile, CAST(s AS INTEGER) AS step,
           CAST(history_end + to_months(CAST(s AS INTEGER)) AS DATE) AS month, q10[s] AS value
    FROM wins, range(1, 4) t(s)
    UNION ALL SELECT series_key, covariate_set, '0.5', CAST(s AS INTEGER), CAST(history_end + to_months(CAST(s AS INTEGER)) AS DATE), q50[s] FROM wins, range(1, 4) t(s)
    UNION ALL SELECT series_key, covariate_set, '0.9', CAST(s AS INTEGER), CAST(history_end + to_months(CAST(s AS INTEGER)) AS DATE), q90[s] FROM wins, range(1, 4) t(s)
), pts AS (
    SELECT f.series_key, f.covariate_set, f.month,
           max(value) FILTER (WHERE quantile = '0.1') AS p10, max(value) FILTER (WHERE quantile = '0.5') AS p50,
           max(value) FILTER (WHERE quantile = '0.9') AS p90, max(p.amount) AS actual
    FROM fc f LEFT JOIN item_panel p ON p.item = f.series_key AND p.month = f.month
    GROUP BY f.series_key, f.covariate_set, f.month
), per AS (
    SELECT covariate_set, series_key,
           CAST(count(*) FILTER (WHERE actual IS NOT NULL AND actual <> 0) AS BIGINT) AS points,
           CAST(count(*) FILTER (WHERE actual = 0) AS BIGINT) AS zero_actuals,
           100 * avg(abs((actual - p50) / actual)) FILTER (WHERE actual IS NOT NULL AND actual <> 0) AS mape
    FROM pts GROUP BY 1, 2
), months AS (
    SELECT series_key, covariate_set, CAST(history_end + to_months(CAST(k AS INTEGER)) AS DATE) AS month
    FROM wins, range(-5, 4) t(k)
)
SELECT m.series_key, m.covariate_set, m.month, a.amount AS actual, p.p10, p.p50, p.p90
FROM months m
LEFT JOIN item_panel a ON a.item = m.series_key AND a.month = m.month
LEFT JOIN pts p ON p.series_key = m.series_key AND p.covariate_set = m.covariate_set AND p.month = m.month

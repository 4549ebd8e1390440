-- Per covariate set: replies, valid, invalid, retried pairs, crossed winners, items without a valid reply.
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
), sets AS (SELECT DISTINCT covariate_set FROM forecast_responses),
long_items AS (SELECT item FROM item_panel GROUP BY item HAVING count(*) >= 12)
SELECT s.covariate_set,
       (SELECT CAST(count(*) AS BIGINT) FROM forecast_responses r WHERE r.covariate_set = s.covariate_set) AS replies,
       (SELECT CAST(count(*) AS BIGINT) FROM valid v WHERE v.covariate_set = s.covariate_set) AS valid,
       (SELECT CAST(count(*) AS BIGINT) FROM forecast_responses r WHERE r.covariate_set = s.covariate_set)
         - (SELECT CAST(count(*) AS BIGINT) FROM valid v WHERE v.covariate_set = s.covariate_set) AS invalid,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT series_key FROM forecast_responses r
            WHERE r.covariate_set = s.covariate_set GROUP BY series_key HAVING count(*) > 1)) AS retried,
       (SELECT CAST(count(*) AS BIGINT) FROM wins x WHERE x.covariate_set = s.covariate_set
            AND (q10[1] > q50[1] OR q50[1] > q90[1] OR q10[2] > q50[2] OR q50[2] > q90[2]
                 OR q10[3] > q50[3] OR q50[3] > q90[3])) AS crossed,
       (SELECT CAST(count(*) AS BIGINT) FROM long_items i WHERE NOT EXISTS (
            SELECT 1 FROM valid v WHERE v.covariate_set = s.covariate_set AND v.series_key = i.item)) AS missing_series
FROM sets s

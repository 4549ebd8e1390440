-- Per carrier code: rows with a readable flight date, rows delivered over 30 days late, share, worst delay in days.
WITH d AS (
    SELECT carrier_code,
           date_diff('day', coalesce(CAST(try_strptime(flight_date, '%Y-%m-%d') AS DATE),
                                     CAST(try_strptime(flight_date, '%Y/%m/%d') AS DATE)),
                     CAST(loaded_at AS DATE)) AS days
    FROM flight_records
    WHERE carrier_code IS NOT NULL
)
SELECT carrier_code, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE days > 30) AS BIGINT) AS late_rows,
       avg(CASE WHEN days > 30 THEN 1.0 ELSE 0.0 END) AS late_share,
       CAST(max(days) AS INTEGER) AS max_days_late
FROM d WHERE days IS NOT NULL GROUP BY carrier_code

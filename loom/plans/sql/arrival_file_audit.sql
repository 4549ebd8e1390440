-- Per landed file: accepted by the watcher, distinct lines, deliveries, repeats, arrival span, customers.
SELECT file_key,
       starts_with(file_key, 'incoming/') AND ends_with(file_key, '.csv') AS accepted,
       CAST(count(DISTINCT line_no) AS BIGINT) AS lines,
       CAST(count(*) AS BIGINT) AS delivered,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS repeated,
       min(arrived_at) AS first_arrival,
       max(arrived_at) AS last_arrival,
       CAST(count(DISTINCT customerID) AS BIGINT) AS distinct_customers
FROM score_arrivals
GROUP BY file_key

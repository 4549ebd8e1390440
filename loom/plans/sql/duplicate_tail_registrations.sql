-- Tails registered more than once: rows, distinct complete rows, distinct manufacturer texts.
WITH rows AS (
    SELECT tail_number, manufacturer, count(*) AS c
    FROM aircraft_registry
    GROUP BY tail_number, owner_type, manufacturer, issue_date, model, status, aircraft_type, engine_type, year
)
SELECT tail_number, CAST(sum(c) AS BIGINT) AS registrations, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT manufacturer) AS BIGINT) AS manufacturers
FROM rows GROUP BY tail_number HAVING sum(c) > 1

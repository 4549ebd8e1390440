-- Per airport: every pair of connecting flights, and those whose second flight left too early for the first.
WITH typed AS (
    SELECT DISTINCT record_id, origin, destination,
           CASE WHEN trim(carrier_code) <> '' THEN trim(carrier_code) END AS carrier_code,
           CASE WHEN trim(tail_number) <> '' THEN trim(tail_number) END AS tail_number,
           epoch(coalesce(try_strptime(flight_date, '%Y-%m-%d'), try_strptime(flight_date, '%Y/%m/%d')))::BIGINT AS midnight,
           CASE WHEN regexp_full_match(scheduled_departure, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(split_part(scheduled_departure, ':', 1) AS BIGINT) * 3600
                   + CAST(split_part(scheduled_departure, ':', 2) AS BIGINT) * 60
                   + CAST(split_part(scheduled_departure, ':', 3) AS BIGINT) END AS sd,
           CASE WHEN regexp_full_match(actual_departure, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(split_part(actual_departure, ':', 1) AS BIGINT) * 3600
                   + CAST(split_part(actual_departure, ':', 2) AS BIGINT) * 60
                   + CAST(split_part(actual_departure, ':', 3) AS BIGINT) END AS ad,
           CASE WHEN regexp_full_match(scheduled_arrival, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(split_part(scheduled_arrival, ':', 1) AS BIGINT) * 3600
                   + CAST(split_part(scheduled_arrival, ':', 2) AS BIGINT) * 60
                   + CAST(split_part(scheduled_arrival, ':', 3) AS BIGINT) END AS sa,
           CASE WHEN regexp_full_match(actual_arrival, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(split_part(actual_arrival, ':', 1) AS BIGINT) * 3600
                   + CAST(split_part(actual_arrival, ':', 2) AS BIGINT) * 60
                   + CAST(split_part(actual_arrival, ':', 3) AS BIGINT) END AS aa
    FROM flight_records
), departures AS (
    -- The actual departure is the candidate nearest to the scheduled one, the later if tied.
    SELECT *, midnight + sd AS planned,
           midnight + sd + list_sort([[abs(d), -d] FOR d IN [(ad - sd) % 86400 + k * 86400 FOR k IN [-1, 0, 1]]])[1][2] * -1 AS leaves
    FROM typed WHERE carrier_code IS NOT NULL AND midnight IS NOT NULL AND sd IS NOT NULL
), flights AS (
    SELECT *, CASE WHEN ad IS NOT NULL THEN leaves END AS gone,
           planned + 1 + ((sa - planned - 1) % 86400 + 86400) % 86400 AS due,
           CASE WHEN ad IS NOT NULL THEN leaves + 1 + ((aa - leaves - 1) % 86400 + 86400) % 86400 END AS landed
    FROM departures
), pairs AS (
    SELECT a.destination AS airport, b.gone - a.landed AS wait
    FROM flights a JOIN flights b ON b.origin = a.destination AND b.planned >= a.due + 1800 AND b.planned <= a.due + 14400
)
SELECT airport, count(*) AS connections, count(*) FILTER (WHERE wait IS NULL) AS cancelled,
       count(*) FILTER (WHERE wait < 1800) AS missed,
       CASE WHEN count(wait) > 0 THEN count(*) FILTER (WHERE wait < 1800) / count(wait) END AS missed_share
FROM pairs GROUP BY airport

-- Ten equal-width delay bins per airline for the delayed 2004 flights of 'United States' carriers.
WITH clocks AS (
    SELECT carrier_code, tail_number,
           CASE WHEN regexp_full_match(scheduled_departure, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(split_part(scheduled_departure, ':', 1) AS INTEGER) * 3600
                   + CAST(split_part(scheduled_departure, ':', 2) AS INTEGER) * 60
                   + CAST(split_part(scheduled_departure, ':', 3) AS INTEGER) END AS sched_s,
           CASE WHEN regexp_full_match(actual_departure, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(split_part(actual_departure, ':', 1) AS INTEGER) * 3600
                   + CAST(split_part(actual_departure, ':', 2) AS INTEGER) * 60
                   + CAST(split_part(actual_departure, ':', 3) AS INTEGER) END AS actual_s
    FROM flight_records WHERE substr(flight_date, 1, 4) = '2004'
), d AS (
    SELECT c.name AS airline, CAST((f.actual_s - f.sched_s) // 60 AS DOUBLE) AS delay
    FROM clocks f
    JOIN aircraft_registry r ON f.tail_number = r.tail_number
    JOIN carriers c ON f.carrier_code = c.carrier_code
    WHERE contains(c.country, 'United States') AND f.actual_s - f.sched_s >= 60
), b AS (
    SELECT airline, min(delay) AS lo, max(delay) AS hi FROM d GROUP BY airline
), edges AS (
    SELECT airline, bin, hi = lo AS flat,
           CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 10) END AS lower,
           CASE WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 10) END AS upper
    FROM b, range(1, 11) t(bin)
)
SELECT e.airline, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, CAST(count(d.delay) AS BIGINT) AS flights
FROM edges e LEFT JOIN d ON d.airline = e.airline AND (
       (e.flat AND e.bin = 1)
    OR (NOT e.flat AND d.delay >= e.lower AND (d.delay < e.upper OR (e.bin = 10 AND d.delay <= e.upper))))
GROUP BY e.airline, e.bin, e.lower, e.upper

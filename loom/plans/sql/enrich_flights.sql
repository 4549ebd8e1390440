-- Every valid flight once, with its airline and the latest registration of its tail number on or before the flight.
WITH typed AS (
    SELECT record_id,
           CASE WHEN trim(carrier_code) <> '' THEN trim(carrier_code) END AS carrier_code,
           coalesce(CAST(try_strptime(flight_date, '%Y-%m-%d') AS DATE),
                    CAST(try_strptime(flight_date, '%Y/%m/%d') AS DATE)) AS flight_date,
           CASE WHEN trim(tail_number) <> '' THEN trim(tail_number) END AS tail_number,
           CASE WHEN regexp_full_match(scheduled_departure, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(split_part(scheduled_departure, ':', 1) AS INTEGER) * 3600
                   + CAST(split_part(scheduled_departure, ':', 2) AS INTEGER) * 60
                   + CAST(split_part(scheduled_departure, ':', 3) AS INTEGER) END AS scheduled_departure_s,
           CASE WHEN regexp_full_match(actual_departure, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(split_part(actual_departure, ':', 1) AS INTEGER) * 3600
                   + CAST(split_part(actual_departure, ':', 2) AS INTEGER) * 60
                   + CAST(split_part(actual_departure, ':', 3) AS INTEGER) END AS actual_departure_s,
           CASE WHEN regexp_full_match(distance, '[0-9]+') THEN TRY_CAST(distance AS INTEGER) END AS distance,
           loaded_at
    FROM flight_records
), clean AS (
    SELECT DISTINCT record_id, carrier_code, flight_date, tail_number, actual_departure_s IS NULL AS cancelled
    FROM typed
    WHERE carrier_code IS NOT NULL AND flight_date IS NOT NULL AND scheduled_departure_s IS NOT NULL
), airlines AS (
    SELECT trim(carrier_code) AS code, name,
           row_number() OVER (PARTITION BY trim(carrier_code) ORDER BY CASE WHEN active = 'Y' THEN 0 ELSE 1 END, name) AS place
    FROM carriers WHERE trim(carrier_code) <> ''
), registry AS (
    SELECT trim(tail_number) AS tail, manufacturer, model, CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) AS issued
    FROM aircraft_registry
    WHERE trim(tail_number) <> '' AND regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
), matched AS (
    SELECT c.*, r.tail IS NOT NULL AS registered, r.manufacturer, r.model,
           row_number() OVER (PARTITION BY c.record_id
                              ORDER BY r.issued DESC NULLS LAST, r.manufacturer NULLS LAST, r.model NULLS LAST) AS place
    FROM clean c LEFT JOIN registry r ON r.tail = c.tail_number AND r.issued <= c.flight_date
)
SELECT m.record_id, m.flight_date, m.carrier_code, a.name AS airline, m.tail_number, m.registered, m.manufacturer, m.model, m.cancelled
FROM matched m LEFT JOIN airlines a ON a.code = m.carrier_code AND a.place = 1
WHERE m.place = 1

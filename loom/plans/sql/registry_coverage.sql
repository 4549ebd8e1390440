-- Per tail number in flights or registry: rows on each side and where it occurs.
WITH f AS (
    SELECT tail_number, count(*) AS n FROM flight_records
    WHERE tail_number IS NOT NULL AND trim(tail_number) <> '' GROUP BY 1
), r AS (
    SELECT tail_number, count(*) AS n FROM aircraft_registry
    WHERE tail_number IS NOT NULL AND trim(tail_number) <> '' GROUP BY 1
)
SELECT coalesce(f.tail_number, r.tail_number) AS tail_number,
       CAST(coalesce(f.n, 0) AS BIGINT) AS flight_rows, CAST(coalesce(r.n, 0) AS BIGINT) AS registrations,
       CASE WHEN f.n > 0 AND r.n > 0 THEN 'both' WHEN f.n > 0 THEN 'flights_only' ELSE 'registry_only' END AS side
FROM f FULL OUTER JOIN r ON f.tail_number = r.tail_number

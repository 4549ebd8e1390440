-- Five most flown 'manufacturer model' types per airline of countries containing 'United States'.
WITH counted AS (
    SELECT c.name, r.manufacturer || ' ' || r.model AS type, count(*) AS flights
    FROM flight_records f
    JOIN aircraft_registry r ON f.tail_number = r.tail_number
    JOIN carriers c ON f.carrier_code = c.carrier_code
    WHERE contains(c.country, 'United States')
      AND r.manufacturer IS NOT NULL AND r.model IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT name, type, row_number() OVER (PARTITION BY name ORDER BY flights DESC, type) AS rk
    FROM counted
)
SELECT name AS airline, '[' || string_agg(type, ', ' ORDER BY rk) || ']' AS aircraft_types
FROM ranked WHERE rk <= 5 GROUP BY name ORDER BY airline

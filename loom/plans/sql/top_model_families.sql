-- Three most flown model families of manufacturer 'KESTREL', prefixed 'Kestrel '.
WITH fam AS (
    SELECT tail_number,
           trim(regexp_replace(model, '[^0-9]+', ' ', 'g')) AS digits
    FROM aircraft_registry
    WHERE manufacturer = 'KESTREL'
), counted AS (
    SELECT 'Kestrel ' || substr(fam.digits, 1, 3) AS family, CAST(count(*) AS BIGINT) AS flights
    FROM flight_records f JOIN fam ON f.tail_number = fam.tail_number
    WHERE length(fam.digits) >= 3
    GROUP BY 1
)
SELECT family, flights FROM counted ORDER BY flights DESC, family LIMIT 3

-- Distinct weather rows split into one (measure, month, value, region) row per measure.
WITH weather AS (
    SELECT DISTINCT Region AS region,
           CASE WHEN regexp_full_match(Month, '[0-9]{4}M[0-9]{1,2}')
                 AND CAST(split_part(Month, 'M', 2) AS INTEGER) BETWEEN 1 AND 12
                THEN make_date(CAST(split_part(Month, 'M', 1) AS INTEGER),
                               CAST(split_part(Month, 'M', 2) AS INTEGER), 1) END AS month,
           High AS high, Low AS low, RainFall AS rainfall, Snowfall AS snowfall, Daylight_Hours AS daylight_hours
    FROM monthly_weather
)
SELECT 'high' AS measure, month, CAST(high AS DOUBLE) AS value, region FROM weather
UNION ALL SELECT 'low', month, CAST(low AS DOUBLE), region FROM weather
UNION ALL SELECT 'rainfall', month, CAST(rainfall AS DOUBLE), region FROM weather
UNION ALL SELECT 'snowfall', month, CAST(snowfall AS DOUBLE), region FROM weather
UNION ALL SELECT 'daylight_hours', month, CAST(daylight_hours AS DOUBLE), region FROM weather

-- Per weather column: nulls, distinct values, smallest and largest value as text.
SELECT 'Region' AS "column", CAST(count(*) FILTER (WHERE Region IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT Region) AS BIGINT) AS distinct_values, CAST(min(Region) AS VARCHAR) AS min_value,
       CAST(max(Region) AS VARCHAR) AS max_value FROM monthly_weather
UNION ALL
SELECT 'Month' AS "column", CAST(count(*) FILTER (WHERE Month IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT Month) AS BIGINT) AS distinct_values, CAST(min(Month) AS VARCHAR) AS min_value,
       CAST(max(Month) AS VARCHAR) AS max_value FROM monthly_weather
UNION ALL
SELECT 'High' AS "column", CAST(count(*) FILTER (WHERE High IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT High) AS BIGINT) AS distinct_values, CAST(min(High) AS VARCHAR) AS min_value,
       CAST(max(High) AS VARCHAR) AS max_value FROM monthly_weather
UNION ALL
SELECT 'Low' AS "column", CAST(count(*) FILTER (WHERE Low IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT Low) AS BIGINT) AS distinct_values, CAST(min(Low) AS VARCHAR) AS min_value,
       CAST(max(Low) AS VARCHAR) AS max_value FROM monthly_weather
UNION ALL
SELECT 'RainFall' AS "column", CAST(count(*) FILTER (WHERE RainFall IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT RainFall) AS BIGINT) AS distinct_values, CAST(min(RainFall) AS VARCHAR) AS min_value,
       CAST(max(RainFall) AS VARCHAR) AS max_value FROM monthly_weather
UNION ALL
SELECT 'Snowfall' AS "column", CAST(count(*) FILTER (WHERE Snowfall IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT Snowfall) AS BIGINT) AS distinct_values, CAST(min(Snowfall) AS VARCHAR) AS min_value,
       CAST(max(Snowfall) AS VARCHAR) AS max_value FROM monthly_weather
UNION ALL
SELECT 'Daylight_Hours' AS "column", CAST(count(*) FILTER (WHERE Daylight_Hours IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT Daylight_Hours) AS BIGINT) AS distinct_values, CAST(min(Daylight_Hours) AS VARCHAR) AS min_value,
       CAST(max(Daylight_Hours) AS VARCHAR) AS max_value FROM monthly_weather

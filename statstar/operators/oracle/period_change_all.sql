-- period_change_all
, s AS (
    SELECT *, lag(value) OVER (PARTITION BY country_code, indicator_code, sex_code ORDER BY year, id) AS prev_value
    FROM fact WHERE year IN (1994, 2004, 2014, 2024)
)
SELECT id, country_code, indicator_code, sex_code, year, value, prev_value,
       (value - prev_value) / NULLIF(prev_value, 0) * 100 AS pct_change
FROM s

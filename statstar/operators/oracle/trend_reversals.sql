-- trend_reversals
, s AS (
    SELECT c.country_name, f.year, f.id, f.value
    FROM fact f JOIN dim_country c ON f.country_code = c.country_code
    WHERE f.indicator_code = 'IMM_DTP3C' AND f.sex_code = '_T' AND f.year IN (1994, 2004, 2014, 2024)
), p AS (
    SELECT *, lag(value) OVER w AS prev_value, lag(year) OVER w AS prev_year, lag(value, 2) OVER w AS prev2
    FROM s WINDOW w AS (PARTITION BY country_name ORDER BY year, id)
)
SELECT country_name, year, value, prev_year, prev_value
FROM p WHERE value < prev_value AND prev_value > prev2
ORDER BY country_name, year, id

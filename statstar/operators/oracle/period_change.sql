-- period_change
, s AS (
    SELECT c.country_name, f.year, f.id, f.value
    FROM fact f JOIN dim_country c ON f.country_code = c.country_code
    WHERE f.indicator_code = 'HLT_MORT_U5' AND f.sex_code = '_T' AND f.year IN (1994, 2004, 2014, 2024)
), p AS (
    SELECT *, lag(value) OVER (PARTITION BY country_name ORDER BY year, id) AS prev FROM s
)
SELECT country_name, year,
       round(value, 2) AS deaths_per_1000_live_births,
       round(prev, 2) AS prev_decade_rate,
       round((value - prev) / NULLIF(prev, 0) * 100, 2) AS pct_change
FROM p ORDER BY country_name, year, id

-- first_last_change
, s AS (
    SELECT c.country_name, f.year, f.id, f.value
    FROM fact f JOIN dim_country c ON f.country_code = c.country_code
    WHERE f.indicator_code = 'HLT_MORT_U5' AND f.sex_code = '_T' AND f.value IS NOT NULL
), r AS (
    SELECT *,
           row_number() OVER (PARTITION BY country_name ORDER BY year, id) AS rf,
           row_number() OVER (PARTITION BY country_name ORDER BY year DESC, id DESC) AS rl
    FROM s
)
SELECT a.country_name, a.year AS first_year, a.value AS first_value, b.year AS last_year, b.value AS last_value,
       (b.value - a.value) / NULLIF(a.value, 0) * 100 AS pct_change
FROM r a JOIN r b ON a.country_name = b.country_name AND a.rf = 1 AND b.rl = 1

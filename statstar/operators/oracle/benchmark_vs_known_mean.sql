-- benchmark_vs_known_mean
, s AS (
    SELECT c.country_name, f.value FROM fact f JOIN dim_country c ON f.country_code = c.country_code
    WHERE f.indicator_code = 'HLT_MORT_U5' AND f.year = 2024 AND f.sex_code = '_T'
), m AS (SELECT avg(value) AS m FROM s)
SELECT country_name, round(value, 2) AS mortality_rate, round((SELECT m FROM m), 2) AS regional_avg,
       CASE WHEN value > (SELECT m FROM m) THEN 'Above Average' ELSE 'Below Average' END AS status
FROM s ORDER BY mortality_rate DESC NULLS LAST, country_name

-- benchmark_vs_mean
, s AS (SELECT * FROM fact WHERE indicator_code = 'HLT_MORT_U5' AND year = 2024 AND sex_code = '_T'),
m AS (SELECT avg(value) AS m FROM s)
SELECT c.country_name, round(s.value, 2) AS mortality_rate, round((SELECT m FROM m), 2) AS regional_avg,
       CASE WHEN s.value > (SELECT m FROM m) THEN 'Above Average' ELSE 'Below Average' END AS status
FROM s JOIN dim_country c ON s.country_code = c.country_code
ORDER BY mortality_rate DESC NULLS LAST, c.country_name

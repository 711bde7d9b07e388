-- regional_benchmark
, s AS (
    SELECT c.country_name, c.region, f.value FROM fact f JOIN dim_country c ON f.country_code = c.country_code
    WHERE f.indicator_code = 'HLT_MORT_U5' AND f.year = 2024 AND f.sex_code = '_T'
), m AS (SELECT region, avg(value) AS m FROM s GROUP BY region)
SELECT s.country_name, s.region, round(s.value, 2) AS mortality_rate, round(m.m, 2) AS region_avg,
       CASE WHEN s.value > m.m THEN 'Above Average' ELSE 'Below Average' END AS status
FROM s JOIN m ON s.region IS NOT DISTINCT FROM m.region

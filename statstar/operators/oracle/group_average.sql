-- group_average
SELECT c.income_group, round(avg(f.value), 2) AS avg_mortality_rate, count(*) AS country_count
FROM fact f JOIN dim_country c ON f.country_code = c.country_code
WHERE f.indicator_code = 'HLT_MORT_U5' AND f.year = 2024 AND f.sex_code = '_T'
GROUP BY c.income_group
ORDER BY avg_mortality_rate DESC NULLS LAST, c.income_group NULLS FIRST

-- group_average_all
SELECT f.indicator_code, f.year, c.income_group, avg(f.value) AS avg_value, count(*) AS row_count
FROM fact f JOIN dim_country c ON f.country_code = c.country_code
WHERE f.sex_code = '_T'
GROUP BY f.indicator_code, f.year, c.income_group

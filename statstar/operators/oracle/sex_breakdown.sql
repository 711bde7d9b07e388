-- sex_breakdown
SELECT c.country_name, s.sex_name, round(f.value, 2) AS deaths_per_1000_live_births_2024
FROM fact f
JOIN dim_country c ON f.country_code = c.country_code
JOIN dim_sex s ON f.sex_code = s.sex_code
WHERE f.indicator_code = 'HLT_MORT_U5' AND f.year = 2024 AND f.sex_code <> '_T'
ORDER BY c.country_name, s.sex_name, f.id

-- snapshot_check
SELECT c.country_name, round(f.value, 1) AS mortality_rate
FROM fact f JOIN dim_country c ON f.country_code = c.country_code
WHERE f.indicator_code = 'HLT_MORT_U5' AND f.sex_code = '_T' AND f.year = 2024
ORDER BY f.value DESC NULLS LAST, c.country_name, f.id

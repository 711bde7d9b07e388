-- indicator_checkpoints
SELECT c.country_name, f.year, f.value AS percent_of_value
FROM fact f JOIN dim_country c ON f.country_code = c.country_code
WHERE f.indicator_code = 'IMM_DTP3C' AND f.sex_code = '_T' AND f.year IN (1994, 2004, 2014, 2024)
ORDER BY c.country_name, f.year, f.id

-- reporting_mart
SELECT f.id, f.country_code, c.country_name, c.region, c.income_group, f.indicator_code, i.indicator_name, i.unit_of_measure,
       i.domain, d.program, f.sex_code, s.sex_name, f.year, f.value, f.obs_status
FROM fact f
LEFT JOIN dim_country c ON c.country_code = f.country_code
LEFT JOIN dim_indicator i ON i.indicator_code = f.indicator_code
LEFT JOIN dim_domain d ON d.domain_name = i.domain
LEFT JOIN dim_sex s ON s.sex_code = f.sex_code

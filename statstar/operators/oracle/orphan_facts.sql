-- orphan_facts
SELECT id, 'country' AS check_type, country_code AS code FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM dim_country d WHERE d.country_code = f.country_code)
UNION ALL
SELECT id, 'indicator', indicator_code FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM dim_indicator d WHERE d.indicator_code = f.indicator_code)
UNION ALL
SELECT id, 'sex', sex_code FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM dim_sex d WHERE d.sex_code = f.sex_code)

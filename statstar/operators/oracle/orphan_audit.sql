-- orphan_audit
SELECT 'country' AS check_type,
       (SELECT count(*) FROM fact WHERE country_code NOT IN (SELECT country_code FROM dim_country)) AS orphan_count
UNION ALL
SELECT 'indicator', (SELECT count(*) FROM fact WHERE indicator_code NOT IN (SELECT indicator_code FROM dim_indicator))
UNION ALL
SELECT 'sex', (SELECT count(*) FROM fact WHERE sex_code NOT IN (SELECT sex_code FROM dim_sex))

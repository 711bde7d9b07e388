-- star_constraint_check
SELECT 'fact_observation' AS table_name, 'key' AS rule, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM fact GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_observation', 'not_null:country_code', (SELECT count(*) FROM fact WHERE country_code IS NULL)
UNION ALL
SELECT 'fact_observation', 'not_null:indicator_code', (SELECT count(*) FROM fact WHERE indicator_code IS NULL)
UNION ALL
SELECT 'fact_observation', 'not_null:sex_code', (SELECT count(*) FROM fact WHERE sex_code IS NULL)
UNION ALL
SELECT 'fact_observation', 'not_null:year', (SELECT count(*) FROM fact WHERE year IS NULL)
UNION ALL
SELECT 'dim_country' AS table_name, 'key' AS rule, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_country GROUP BY country_code HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_country', 'not_null:country_name', (SELECT count(*) FROM dim_country WHERE country_name IS NULL)
UNION ALL
SELECT 'dim_indicator' AS table_name, 'key' AS rule, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_indicator GROUP BY indicator_code HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_indicator', 'not_null:indicator_name', (SELECT count(*) FROM dim_indicator WHERE indicator_name IS NULL)
UNION ALL
SELECT 'dim_indicator', 'not_null:domain', (SELECT count(*) FROM dim_indicator WHERE domain IS NULL)
UNION ALL
SELECT 'dim_sex' AS table_name, 'key' AS rule, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_sex GROUP BY sex_code HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_sex', 'not_null:sex_name', (SELECT count(*) FROM dim_sex WHERE sex_name IS NULL)
UNION ALL
SELECT 'dim_domain' AS table_name, 'key' AS rule, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_domain GROUP BY domain_name HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_domain', 'not_null:program', (SELECT count(*) FROM dim_domain WHERE program IS NULL)

-- table_row_counts
SELECT 'dim_country' AS table_name, (SELECT count(*) FROM dim_country) AS row_count
UNION ALL SELECT 'dim_indicator', (SELECT count(*) FROM dim_indicator)
UNION ALL SELECT 'dim_sex', (SELECT count(*) FROM dim_sex)
UNION ALL SELECT 'dim_domain', (SELECT count(*) FROM dim_domain)
UNION ALL SELECT 'fact_observation', (SELECT count(*) FROM fact)

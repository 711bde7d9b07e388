-- load_report
, per_domain AS (
    SELECT c.domain, count(*) AS n FROM kept k JOIN indicator_catalog c ON c.indicator_code = k.ind_code GROUP BY c.domain
)
SELECT 'lines' AS section, 'total' AS item, count(*) AS amount FROM feed_parsed
UNION ALL SELECT 'lines', 'kept', count(*) FROM kept
UNION ALL SELECT 'lines', 'dropped', count(*) FROM feed_parsed WHERE NOT is_kept
UNION ALL SELECT 'codes', 'countries', count(DISTINCT area_code) FROM kept
UNION ALL SELECT 'codes', 'indicators', count(DISTINCT ind_code) FROM kept
UNION ALL SELECT 'lines_by_domain', domain, n FROM per_domain
UNION ALL SELECT 'facts_by_domain', domain, n FROM per_domain
UNION ALL SELECT 'table_rows', 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'table_rows', 'dim_indicator', count(*) FROM dim_indicator
UNION ALL SELECT 'table_rows', 'dim_sex', count(*) FROM dim_sex
UNION ALL SELECT 'table_rows', 'dim_domain', count(*) FROM dim_domain
UNION ALL SELECT 'table_rows', 'fact_observation', count(*) FROM fact

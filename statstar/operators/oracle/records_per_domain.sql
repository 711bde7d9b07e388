-- records_per_domain
SELECT i.domain, count(*) AS cnt
FROM fact f JOIN dim_indicator i ON f.indicator_code = i.indicator_code
GROUP BY i.domain ORDER BY cnt DESC, i.domain

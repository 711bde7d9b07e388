-- records_per_program
SELECT d.program, count(*) AS domains, CAST(coalesce(sum(x.n), 0) AS BIGINT) AS fact_count
FROM dim_domain d
LEFT JOIN (
    SELECT i.domain, count(*) AS n
    FROM fact f JOIN dim_indicator i ON f.indicator_code = i.indicator_code
    GROUP BY i.domain
) x ON x.domain = d.domain_name
GROUP BY d.program

-- rows_by_domain
SELECT c.domain, count(*) AS record_count
FROM kept k JOIN indicator_catalog c ON c.indicator_code = k.ind_code
GROUP BY c.domain ORDER BY c.domain

-- label_conflicts
SELECT 'country' AS kind, area_code AS code, count(DISTINCT area_label) AS label_count,
       arg_max(area_label, src_seq) AS kept_label
FROM kept GROUP BY area_code HAVING count(DISTINCT area_label) >= 2
UNION ALL
SELECT 'indicator' AS kind, ind_code AS code, count(DISTINCT ind_label) AS label_count,
       arg_min(ind_label, src_seq) AS kept_label
FROM kept GROUP BY ind_code HAVING count(DISTINCT ind_label) >= 2

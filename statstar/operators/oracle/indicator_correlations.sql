-- indicator_correlations
SELECT a.indicator_code AS indicator_a, b.indicator_code AS indicator_b, count(*) AS shared_count,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN round(corr(a.value, b.value), 6) END AS correlation
FROM observed_total a
JOIN observed_total b ON a.country_code = b.country_code AND a.year = b.year AND a.indicator_code < b.indicator_code
GROUP BY ALL HAVING count(*) >= 10

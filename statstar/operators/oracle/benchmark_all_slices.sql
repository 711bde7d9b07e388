-- benchmark_all_slices
, t AS (SELECT * FROM fact WHERE sex_code = '_T'),
m AS (SELECT indicator_code, year, avg(value) AS slice_avg FROM t GROUP BY indicator_code, year)
SELECT t.id, t.country_code, t.indicator_code, t.year, t.value, m.slice_avg,
       CASE WHEN t.value > m.slice_avg THEN 'Above Average' ELSE 'Below Average' END AS status
FROM t JOIN m ON t.indicator_code = m.indicator_code AND t.year = m.year

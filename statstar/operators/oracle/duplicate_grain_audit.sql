-- duplicate_grain_audit
SELECT country_code, indicator_code, sex_code, year, count(*) AS row_count
FROM fact GROUP BY country_code, indicator_code, sex_code, year HAVING count(*) >= 2

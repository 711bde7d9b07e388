-- indicator_year_summary
SELECT indicator_code, sex_code, year, count(*) AS fact_count, count(value) AS value_count,
       count(DISTINCT country_code) AS countries, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM fact GROUP BY indicator_code, sex_code, year

-- coverage_all_indicators
SELECT country_code, indicator_code, sex_code, min(year) AS earliest_year, max(year) AS latest_year,
       count(*) AS record_count, count(value) AS value_count
FROM fact GROUP BY country_code, indicator_code, sex_code

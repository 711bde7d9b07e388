-- series_year_gaps
, years AS (SELECT DISTINCT country_code, indicator_code, sex_code, year FROM fact),
spans AS (
    SELECT country_code, indicator_code, sex_code, min(year) AS first_year, max(year) AS last_year,
           count(*) AS observed_years
    FROM years GROUP BY country_code, indicator_code, sex_code
)
SELECT country_code, indicator_code, sex_code, first_year, last_year, observed_years,
       CAST(last_year - first_year + 1 - observed_years AS BIGINT) AS missing_years
FROM spans WHERE last_year - first_year + 1 - observed_years > 0

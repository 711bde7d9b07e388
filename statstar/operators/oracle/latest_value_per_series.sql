-- latest_value_per_series
SELECT country_code, indicator_code, sex_code, year AS latest_year, value, id FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, sex_code ORDER BY year DESC, id DESC) AS rn
    FROM fact WHERE value IS NOT NULL
) WHERE rn = 1

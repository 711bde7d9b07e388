-- first_per_grain
SELECT id, country_code, indicator_code, sex_code, year, value, lower_bound, upper_bound, data_source, obs_status FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, sex_code, year ORDER BY id) AS rn FROM fact
) WHERE rn = 1

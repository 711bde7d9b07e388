-- trend_projection
, lines AS (
    SELECT country_code, indicator_code, sex_code, quintile_code, residence_code, count(*) AS year_count,
           max(year) AS last_year, arg_max(value, year) AS last_value,
           regr_slope(value, year - 2000) AS slope, regr_intercept(value, year - 2000) AS level
    FROM observed GROUP BY ALL HAVING count(*) >= 10
)
SELECT country_code, indicator_code, sex_code, quintile_code, residence_code, year_count, last_year, last_value,
       round(slope, 6) AS yearly_change, round(level + slope * 30, 6) AS projected_value
FROM lines

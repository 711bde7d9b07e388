-- weighted_group_average
, w AS (
    SELECT country_code, avg(value) AS w FROM fact
    WHERE indicator_code = 'DEM_BIRTHS' AND year = 2024 AND sex_code = '_T'
    GROUP BY country_code
), r AS (
    SELECT c.income_group, f.country_code, f.value, w.w
    FROM fact f JOIN dim_country c ON f.country_code = c.country_code
    JOIN w ON w.country_code = f.country_code
    WHERE f.indicator_code = 'HLT_MORT_U5' AND f.year = 2024 AND f.sex_code = '_T'
      AND f.value IS NOT NULL AND w.w > 0
)
SELECT income_group, sum(value * w) / sum(w) AS weighted_avg, avg(value) AS unweighted_avg,
       count(DISTINCT country_code) AS country_count
FROM r GROUP BY income_group

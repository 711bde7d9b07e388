-- yearly_panel
, bounds AS (
    SELECT country_code, indicator_code, sex_code, quintile_code, residence_code, min(year) AS lo, max(year) AS hi
    FROM observed GROUP BY ALL
),
years AS (
    SELECT * EXCLUDE (lo, hi), CAST(unnest(range(lo, hi + 1)) AS INT) AS year FROM bounds
),
placed AS (
    SELECT y.*, o.value,
           last_value(CASE WHEN o.value IS NOT NULL THEN y.year END IGNORE NULLS) OVER past AS y0,
           last_value(o.value IGNORE NULLS) OVER past AS v0,
           first_value(CASE WHEN o.value IS NOT NULL THEN y.year END IGNORE NULLS) OVER future AS y1,
           first_value(o.value IGNORE NULLS) OVER future AS v1
    FROM years y LEFT JOIN observed o USING (country_code, indicator_code, sex_code, quintile_code, residence_code, year)
    WINDOW past AS (PARTITION BY y.country_code, y.indicator_code, y.sex_code, y.quintile_code, y.residence_code
                    ORDER BY y.year ROWS UNBOUNDED PRECEDING),
           future AS (PARTITION BY y.country_code, y.indicator_code, y.sex_code, y.quintile_code, y.residence_code
                      ORDER BY y.year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT country_code, indicator_code, sex_code, quintile_code, residence_code, year,
       coalesce(value, v0 + (v1 - v0) * (year - y0) / (y1 - y0)) AS value, value IS NOT NULL AS observed
FROM placed

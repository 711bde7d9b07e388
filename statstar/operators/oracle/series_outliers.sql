-- series_outliers
, near AS (
    SELECT *, lag(year) OVER w AS y0, lag(value) OVER w AS v0, lead(year) OVER w AS y1, lead(value) OVER w AS v1,
           count(*) OVER (PARTITION BY country_code, indicator_code, sex_code, quintile_code, residence_code) AS n
    FROM observed
    WINDOW w AS (PARTITION BY country_code, indicator_code, sex_code, quintile_code, residence_code ORDER BY year)
),
rated AS (
    SELECT *, v0 + (v1 - v0) * (year - y0) / (y1 - y0) AS expected, round(abs(value - expected), 6) AS deviation
    FROM near WHERE y0 IS NOT NULL AND y1 IS NOT NULL AND n >= 10
),
typical AS (
    SELECT country_code, indicator_code, sex_code, quintile_code, residence_code, median(deviation) AS typical_deviation
    FROM rated GROUP BY ALL
)
SELECT country_code, indicator_code, sex_code, quintile_code, residence_code, year, value, expected, deviation, typical_deviation
FROM rated JOIN typical USING (country_code, indicator_code, sex_code, quintile_code, residence_code)
WHERE deviation > 10 * typical_deviation

-- checkpoint_gaps
, pairs AS (SELECT DISTINCT country_code, indicator_code FROM fact WHERE sex_code = '_T'),
checkpoints AS (SELECT * FROM (VALUES (1994), (2004), (2014), (2024)) AS t(missing_year))
SELECT p.country_code, p.indicator_code, c.missing_year
FROM pairs p, checkpoints c
WHERE NOT EXISTS (
    SELECT 1 FROM fact f
    WHERE f.sex_code = '_T' AND f.country_code = p.country_code
      AND f.indicator_code = p.indicator_code AND f.year = c.missing_year
)

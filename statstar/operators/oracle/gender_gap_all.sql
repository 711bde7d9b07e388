-- gender_gap_all
SELECT country_code, indicator_code, year,
       max(CASE WHEN sex_code = 'F' THEN value END) AS female_max,
       max(CASE WHEN sex_code = 'M' THEN value END) AS male_max,
       max(CASE WHEN sex_code = 'M' THEN value END) - max(CASE WHEN sex_code = 'F' THEN value END) AS gap
FROM fact WHERE sex_code IN ('F', 'M')
GROUP BY country_code, indicator_code, year

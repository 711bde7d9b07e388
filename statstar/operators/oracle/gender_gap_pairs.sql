-- gender_gap_pairs
SELECT c.country_name, round(fe.value, 2) AS female_rate, round(m.value, 2) AS male_rate,
       round(m.value - fe.value, 2) AS gender_gap
FROM fact m
JOIN fact fe ON m.country_code = fe.country_code AND m.indicator_code = fe.indicator_code AND m.year = fe.year
JOIN dim_country c ON m.country_code = c.country_code
WHERE m.sex_code = 'M' AND fe.sex_code = 'F' AND m.indicator_code = 'HLT_MORT_U5' AND m.year = 2024
ORDER BY gender_gap DESC NULLS LAST, c.country_name, male_rate, female_rate

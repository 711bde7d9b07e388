-- null_audit
SELECT count(*) AS total_rows,
       CAST(sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_value,
       CAST(sum(CASE WHEN country_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_country,
       CAST(sum(CASE WHEN indicator_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_indicator,
       CAST(sum(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_year,
       CAST(sum(CASE WHEN sex_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sex
FROM fact

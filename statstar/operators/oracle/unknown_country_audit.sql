-- unknown_country_audit
SELECT d.country_code, d.country_name,
       (SELECT count(*) FROM fact f WHERE f.country_code = d.country_code) AS fact_count
FROM dim_country d
WHERE NOT EXISTS (SELECT 1 FROM country_meta m WHERE m.country_code = d.country_code)

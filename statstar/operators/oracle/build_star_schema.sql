-- build_star_schema
SELECT * FROM fact

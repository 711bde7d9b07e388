-- incremental_star_merge
SELECT * FROM dim_country

-- dim_country
SELECT * FROM dim_country

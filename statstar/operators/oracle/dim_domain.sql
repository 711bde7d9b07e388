-- dim_domain
SELECT * FROM dim_domain

-- dim_indicator
SELECT * FROM dim_indicator

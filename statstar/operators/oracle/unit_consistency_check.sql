-- unit_consistency_check
SELECT domain, count(*) AS indicator_count, count(DISTINCT unit_of_measure) AS unit_count,
       count(DISTINCT unit_of_measure) > 1 AS mixed_units
FROM dim_indicator GROUP BY domain

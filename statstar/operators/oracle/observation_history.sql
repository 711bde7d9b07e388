-- observation_history
, flagged AS (
    SELECT *, row_number() OVER c = 1 OR value IS DISTINCT FROM lag(value) OVER c AS opens
    FROM observation
    WINDOW c AS (PARTITION BY country_code, indicator_code, sex_code, quintile_code, residence_code, time_period ORDER BY id)
),
numbered AS (
    SELECT *, CAST(sum(CAST(opens AS INT)) OVER (
        PARTITION BY country_code, indicator_code, sex_code, quintile_code, residence_code, time_period ORDER BY id) AS BIGINT) AS version
    FROM flagged
),
versions AS (
    SELECT country_code, indicator_code, sex_code, quintile_code, residence_code, time_period, version,
           arg_min(year, id) AS year, min(id) AS valid_from, arg_min(feed_file, id) AS feed_file, count(*) AS fact_count
    FROM numbered GROUP BY ALL
)
SELECT v.country_code, v.indicator_code, v.sex_code, v.quintile_code, v.residence_code, v.time_period, v.version, v.year,
       f.value, v.valid_from,
       lead(v.valid_from) OVER (PARTITION BY v.country_code, v.indicator_code, v.sex_code, v.quintile_code, v.residence_code,
                                v.time_period ORDER BY v.version) AS valid_to,
       v.feed_file, v.fact_count
FROM versions v JOIN fact f ON f.id = v.valid_from

-- revision_changes
, prevs AS (
    SELECT *, lag(id) OVER w AS prev_id, lag(value) OVER w AS prev_value
    FROM fact
    WINDOW w AS (PARTITION BY country_code, indicator_code, sex_code, year ORDER BY id)
)
SELECT id, country_code, indicator_code, sex_code, year, value, prev_id, prev_value, value - prev_value AS change
FROM prevs WHERE obs_status = 'Revised'

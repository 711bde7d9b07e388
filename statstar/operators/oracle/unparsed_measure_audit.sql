-- unparsed_measure_audit
SELECT ind_code AS indicator_code, obs_value, count(*) AS line_count
FROM kept
WHERE obs_value <> ''
  AND NOT coalesce(regexp_full_match(obs_value, '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*$'), false)
GROUP BY ind_code, obs_value

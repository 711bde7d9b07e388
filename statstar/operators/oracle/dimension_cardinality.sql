-- dimension_cardinality
SELECT count(DISTINCT area_code) AS countries, count(DISTINCT ind_code) AS indicators FROM kept

-- Shared common table expressions: parsed feed lines, kept lines, facts and
-- the four dimensions, stated directly from the load rules.
WITH feed_parsed AS (
    SELECT
        f.*,
        split_part(f.ref_area, ': ', 1) AS area_code,
        CASE WHEN position(': ' IN f.ref_area) > 0
             THEN substr(f.ref_area, position(': ' IN f.ref_area) + 2) END AS area_label,
        split_part(f.indicator, ': ', 1) AS ind_code,
        CASE WHEN position(': ' IN f.indicator) > 0
             THEN substr(f.indicator, position(': ' IN f.indicator) + 2) END AS ind_label,
        CASE
            WHEN regexp_full_match(f.time_period, '^\s*[+-]?\d+\s*$')
                THEN TRY_CAST(trim(f.time_period) AS INTEGER)
            WHEN regexp_full_match(split_part(f.time_period, '-', 1), '^\s*[+-]?\d+\s*$')
                THEN TRY_CAST(trim(split_part(f.time_period, '-', 1)) AS INTEGER)
        END AS year_parsed,
        split_part(f.indicator, ': ', 1) IN (SELECT indicator_code FROM indicator_catalog) AS is_kept
    FROM indicator_feed f
),
kept AS (
    SELECT * FROM feed_parsed WHERE is_kept
),
fact AS (
    SELECT
        CAST(row_number() OVER (ORDER BY src_seq) AS BIGINT) AS id,
        area_code AS country_code,
        ind_code AS indicator_code,
        split_part(sex, ': ', 1) AS sex_code,
        year_parsed AS year,
        CASE WHEN regexp_full_match(obs_value, '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*$')
             THEN TRY_CAST(trim(obs_value) AS DOUBLE) END AS value,
        CASE WHEN regexp_full_match(lower_bound, '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*$')
             THEN TRY_CAST(trim(lower_bound) AS DOUBLE) END AS lower_bound,
        CASE WHEN regexp_full_match(upper_bound, '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*$')
             THEN TRY_CAST(trim(upper_bound) AS DOUBLE) END AS upper_bound,
        coalesce(data_source, '') AS data_source,
        CASE WHEN position(': ' IN coalesce(obs_status, '')) > 0
             THEN split_part(obs_status, ': ', 2)
             ELSE coalesce(obs_status, '') END AS obs_status
    FROM kept
),
dim_country AS (
    SELECT
        n.country_code,
        n.country_name,
        CASE WHEN m.country_code IS NULL THEN 'Unknown' ELSE m.region END AS region,
        CASE WHEN m.country_code IS NULL THEN 'Unknown' ELSE m.income_group END AS income_group
    FROM (
        SELECT area_code AS country_code, arg_max(area_label, src_seq) AS country_name
        FROM kept GROUP BY area_code
    ) n
    LEFT JOIN country_meta m ON m.country_code = n.country_code
),
dim_indicator AS (
    SELECT
        k.ind_code AS indicator_code,
        arg_min(k.ind_label, k.src_seq) AS indicator_name,
        arg_min(
            CASE WHEN position(': ' IN coalesce(k.unit_measure, '')) > 0
                 THEN substr(k.unit_measure, position(': ' IN k.unit_measure) + 2)
                 ELSE coalesce(k.unit_measure, '') END,
            k.src_seq
        ) AS unit_of_measure,
        any_value(c.domain) AS domain
    FROM kept k JOIN indicator_catalog c ON c.indicator_code = k.ind_code
    GROUP BY k.ind_code
),
dim_sex AS (
    SELECT * FROM (VALUES ('F', 'Female'), ('M', 'Male'), ('_T', 'Total')) AS t(sex_code, sex_name)
),
dim_domain AS (
    SELECT domain_name, program FROM domain_program
),
observation AS (
    SELECT f.*, k.feed_file, k.time_period,
           split_part(k.wealth_quintile, ': ', 1) AS quintile_code,
           split_part(k.residence, ': ', 1) AS residence_code
    FROM fact f JOIN (SELECT *, row_number() OVER (ORDER BY src_seq) AS id FROM kept) k ON k.id = f.id
),
observed AS (
    SELECT country_code, indicator_code, sex_code, quintile_code, residence_code, year, arg_max(value, id) AS value
    FROM observation WHERE isfinite(value)
    GROUP BY ALL
),
observed_total AS (
    SELECT country_code, indicator_code, year, value FROM observed
    WHERE sex_code = '_T' AND quintile_code = '_T' AND residence_code = '_T'
)

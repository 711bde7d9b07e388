-- income_correlation
, leveled AS (
    SELECT o.indicator_code, o.year, o.value,
           list_position(['Low Income', 'Lower Middle Income', 'Upper Middle Income', 'High Income'], c.income_group) AS level
    FROM observed_total o JOIN dim_country c ON c.country_code = o.country_code
),
ranked AS (
    SELECT indicator_code, year, level,
           rank() OVER (PARTITION BY indicator_code, year ORDER BY level)
             + (count(*) OVER (PARTITION BY indicator_code, year, level) - 1) / 2.0 AS x,
           rank() OVER (PARTITION BY indicator_code, year ORDER BY value)
             + (count(*) OVER (PARTITION BY indicator_code, year, value) - 1) / 2.0 AS y
    FROM leveled WHERE level > 0
)
SELECT indicator_code, year, count(*) AS country_count, count(DISTINCT level) AS group_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS rank_correlation
FROM ranked GROUP BY ALL

"""Publishing the benchmark as a catalog view for reporting tools.

The view is plain SQL over the catalog tables that point at the stored
star, so it holds no rows: every read recomputes from whatever version the
tables point at.  It is created only when nothing of that name exists, so a
second publication, even with other parameters, keeps the first definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar import config


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def benchmark_view_sql(
    view: str, database: str, indicator: str, year: int, sex: str = config.TOTAL_SEX
) -> str:
    """``CREATE VIEW IF NOT EXISTS`` text of the rounded-mean benchmark view.

    The slice mean is an uncorrelated scalar subquery, evaluated once per
    read; values are compared with the mean rounded to two places.
    """
    in_slice = (
        f"f.indicator_code = {_sql_text(indicator)} AND f.year = {int(year)} "
        f"AND f.sex_code = {_sql_text(sex)}"
    )
    mean = f"(SELECT avg(f.value) FROM {database}.fact_observation f WHERE {in_slice})"
    return f"""
CREATE VIEW IF NOT EXISTS {view} AS
SELECT c.country_name,
       round(f.value, 2) AS mortality_rate,
       round({mean}, 2) AS regional_avg,
       CASE WHEN f.value > round({mean}, 2) THEN {_sql_text(config.ABOVE)}
            ELSE {_sql_text(config.BELOW)} END AS status
FROM {database}.fact_observation f
JOIN {database}.dim_country c ON f.country_code = c.country_code
WHERE {in_slice}
"""


def publish_benchmark_view(
    spark: SparkSession,
    database: str,
    view: str = config.BENCHMARK_VIEW,
    indicator: str = config.MORTALITY_INDICATOR,
    year: int = config.LATEST_YEAR,
) -> bool:
    """Create the benchmark view unless a table or view of that name exists.

    Returns True when this call created it.
    """
    if spark.catalog.tableExists(view):
        return False
    spark.sql(benchmark_view_sql(view, database, indicator, year))
    return True


def read_benchmark_view(spark: SparkSession, view: str = config.BENCHMARK_VIEW) -> DataFrame:
    """Rows of the view, highest rounded value first."""
    return spark.table(view).orderBy(F.desc_nulls_last("mortality_rate"), "country_name")

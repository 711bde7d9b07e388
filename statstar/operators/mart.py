"""One flat table for reporting tools: every fact with the attributes of its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statstar.operators.star import Star


def reporting_mart(star: Star) -> DataFrame:
    """Every fact once, with names and attributes; null where a dimension has no row.

    Left joins keep facts with unknown codes.  The facts stay where they are as
    long as the dimensions are small enough to be broadcast.
    """
    programs = star.dim_domain.select(F.col("domain_name").alias("domain"), "program")
    indicators = star.dim_indicator.join(programs, "domain", "left")
    facts = star.fact_with_ids().join(star.dim_country, "country_code", "left")
    return facts.join(indicators, "indicator_code", "left").join(star.dim_sex, "sex_code", "left").select(
        "id", "country_code", "country_name", "region", "income_group", "indicator_code", "indicator_name",
        "unit_of_measure", "domain", "program", "sex_code", "sex_name", "year", "value", "obs_status",
    )

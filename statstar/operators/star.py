"""Star-schema construction: four dimensions and the fact table.

Dimensions come from the kept feed lines and the lookup tables; the fact
table is one typed row per kept line.  Everything is lazy: a :class:`Star`
holds DataFrames, and an analysis that only needs a dimension or a slice of
the facts reads only the columns it uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.operators.clean import (
    FACT_COLUMNS,
    area_labels,
    indicator_labels,
    kept_lines,
    parse_facts,
)
from statstar.operators.ordering import dense_ids
from statstar.sources.tables import FeedTables

# The sex dimension is fixed, whatever codes the feed carries.
SEX_ROWS = (("F", "Female"), ("M", "Male"), ("_T", "Total"))

# Region and income group of an area the country metadata does not list.
UNKNOWN = "Unknown"

# Names of the five star tables, dimensions first.
STAR_TABLES = ("dim_country", "dim_indicator", "dim_sex", "dim_domain", "fact_observation")


def latest_area_names(kept: DataFrame) -> DataFrame:
    """(country_code, country_name): each code's label on its latest kept line.

    ``max_by`` is a partial aggregate, so a hot code is combined map-side
    before the shuffle.
    """
    return area_labels(kept).groupBy("country_code").agg(
        F.max_by("country_name", "src_seq").alias("country_name")
    )


def dim_country(kept: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per area code of the kept lines, with the latest label.

    The name is the label on the kept line with the highest ``src_seq``.
    """
    return with_country_metadata(latest_area_names(kept), meta)


def with_country_metadata(names: DataFrame, meta: DataFrame) -> DataFrame:
    """Add region and income group to (country_code, country_name) rows.

    They come from the metadata by exact code; both are ``Unknown`` when the
    code is not listed, and listed nulls stay null.
    """
    listed = meta.select(
        F.col("country_code").alias("_meta_code"),
        "region",
        "income_group",
        F.lit(True).alias("_listed"),
    )
    joined = names.join(
        listed, names["country_code"] == F.col("_meta_code"), "left"
    )
    return joined.select(
        "country_code",
        "country_name",
        F.when(F.col("_listed"), F.col("region")).otherwise(F.lit(UNKNOWN)).alias("region"),
        F.when(F.col("_listed"), F.col("income_group"))
        .otherwise(F.lit(UNKNOWN))
        .alias("income_group"),
    )


def dim_indicator(kept: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per kept indicator code: first line's name and unit, catalog domain."""
    first = indicator_labels(kept).groupBy("indicator_code").agg(
        F.min_by(F.struct("indicator_name", "unit_of_measure"), "src_seq").alias("_first")
    )
    domains = catalog.select(F.col("indicator_code").alias("_cat_code"), "domain")
    return first.join(domains, first["indicator_code"] == F.col("_cat_code"), "inner").select(
        "indicator_code",
        F.col("_first.indicator_name").alias("indicator_name"),
        F.col("_first.unit_of_measure").alias("unit_of_measure"),
        "domain",
    )


def dim_sex(spark: SparkSession) -> DataFrame:
    """The fixed sex dimension: F Female, M Male, _T Total (a JVM-side VALUES relation)."""
    rows = ", ".join(f"('{code}', '{name}')" for code, name in SEX_ROWS)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS dim_sex(sex_code, sex_name)")


def dim_domain(programs: DataFrame) -> DataFrame:
    """Every configured domain with its program, used by an indicator or not."""
    return programs.select("domain_name", "program")


def fact_observation(kept: DataFrame) -> DataFrame:
    """Typed facts with dense ids 1..N in ``src_seq`` order, duplicates kept."""
    return dense_ids(parse_facts(kept)).select("id", *FACT_COLUMNS)


@dataclass
class Star:
    """The five tables of a load.

    ``fact`` carries the fact columns plus ``seq``, a unique column that
    orders the facts like their ids (``src_seq`` while the star is derived
    from the feed, ``id`` once it is stored).  Operators that only need that
    order use ``seq``; :meth:`fact_with_ids` adds the dense ``id`` itself.
    """

    fact: DataFrame
    dim_country: DataFrame
    dim_indicator: DataFrame
    dim_sex: DataFrame
    dim_domain: DataFrame
    ids_are_seq: bool = False
    country_names: DataFrame | None = None
    _numbered: DataFrame | None = field(default=None, repr=False)
    _ids: DataFrame | None = field(default=None, repr=False)

    def fact_with_ids(self) -> DataFrame:
        """Facts with their dense ``id`` (and ``seq``)."""
        if self.ids_are_seq:
            return self.fact.withColumn("id", F.col("seq"))
        if self._numbered is None:
            self._numbered = dense_ids(self.fact, seq_col="seq", id_col="id")
        return self._numbered

    def id_map(self) -> DataFrame:
        """(seq, id) of every fact: the numbering alone, over one narrow column."""
        if self.ids_are_seq:
            return self.fact.select("seq", F.col("seq").alias("id"))
        if self._ids is None:
            self._ids = dense_ids(self.fact.select("seq"), seq_col="seq", id_col="id")
        return self._ids

    def with_ids(self, rows: DataFrame, seq_col: str = "seq", id_col: str = "id") -> DataFrame:
        """Attach the fact id to a few rows that carry a fact's ``seq``.

        Only the narrow id map is numbered and shuffled; the rows join it by
        ``seq``.  Use this when a result holds a small part of the facts.
        """
        ids = self.id_map().select(F.col("seq").alias(seq_col), F.col("id").alias(id_col))
        return rows.join(ids, seq_col, "inner")

    def fact_observation(self) -> DataFrame:
        """The stored fact table: ``id`` and the fact columns."""
        return self.fact_with_ids().select("id", *FACT_COLUMNS)

    def table(self, name: str) -> DataFrame:
        """One of the five tables by name."""
        if name == "fact_observation":
            return self.fact_observation()
        if name not in STAR_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def names(self) -> DataFrame:
        """(country_code, country_name) of ``dim_country``, without the metadata columns."""
        if self.country_names is not None:
            return self.country_names
        return self.dim_country.select("country_code", "country_name")

    def named_facts(self) -> DataFrame:
        """Facts of areas listed in ``dim_country``, with their country name."""
        return self.fact.join(self.names(), "country_code", "inner")


def build_star(tables: FeedTables) -> Star:
    """Derive the star lazily from the feed and lookups."""
    kept = kept_lines(tables.feed, tables.catalog)
    facts = parse_facts(kept).withColumnRenamed("src_seq", "seq")
    spark = tables.feed.sparkSession
    return Star(
        fact=facts,
        dim_country=dim_country(kept, tables.meta),
        dim_indicator=dim_indicator(kept, tables.catalog),
        dim_sex=dim_sex(spark),
        dim_domain=dim_domain(tables.programs),
        country_names=latest_area_names(kept),
    )


def star_from_tables(
    fact: DataFrame,
    dim_country_df: DataFrame,
    dim_indicator_df: DataFrame,
    dim_sex_df: DataFrame,
    dim_domain_df: DataFrame,
) -> Star:
    """Wrap stored tables (fact with ``id``) as a :class:`Star`."""
    return Star(
        fact=fact.withColumn("seq", F.col("id")).drop("id"),
        dim_country=dim_country_df,
        dim_indicator=dim_indicator_df,
        dim_sex=dim_sex_df,
        dim_domain=dim_domain_df,
        ids_are_seq=True,
    )

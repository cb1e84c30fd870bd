"""Commune census and salary feeds: typed columns, code padding and the name join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lieux.operators.dimensions import broadcast_if_small
from lieux.operators.quality import clean_salary_rows
from lieux.operators.spatial import nearest_points

INTEGER_TEXT = r"^[+-]?\d+$"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def plain_integer(c: Column) -> Column:
    s = F.trim(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("long"))


def plain_decimal(c: Column) -> Column:
    s = F.trim(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def density(population: Column, area: Column) -> Column:
    """population / area to 2 decimals; null for a zero or missing area."""
    return F.when((area != 0) & population.isNotNull(), F.round(population / area, 2))


def clean_communes(census: DataFrame) -> DataFrame:
    df = census.select(
        "code_insee", F.col("nom_de_la_commune").alias("nom_commune"), "code_region",
        F.col("nom_de_la_region").alias("nom_region"), "code_departement",
        plain_integer(F.col("population_municipale")).alias("population"),
        plain_decimal(F.col("superficie")).alias("area"),
        plain_integer(F.col("annee_recensement")).cast("int").alias("year"),
    )
    return df.withColumn("density", density(F.col("population"), F.col("area")))


def name_salaries(salaries: DataFrame, communes: DataFrame) -> DataFrame:
    """Left join of salary rows to commune names and sizes on ``code_insee``."""
    dim = communes.select("code_insee", "nom_commune", "nom_region", "population", "area")
    dim, _ = broadcast_if_small(dim)
    joined = salaries.join(dim, "code_insee", "left")
    return joined.withColumn("density", density(F.col("population"), F.col("area"))).select(
        "code_insee", "year", "salary", "nom_commune", "nom_region", "population", "area", "density")


def top_communes(communes: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` communes by population per region, plus region '*' for the whole country."""
    rows = communes.where(F.col("population").isNotNull())
    order = [F.col("population").desc(), F.col("code_insee").asc()]
    per_region = rows.withColumn("rank", F.row_number().over(Window.partitionBy("nom_region").orderBy(*order)))
    per_region = per_region.where(F.col("rank") <= k).select(F.col("nom_region").alias("region"), "rank",
                                                             "code_insee", "nom_commune", "population")
    overall = rows.orderBy(*order).limit(k)
    overall = overall.select(F.lit("*").alias("region"),
                             F.row_number().over(Window.orderBy(*order)).alias("rank"),
                             "code_insee", "nom_commune", "population")
    return per_region.unionByName(overall)


def latest_salary(salaries: DataFrame) -> DataFrame:
    """The most recent cleaned salary of each commune (``code_insee, salary, salary_year``)."""
    latest = salaries.groupBy("code_insee").agg(F.max_by(F.struct("salary", "year"), "year").alias("_s"))
    return latest.select("code_insee", F.col("_s")["salary"].alias("salary"), F.col("_s")["year"].alias("salary_year"))


def nearest_commune(pois: DataFrame, communes: DataFrame, salaries: DataFrame, key: str = "external_id") -> DataFrame:
    """Each located POI with its nearest commune, that commune's population and latest salary.

    ``communes`` is the cleaned census with commune ``latitude``/``longitude``;
    the nearest commune is exact (see ``nearest_points``). Communes without a
    salary row keep a null salary; POIs without coordinates are not returned.
    """
    near = nearest_points(pois.select(key, "latitude", "longitude"),
                          communes.select("code_insee", "latitude", "longitude"), key, "code_insee")
    dim = communes.select("code_insee", "nom_commune", "population").join(latest_salary(salaries), "code_insee", "left")
    dim, _ = broadcast_if_small(dim)
    return near.join(dim, "code_insee", "left").select(
        key, "code_insee", "nom_commune", F.round("distance_km", 3).alias("distance_km"), "population",
        "salary", "salary_year")


__all__ = ["clean_communes", "clean_salary_rows", "latest_salary", "name_salaries", "nearest_commune",
           "top_communes"]


# Reference SQL (DuckDB, tables as views) for the cleaned commune table.
COMMUNES_CLEAN_SQL = r"""
SELECT code_insee, nom_de_la_commune AS nom_commune, code_region, nom_de_la_region AS nom_region, code_departement,
       population, area, year,
       CASE WHEN area <> 0 AND population IS NOT NULL THEN round(population / area, 2) END AS density
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(trim(population_municipale), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(population_municipale) AS BIGINT) END AS population,
    CASE WHEN regexp_full_match(trim(superficie), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(superficie) AS DOUBLE) END AS area,
    CASE WHEN regexp_full_match(trim(annee_recensement), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(annee_recensement) AS INTEGER) END AS year
  FROM commune_census)
"""

# Reference SQL for the most populous communes per region and overall.
TOP_COMMUNES_SQL = r"""
WITH c AS (SELECT code_insee, nom_de_la_commune AS nom_commune, nom_de_la_region AS nom_region,
                  TRY_CAST(trim(population_municipale) AS BIGINT) AS population
           FROM commune_census WHERE regexp_full_match(trim(population_municipale), '[+-]?[0-9]+'))
SELECT * FROM (
  SELECT nom_region AS region, CAST(row_number() OVER (PARTITION BY nom_region ORDER BY population DESC, code_insee) AS INTEGER) AS rank,
         code_insee, nom_commune, population FROM c)
WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT '*' AS region, CAST(row_number() OVER (ORDER BY population DESC, code_insee) AS INTEGER) AS rank,
         code_insee, nom_commune, population FROM c)
WHERE rank <= 10
"""

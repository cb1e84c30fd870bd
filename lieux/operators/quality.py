"""Rule-based quality sub-scores and the POI feature table.

The four sub-scores (completeness 0-40, richness 0-30, context 0-15,
freshness 3-10) sum to ``quality_score``, the label of the quality model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lieux.functions.geo import grid_index_scaled
from lieux.functions.text import tokens
from lieux.functions.timeparse import parse_utc, whole_days_between
from lieux.operators.extract import extract_fields

DEFAULT_AS_OF = "2024-01-01T00:00:00Z"


def _present(c: str) -> Column:
    return F.col(c).isNotNull().cast("int")


def with_grid_density(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
                      factor: float = 10.0, out: str = "poi_density") -> DataFrame:
    """Rows sharing each row's ``rint(coord * factor)`` cell, itself included; 0 without a point.

    The counts are a partial (map-side) aggregate per cell joined back on the
    cell key; adaptive execution broadcasts the per-cell table when it is small
    and splits a crowded cell on the big side otherwise.
    """
    keyed = df.withColumns({
        "_gx": F.when(F.col(lon).isNotNull(), grid_index_scaled(F.col(lat), factor)),
        "_gy": F.when(F.col(lat).isNotNull(), grid_index_scaled(F.col(lon), factor)),
    })
    # Null-safe keys: no not-null filter is inferred and pushed into the extraction below.
    counts = keyed.groupBy(F.col("_gx").alias("_cx"), F.col("_gy").alias("_cy")).agg(
        F.count(F.lit(1)).alias("_cell_n"))
    joined = keyed.join(counts, F.col("_gx").eqNullSafe(F.col("_cx")) & F.col("_gy").eqNullSafe(F.col("_cy")), "left")
    density = F.when(F.col("_gx").isNull() | F.col("_gy").isNull(), F.lit(0)).otherwise(F.col("_cell_n"))
    return joined.withColumn(out, density.cast("int")).drop("_gx", "_gy", "_cx", "_cy", "_cell_n")


def completeness_expr() -> Column:
    contact = (F.col("has_email") + F.col("has_phone") + F.col("has_website")) > 0
    return (_present("name") * 10 + _present("description") * 10 + _present("latitude") * 10
            + _present("type_main") * 5 + contact.cast("int") * 5).cast("int")


def richness_expr() -> Column:
    length_pts = F.least(F.col("description_length") / F.lit(20.0), F.lit(10.0))
    # One element, so that a description is split once for both figures.
    words_pts = F.get(F.transform(F.array(tokens(F.lower("description"))), lambda words: F.when(F.size(words) < 5, F.lit(0.0)).otherwise(
        F.least(F.size(F.array_distinct(words)) / F.lit(10.0), F.lit(10.0)))), F.lit(0))
    langs = F.col("nb_languages")
    lang_pts = F.when(langs == 1, 1).when(langs == 2, 3).otherwise(5)
    channels = F.col("has_email") + F.col("has_phone") + F.col("has_website")
    contact_pts = F.when(channels == 3, 5).when(channels == 2, 3).when(channels == 1, 1).otherwise(0)
    return (length_pts + words_pts + lang_pts + contact_pts).cast("double")


def context_expr() -> Column:
    return (F.least(F.col("poi_density") / F.lit(100.0), F.lit(5.0))
            + F.col("latitude").isNotNull().cast("int") * 10).cast("double")


def freshness_expr(last_update: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    ts = parse_utc(last_update)
    days = whole_days_between(ts, F.lit(as_of).cast("timestamp"))
    return (F.when(ts.isNull(), 5).when(days < 30, 10).when(days < 180, 7)
            .when(days < 365, 5).otherwise(3)).cast("int")


def clean_salary_rows(salary_obs: DataFrame) -> DataFrame:
    """Commune salary observations: all-ages, all-sexes, firm values with a usable salary."""
    rows = salary_obs.where((F.col("GEO_OBJECT") == "COM") & (F.col("SEX") == "_T")
                            & (F.col("AGE") == "_T") & (F.col("CONF_STATUS") == "F"))
    code = F.when(F.length("GEO") < 5, F.lpad("GEO", 5, "0")).otherwise(F.col("GEO"))
    rows = rows.select(code.alias("code_insee"), F.col("TIME_PERIOD").alias("year"),
                       F.col("OBS_VALUE").alias("salary"))
    return rows.where(F.col("salary").isNotNull() & ~F.isnan("salary"))


def national_mean_salary(salaries: DataFrame) -> Column:
    """Scalar subquery: mean salary over the cleaned commune salary rows (null when none)."""
    return salaries.select(F.avg("salary")).scalar()


def with_salary_context(df: DataFrame, salaries: DataFrame) -> DataFrame:
    """Attach the national mean salary and its 0-5 context points (2.5 without salary data)."""
    mean = national_mean_salary(salaries)
    points = (F.when(F.col("latitude").isNull(), F.lit(0.0))
              .when(mean.isNull(), F.lit(2.5))
              .otherwise(F.least(F.greatest((mean - 1500) / F.lit(400.0), F.lit(0.0)), F.lit(5.0))))
    return df.withColumns({"mean_salary": mean, "salary_points": points})


def score_catalog(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Extracted fields, grid density and the four sub-scores for every catalog row.

    What a row tells by itself is scored before the densities are joined, so that no description has to be shuffled.
    """
    df = extract_fields(raw).withColumns({
        "has_description": _present("description"),
        "completeness_score": completeness_expr(),
        "richness_score": richness_expr(),
        "freshness_score": freshness_expr(F.col("lastUpdate"), as_of),
    })
    return with_grid_density(df).withColumn("context_score", context_expr())


FEATURE_COLUMNS = [
    "uuid", "name", "type", "latitude", "longitude", "salaire_commune", "description_length",
    "nb_languages", "poi_density", "has_name", "has_description", "has_gps", "has_type",
    "has_email", "has_phone", "has_website", "completeness_score", "freshness_score",
    "richness_score", "context_score", "quality_score",
]


def build_features(raw: DataFrame, salary_obs: DataFrame, as_of: str = DEFAULT_AS_OF,
                   keep_order_columns: bool = False) -> DataFrame:
    """The flat POI feature table: one row per catalog row, repeats included."""
    scored = with_salary_context(score_catalog(raw, as_of), clean_salary_rows(salary_obs))
    out = scored.select(
        "uuid", "name", F.col("type_main").alias("type"), "latitude", "longitude",
        F.col("mean_salary").cast("double").alias("salaire_commune"),
        "description_length", "nb_languages", "poi_density",
        _present("name").alias("has_name"), "has_description",
        _present("latitude").alias("has_gps"), _present("type_main").alias("has_type"),
        "has_email", "has_phone", "has_website", "completeness_score", "freshness_score",
        "richness_score", "context_score",
        (F.col("completeness_score") + F.col("richness_score") + F.col("context_score")
         + F.col("freshness_score")).cast("double").alias("quality_score"),
        *(["page", "pos"] if keep_order_columns else []),
    )
    return out


def baseline_completeness(raw: DataFrame) -> DataFrame:
    """Exploratory 0-100 completeness straight from the raw fields."""
    df = extract_fields(raw)
    flags = {
        "has_label": F.col("label").isNotNull().cast("int"),
        "has_description": _present("description"),
        "has_gps": _present("latitude"),
        "has_type": _present("type_main"),
        "has_contact": F.col("hasContact").isNotNull().cast("int"),
    }
    df = df.select("page", "pos", *[v.alias(k) for k, v in flags.items()])
    score = (F.col("has_label") * 20 + F.col("has_description") * 30 + F.col("has_gps") * 20
             + F.col("has_type") * 15 + F.col("has_contact") * 15).cast("int")
    return df.withColumn("baseline_score", score)


def quality_level(score: Column) -> Column:
    return (F.when(score >= 80, "EXCELLENT").when(score >= 60, "GOOD")
            .when(score >= 40, "MEDIUM").otherwise("LOW"))


def audit_pois(features: DataFrame) -> DataFrame:
    """Quality level and the ordered list of fixes for each scored POI."""
    no_contact = (F.col("has_email") + F.col("has_phone") + F.col("has_website")) == 0
    fixes = F.array_compact(F.array(
        F.when(F.col("has_name") == 0, F.lit("add_name")),
        F.when((F.col("has_description") == 0) | (F.col("description_length") < 100), F.lit("extend_description")),
        F.when(F.col("has_gps") == 0, F.lit("add_gps")),
        F.when(no_contact, F.lit("add_contact")),
        F.lit("add_images"), F.lit("add_hours"),
        F.when(F.col("quality_score") >= 80, F.lit("maintain")),
    ))
    return features.select("uuid", "quality_score", quality_level(F.col("quality_score")).alias("level"),
                           fixes.alias("fixes"))

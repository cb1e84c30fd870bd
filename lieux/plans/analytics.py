"""Profiling, benchmark and spatial jobs over the feature table and the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lieux.operators import gaps as gap_ops
from lieux.operators import osm, profile, spatial
from lieux.operators.catalog import latest_by_key
from lieux.plans.catalog import snapshot
from lieux.plans.features import feature_table, features
from lieux.plans.gaps import opportunities
from lieux.plans.sources import osm_pois
from lieux.sources.tables import read_table

SCORE_COLUMNS = ["completeness_score", "richness_score", "context_score", "freshness_score", "quality_score",
                 "description_length"]


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_profile(feature_table(spark, folder))


def describe_scores(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_numeric(feature_table(spark, folder), SCORE_COLUMNS,
                                    positive={"description_length_pos": "description_length"})


def approx_score_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of quality score and API latency.

    ``percentile_approx`` keeps a bounded sketch per partition, so its cost does
    not grow with the number of rows held in memory.
    """
    probs = [0.5, 0.9, 0.99]
    q = feature_table(spark, folder).select(F.lit("quality_score").alias("metric"),
                                       F.col("quality_score").cast("double").alias("v"))
    usage = read_table(spark, folder, "api_usage").select("request_id", "response_time_ms").dropDuplicates(["request_id"])
    lat = usage.select(F.lit("response_time_ms").alias("metric"), F.col("response_time_ms").cast("double").alias("v"))
    both = q.unionByName(lat).where(F.col("v").isNotNull())
    agg = both.groupBy("metric").agg(F.percentile_approx("v", probs, accuracy).alias("_q"))
    rows = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return agg.select("metric", F.inline(rows)).select("metric", "p", "value")


def type_shares(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_shares(feature_table(spark, folder), "type", 10)


def quality_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.quality_distribution(feature_table(spark, folder))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    f = feature_table(spark, folder)
    return profile.histogram(f, "quality_score", 20).unionByName(profile.histogram(f, "description_length", 50))


def spatial_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.spatial_profile(feature_table(spark, folder))


def national_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """One row: totals, mean quality, band counts, top types and densest cells."""
    f = feature_table(spark, folder)
    bands = profile.quality_distribution(f)
    band_counts = {b: bands.where(F.col("band") == b).select("count").scalar()
                   for b in ("excellent", "good", "medium", "low")}
    top_types = profile.value_shares(f, "type", 10).select(F.transform(
        F.sort_array(F.collect_list(F.struct("rank", "type", "share"))),
        lambda s: F.struct(s["type"].alias("type"), F.round(s["share"], 1).alias("pct")))).scalar()
    cells = gap_ops.zone_sizes(f, 10).select(F.transform(
        F.sort_array(F.collect_list(F.struct("rank", "ix", "iy", "n"))),
        lambda s: F.struct(s["ix"].alias("ix"), s["iy"].alias("iy"), s["n"].alias("n")))).scalar()
    totals = f.agg(F.count(F.lit(1)).alias("total"), F.round(F.avg("quality_score"), 1).alias("mean_quality"))
    return totals.select("total", "mean_quality", *[v.alias(k) for k, v in band_counts.items()],
                         top_types.alias("top_types"), cells.alias("densest_cells"))


def label_correlations(spark: SparkSession, folder: str) -> DataFrame:
    f = feature_table(spark, folder)
    numeric = [c for c, t in f.dtypes if t in ("int", "bigint", "double") and c != "quality_score"]
    return profile.label_correlations(f, "quality_score", numeric)


def _circles(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.territory_circles(read_table(spark, folder, "territories"), 10.0)


def zone_radius_join(spark: SparkSession, folder: str) -> DataFrame:
    pts = snapshot(spark, folder).select("external_id", "latitude", "longitude")
    return spatial.radius_join(_circles(spark, folder), pts).select("zone_id", "external_id", "distance_km")


def analyze_zones(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.analyze_zones(_circles(spark, folder), feature_table(spark, folder), opportunities(spark, folder))


def radius_density(spark: SparkSession, folder: str) -> DataFrame:
    pts = snapshot(spark, folder).select("external_id", "latitude", "longitude")
    return spatial.radius_counts(pts, 10.0)


def recommend_pois(spark: SparkSession, folder: str) -> DataFrame:
    best = latest_by_key(
        features(spark, folder, keep_order_columns=True).select(
            "uuid", "quality_score", "latitude", "longitude", "page", "pos"),
        "uuid", ["quality_score", F.col("page") * -1, F.col("pos") * -1])
    inside = spatial.radius_join(_circles(spark, folder), best, point_key="uuid")
    return spatial.recommend(inside, 70.0, 5)


def filter_pois(spark: SparkSession, folder: str) -> DataFrame:
    elements = read_table(spark, folder, "osm_elements")
    attrs = osm.osm_attributes(elements).select(
        F.concat(F.lit("osm_"), F.col("type"), F.lit("_"), F.col("id").cast("string")).alias("id"),
        F.col("tags_list").alias("tags"))
    pois = osm_pois(spark, folder).join(attrs, "id", "left")
    return spatial.filter_pois(pois, ["restaurant", "cafe", "bar"], ["pizza", "italienne"],
                               (47.21, 1.62), 5.0).select("id")

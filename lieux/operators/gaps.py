"""Market-gap analysis: grid zones where a common POI type is under-represented.

All work is grouped aggregation on (cell, type); the only driver-side sizes are
the bounded top-k lists (eligible zones, ranked types), which enter the plan as
scalar subqueries rather than joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lieux.functions.geo import grid_index

GAP_CELL_DEG = 0.2


def with_gap_cells(features: DataFrame, cell: float = GAP_CELL_DEG) -> DataFrame:
    """Located rows with their integer cell ids ``ix``, ``iy`` (``rint(coord / cell)``)."""
    located = features.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.withColumns({"ix": grid_index(F.col("latitude"), cell),
                                "iy": grid_index(F.col("longitude"), cell)})


def cell_sizes(features: DataFrame, cell: float = GAP_CELL_DEG) -> DataFrame:
    """One row per non-empty cell: ix, iy, n, mean quality and non-null-type row count."""
    return (with_gap_cells(features, cell).groupBy("ix", "iy")
            .agg(F.count(F.lit(1)).alias("n_pois_zone"),
                 F.avg("quality_score").alias("avg_quality_zone"),
                 F.count("type").alias("n_typed")))


def ranked_types(features: DataFrame, top_types: int, cell: float = GAP_CELL_DEG) -> DataFrame:
    """National type shares over located rows with a type; the ``top_types`` largest, ranked."""
    typed = with_gap_cells(features, cell).where(F.col("type").isNotNull())
    counts = typed.groupBy("type").agg(F.count(F.lit(1)).alias("type_n"))
    total = typed.select(F.count(F.lit(1))).scalar()
    shares = counts.withColumn("national_share", F.try_divide(F.col("type_n"), total))
    top = shares.orderBy(F.col("national_share").desc(), F.col("type").asc()).limit(top_types)
    w = Window.orderBy(F.col("national_share").desc(), F.col("type").asc())
    return top.withColumn("national_rank", F.row_number().over(w))


def type_gaps(features: DataFrame, min_pois: int = 50, top_zones: int = 20, top_types: int = 15,
              min_gap: float = 0.05, per_zone: int = 3, cell: float = GAP_CELL_DEG) -> DataFrame:
    """Per eligible zone, the first ``per_zone`` under-represented types in national-rank order.

    Eligible zones are the ``top_zones`` largest cells with more than ``min_pois``
    rows (ties by ix, iy). Gap = national share - zone share (0 when absent),
    kept when above ``min_gap``.
    """
    cells = cell_sizes(features, cell)
    zones = (cells.where(F.col("n_pois_zone") > min_pois)
             .orderBy(F.col("n_pois_zone").desc(), "ix", "iy").limit(top_zones))
    types = ranked_types(features, top_types, cell)
    type_list = types.select(F.collect_list(F.struct("national_rank", "type", "national_share"))).scalar()
    pairs = zones.select("*", F.inline(type_list))
    zone_type = (with_gap_cells(features, cell).where(F.col("type").isNotNull())
                 .groupBy("ix", "iy", "type").agg(F.count(F.lit(1)).alias("zone_type_n")))
    joined = pairs.join(zone_type, ["ix", "iy", "type"], "left")
    zone_share = F.try_divide(F.coalesce(F.col("zone_type_n"), F.lit(0)), F.col("n_typed"))
    gaps = joined.withColumns({
        "zone_share": F.coalesce(zone_share, F.lit(0.0)),
    }).withColumn("gap", F.col("national_share") - F.col("zone_share")).where(F.col("gap") > min_gap)
    w = Window.partitionBy("ix", "iy").orderBy("national_rank")
    return (gaps.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= per_zone).drop("_k"))


def opportunity_level(score) -> F.Column:
    return F.when(score >= 70, "HIGH").when(score >= 50, "MEDIUM").otherwise("LOW")


def score_opportunities(gaps: DataFrame, cell: float = GAP_CELL_DEG) -> DataFrame:
    """Opportunity score, level, zone label and explanation for each gap, best first."""
    lat = F.col("ix") * F.lit(cell)
    lon = F.col("iy") * F.lit(cell)
    gap_pct = F.col("gap") * 100
    score = ((F.col("gap_pct") / 10 * 0.4
              + F.least(F.col("n_pois_zone") / F.lit(100.0), F.lit(10.0)) * 0.3
              + F.col("avg_quality_zone") / 10 * 0.3) * 10)
    out = gaps.select(
        F.format_string("Zone %.1f,%.1f", lat, lon).alias("zone"),
        lat.cast("double").alias("lat"), lon.cast("double").alias("lon"),
        F.col("type").alias("type_manquant"), gap_pct.cast("double").alias("gap_pct"),
        F.col("n_pois_zone").cast("long"), F.col("avg_quality_zone").cast("double"),
        F.col("zone_share"), F.col("national_share"),
    ).withColumn("opportunity_score", score.cast("double"))
    out = out.withColumn("opportunity_level", opportunity_level(F.col("opportunity_score")))
    reason = F.format_string(
        "%s makes up %.1f%% of POIs nationally but %.1f%% of the %d POIs in this zone",
        F.col("type_manquant"), F.col("national_share") * 100, F.col("zone_share") * 100,
        F.col("n_pois_zone"))
    out = out.withColumn("raison", reason).drop("zone_share", "national_share")
    return out.orderBy(F.col("opportunity_score").desc(), "zone", "type_manquant")


def market_gaps(features: DataFrame, **params) -> DataFrame:
    """Gap detection and scoring in one plan."""
    return score_opportunities(type_gaps(features, **params))


def export_opportunities(opps: DataFrame, folder: str, best: int = 50) -> None:
    """All opportunities to CSV with a header and the ``best`` by score to JSON lines."""
    opps.write.mode("overwrite").option("header", True).csv(f"{folder}/opportunities_csv")
    (opps.orderBy(F.col("opportunity_score").desc(), "zone", "type_manquant").limit(best)
     .coalesce(1).write.mode("overwrite").json(f"{folder}/opportunities_top_json"))


def opportunity_summary(opps: DataFrame, k: int = 10) -> DataFrame:
    """Counts per level, and the ``k`` most frequently missing types with their mean score."""
    levels = opps.groupBy(F.col("opportunity_level").alias("name")).agg(
        F.count(F.lit(1)).alias("count")).select(
        F.lit("level").alias("kind"), "name", "count", F.lit(None).cast("double").alias("mean_score"))
    types = (opps.groupBy(F.col("type_manquant").alias("name"))
             .agg(F.count(F.lit(1)).alias("count"), F.avg("opportunity_score").alias("mean_score"))
             .orderBy(F.col("count").desc(), F.col("name").asc()).limit(k)
             .select(F.lit("type").alias("kind"), "name", "count", "mean_score"))
    return levels.unionByName(types)


def list_opportunities(opps: DataFrame, min_score: float = 0.0, level: str | None = None,
                       limit: int = 20) -> DataFrame:
    """Opportunities at or above ``min_score`` (optionally of one level), best first."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must lie between 1 and 100")
    rows = opps.where(F.col("opportunity_score") >= min_score)
    if level is not None:
        rows = rows.where(F.col("opportunity_level") == level.upper())
    return (rows.orderBy(F.col("opportunity_score").desc(), "zone", "type_manquant").limit(limit)
            .select("zone", "type_manquant", "opportunity_score", "opportunity_level"))


def zone_sizes(features: DataFrame, k: int = 10, cell: float = GAP_CELL_DEG) -> DataFrame:
    """The ``k`` largest cells, each row repeating the size statistics over all non-empty cells."""
    cells = cell_sizes(features, cell).select("ix", "iy", F.col("n_pois_zone").alias("n"))
    stats = cells.agg(F.count(F.lit(1)).alias("cells"), F.median("n").cast("double").alias("median_size"),
                      F.avg("n").alias("mean_size"), F.min("n").alias("min_size"),
                      F.max("n").alias("max_size"))
    totals = stats.select(F.struct(*stats.columns)).scalar()
    top = cells.orderBy(F.col("n").desc(), "ix", "iy").limit(k)
    w = Window.orderBy(F.col("n").desc(), "ix", "iy")
    return top.select(F.row_number().over(w).alias("rank"), "ix", "iy", "n",
                      *[totals.getField(c).alias(c) for c in stats.columns])

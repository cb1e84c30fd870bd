"""Great-circle radius joins and neighbour counts without all-pairs comparison.

Points are keyed by a grid cell; a circle is expanded into the cells that can
hold points within its radius (wider in longitude away from the equator, all
longitudes near a pole, wrapping at +-180 degrees). The equi-join on the cell is
followed by the exact haversine test.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lieux.functions.geo import EARTH_RADIUS_KM, haversine_km
from lieux.operators import near
from lieux.operators.dimensions import broadcast_if_small

KM_PER_DEG_LAT = math.pi * EARTH_RADIUS_KM / 180.0
# Comparisons within this many km of a radius are always settled point by point.
MARGIN_KM = 1e-6


def _lon_cells(cell_deg: float) -> int:
    return int(round(360.0 / cell_deg))


def point_cell(lat: Column, lon: Column, cell_deg: float) -> tuple[Column, Column]:
    """Integer (row, column) cell of a point; columns wrap around the antimeridian."""
    return (F.floor(lat / cell_deg).cast("int"),
            F.pmod(F.floor(lon / cell_deg).cast("int"), F.lit(_lon_cells(cell_deg))))


def covering_cells(lat: Column, lon: Column, radius_km: Column, cell_deg: float) -> tuple[Column, Column]:
    """Generators of the cell rows and columns a circle may touch (to be exploded)."""
    dlat = radius_km / KM_PER_DEG_LAT
    lo_lat, hi_lat = lat - dlat, lat + dlat
    row_lo = F.floor(F.greatest(lo_lat, F.lit(-90.0)) / cell_deg).cast("int")
    row_hi = F.floor(F.least(hi_lat, F.lit(90.0)) / cell_deg).cast("int")
    max_abs = F.greatest(F.abs(lo_lat), F.abs(hi_lat))
    n_lon = _lon_cells(cell_deg)
    near_pole = max_abs >= 89.0
    dlon = radius_km / (KM_PER_DEG_LAT * F.cos(F.radians(F.least(max_abs, F.lit(89.0)))))
    col_lo = F.floor((lon - dlon) / cell_deg).cast("int")
    col_hi = F.floor((lon + dlon) / cell_deg).cast("int")
    all_cols = near_pole | ((col_hi - col_lo + 1) >= n_lon)
    cols = F.when(all_cols, F.sequence(F.lit(0), F.lit(n_lon - 1))).otherwise(
        F.transform(F.sequence(col_lo, col_hi), lambda c: F.pmod(c, F.lit(n_lon))))
    return F.sequence(row_lo, row_hi), F.array_distinct(cols)


def radius_join(zones: DataFrame, points: DataFrame, zone_key: str = "zone_id", point_key: str = "external_id",
                zlat: str = "lat", zlon: str = "lon", radius: str = "radius_km",
                plat: str = "latitude", plon: str = "longitude", cell_deg: float = 0.1) -> DataFrame:
    """(zone, point, distance_km) for every point within its zone's radius.

    Points without coordinates never match. Extra point columns are carried.
    """
    rows, cols = covering_cells(F.col(zlat), F.col(zlon), F.col(radius), cell_deg)
    cover = (zones.select(zone_key, F.col(zlat).alias("_zlat"), F.col(zlon).alias("_zlon"),
                          F.col(radius).alias("_r"), rows.alias("_rows"), cols.alias("_cols"))
             .withColumn("_cr", F.explode("_rows")).withColumn("_cc", F.explode("_cols")).drop("_rows", "_cols"))
    pts = points.where(F.col(plat).isNotNull() & F.col(plon).isNotNull())
    pr, pc = point_cell(F.col(plat), F.col(plon), cell_deg)
    pts = pts.withColumns({"_cr": pr, "_cc": pc})
    joined = pts.join(cover, ["_cr", "_cc"], "inner")
    d = haversine_km(F.col("_zlat"), F.col("_zlon"), F.col(plat), F.col(plon))
    return (joined.withColumn("distance_km", d).where(F.col("distance_km") <= F.col("_r"))
            .drop("_cr", "_cc", "_zlat", "_zlon", "_r"))


def radius_counts(points: DataFrame, radius_km: float = 10.0, key: str = "external_id",
                  lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """For each located point, the number of points within ``radius_km`` (itself included)."""
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(key, F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    counts = near.neighbour_counts(near.spots(pts, radius_km, "lat", "lon"), radius_km)
    return pts.join(counts, ["lat", "lon"]).select(key, "n_within")


def territory_circles(territories: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Query circles at the centre of each territory box with all four bounds."""
    boxed = territories.where(F.col("north").isNotNull() & F.col("south").isNotNull()
                              & F.col("east").isNotNull() & F.col("west").isNotNull())
    return boxed.select(F.col("id").alias("zone_id"), ((F.col("north") + F.col("south")) / 2).alias("lat"),
                        ((F.col("east") + F.col("west")) / 2).alias("lon"),
                        F.lit(float(radius_km)).alias("radius_km"))


def analyze_zones(zones: DataFrame, features: DataFrame, opportunities: DataFrame,
                  top_types: int = 10, top_pois: int = 5) -> DataFrame:
    """Per circle: POI count, mean quality, top types, best POIs and opportunities inside it.

    Top-k lists use ranking windows with a per-group row limit, which Spark
    applies before the shuffle, so a crowded circle never gathers its rows in
    one task.
    """
    inside = radius_join(zones, features.select("uuid", "type", "quality_score", "latitude", "longitude"),
                         point_key="uuid")
    stats = inside.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n_pois"),
                                          F.round(F.avg("quality_score"), 1).alias("mean_quality"))
    tcounts = inside.where(F.col("type").isNotNull()).groupBy("zone_id", "type").agg(F.count(F.lit(1)).alias("count"))
    tw = Window.partitionBy("zone_id").orderBy(F.col("count").desc(), F.col("type").asc())
    ttop = (tcounts.withColumn("_k", F.row_number().over(tw)).where(F.col("_k") <= top_types)
            .groupBy("zone_id").agg(F.sort_array(F.collect_list(F.struct("_k", "type", "count"))).alias("_t")))
    ttop = ttop.select("zone_id", F.transform("_t", lambda s: F.struct(s["type"].alias("type"),
                                                                       s["count"].alias("count"))).alias("top_types"))
    pw = Window.partitionBy("zone_id").orderBy(F.col("quality_score").desc(), F.col("uuid").asc())
    ptop = (inside.withColumn("_k", F.row_number().over(pw)).where(F.col("_k") <= top_pois)
            .groupBy("zone_id").agg(F.sort_array(F.collect_list(F.struct("_k", "uuid"))).alias("_p")))
    ptop = ptop.select("zone_id", F.transform("_p", lambda s: s["uuid"]).alias("top_pois"))
    opps = opportunities.select(F.concat_ws("|", "zone", "type_manquant").alias("_oid"),
                                F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    ocount = radius_join(zones, opps, point_key="_oid").groupBy("zone_id").agg(F.count(F.lit(1)).alias("opportunities"))
    out = zones.select("zone_id").join(stats, "zone_id", "left").join(ttop, "zone_id", "left") \
        .join(ptop, "zone_id", "left").join(ocount, "zone_id", "left")
    empty_types = F.array().cast("array<struct<type:string,count:bigint>>")
    return out.select("zone_id", F.coalesce("n_pois", F.lit(0)).cast("long").alias("n_pois"), "mean_quality",
                      F.coalesce("top_types", empty_types).alias("top_types"),
                      F.coalesce("top_pois", F.array().cast("array<string>")).alias("top_pois"),
                      F.coalesce("opportunities", F.lit(0)).cast("long").alias("opportunities"))


def recommend(inside: DataFrame, min_score: float = 70.0, k: int = 5) -> DataFrame:
    """Best ``k`` POIs per zone with a score of at least ``min_score`` (nearer, then uuid, on ties)."""
    w = Window.partitionBy("zone_id").orderBy(F.col("quality_score").desc(), F.col("distance_km").asc(),
                                              F.col("uuid").asc())
    ranked = inside.where(F.col("quality_score") >= min_score).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("zone_id", "rank", "uuid", "quality_score", "distance_km")


def filter_pois(pois: DataFrame, categories: list[str] | None = None, tags: list[str] | None = None,
                centre: tuple[float, float] | None = None, radius_km: float | None = None) -> DataFrame:
    """Conjunction of optional facets: category in a list, any shared tag, inside a circle."""
    rows = pois
    if categories is not None:
        rows = rows.where(F.col("category").isin(*categories))
    if tags is not None:
        rows = rows.where(F.arrays_overlap(F.col("tags"), F.array(*[F.lit(t) for t in tags])))
    if centre is not None and radius_km is not None:
        d = haversine_km(F.lit(centre[0]), F.lit(centre[1]), F.col("latitude"), F.col("longitude"))
        rows = rows.where(d <= radius_km)
    return rows


def _mean_spacing_km(points: DataFrame) -> float:
    """Side of the square each point would own if spread evenly over the points' bounding box."""
    row = points.agg(F.count(F.lit(1)).alias("n"), F.min("_plat").alias("s"), F.max("_plat").alias("n_"),
                     F.min("_plon").alias("w"), F.max("_plon").alias("e")).first()
    if not row["n"]:
        return 1.0
    mid = math.radians((row["s"] + row["n_"]) / 2)
    area = max((row["n_"] - row["s"]) * KM_PER_DEG_LAT, 1.0) * max((row["e"] - row["w"]) * KM_PER_DEG_LAT
                                                                   * math.cos(mid), 1.0)
    return max(math.sqrt(area / row["n"]), 0.1)


def nearest_points(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   lat: str = "latitude", lon: str = "longitude", start_km: float | None = None,
                   growth: float = 4.0, min_cell_deg: float = 0.1) -> DataFrame:
    """For each located ``left`` row, the nearest located ``right`` row by great-circle distance.

    Exact, without comparing all pairs: every left point first searches a
    circle of ``start_km`` (by default twice the mean spacing of the right
    points over their bounding box, from one aggregate row) with the radius join; a point that finds any right
    point in its circle has its nearest one (anything outside is farther than
    the radius). Points that find none search again in a circle ``growth``
    times wider, on a grid coarsened to the radius, until the circle covers
    the globe. Each round's results and the points still open are
    checkpointed to the shared checkpoint folder, so a round is computed once
    and later rounds start from short lineage. Ties go to the smaller right
    key. Returns ``left_key, right_key, distance_km``.
    """
    max_km = math.pi * EARTH_RADIUS_KM
    open_pts = left.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(left_key).alias("_lk"), F.col(lat).alias("_qlat"), F.col(lon).alias("_qlon"))
    cands = right.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(right_key).alias("_rk"), F.col(lat).alias("_plat"), F.col(lon).alias("_plon"))
    if start_km is None:
        start_km = _mean_spacing_km(cands) * 2
    cands, _ = broadcast_if_small(cands)
    found = []
    radius = start_km
    while True:
        last = radius >= max_km
        cell = max(min_cell_deg, min(radius / KM_PER_DEG_LAT, 90.0))
        zones = open_pts.withColumn("_r", F.lit(min(radius, max_km)))
        pairs = radius_join(zones, cands, zone_key="_lk", point_key="_rk", zlat="_qlat", zlon="_qlon",
                            radius="_r", plat="_plat", plon="_plon", cell_deg=cell)
        best = pairs.groupBy("_lk").agg(F.min_by(F.struct("distance_km", "_rk"),
                                                 F.struct("distance_km", "_rk")).alias("_b"))
        best = best.select("_lk", F.col("_b")["_rk"].alias("_rk"), F.col("_b")["distance_km"].alias("distance_km"))
        if last:
            found.append(best)
            break
        best = best.checkpoint()
        found.append(best)
        open_pts = open_pts.join(best.select("_lk"), "_lk", "left_anti").checkpoint()
        if open_pts.isEmpty():
            break
        radius *= growth
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select(F.col("_lk").alias(left_key), F.col("_rk").alias(right_key), "distance_km")

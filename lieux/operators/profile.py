"""Profiles of a table: completeness, summary statistics, shares, bands and histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lieux.operators.ranks import running_totals

QUALITY_BANDS = [("low", 0.0, 40.0), ("medium", 40.0, 60.0), ("good", 60.0, 80.0), ("excellent", 80.0, None)]


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type, non-null count, percentage of rows and a status band."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}")
                                                         for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_c{i}").alias("non_null")) for i, f in enumerate(fields)])
    out = counts.select("_total", F.inline(rows))
    pct = F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(F.col("non_null") * 100.0 / F.col("_total"))
    out = out.withColumn("pct", pct.cast("double"))
    status = F.when(F.col("pct") > 80, "good").when(F.col("pct") > 50, "warning").otherwise("bad")
    return out.select("column", "data_type", "non_null", "pct", status.alias("status"))


def exact_quantiles(values: DataFrame, col: str, probs: list[float], key: str = "metric", weight: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per ``key`` group.

    With ``weight``, a row stands for as many equal ones as that column says.

    Rows are first folded into (value, count) pairs; their ranks are running totals
    of the counts.
    """
    v = values.where(F.col(col).isNotNull()).groupBy(key, col).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    cum = running_totals(v, key, col, ["_n"]).withColumnRenamed("upto__n", "_hi").withColumn("_lo", F.col("_hi") - F.col("_n"))
    total = cum.groupBy(key).agg(F.max("_hi").alias("_total"))
    cum = cum.join(total, key)
    out = []
    for p in probs:
        pos = F.lit(p) * (F.col("_total") - 1)           # 0-based fractional rank
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        frac = pos - lo_rank
        # value holding 0-based rank r: _lo <= r < _hi
        lo_v = F.min_by(F.col(col), F.when((F.col("_lo") <= lo_rank) & (lo_rank < F.col("_hi")), F.lit(0)))
        hi_v = F.min_by(F.col(col), F.when((F.col("_lo") <= hi_rank) & (hi_rank < F.col("_hi")), F.lit(0)))
        out.append((lo_v + (hi_v - lo_v) * F.first(frac)).alias(f"q_{p}"))
    return cum.groupBy(key).agg(*out)


def describe_numeric(df: DataFrame, cols: list[str], positive: dict[str, str] | None = None) -> DataFrame:
    """count, sum, mean, sample stddev, min, quartiles (interpolated) and max per column.

    ``positive`` maps an extra metric name to a column described over its rows > 0.
    """
    parts = [df.select(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols]
    for name, c in (positive or {}).items():
        parts.append(df.where(F.col(c) > 0).select(F.lit(name).alias("metric"), F.col(c).cast("double").alias("value")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    stats = long.groupBy("metric").agg(
        F.count("value").alias("count"), F.sum("value").alias("sum"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75]).select(
        "metric", F.col("`q_0.25`").alias("q1"), F.col("`q_0.5`").alias("median"), F.col("`q_0.75`").alias("q3"))
    names = [*cols, *(positive or {}).keys()]
    metrics = long.sparkSession.createDataFrame([(n,) for n in names], "metric string")
    return metrics.join(stats, "metric", "left").join(qs, "metric", "left").select(
        "metric", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "sum", "mean", "stddev",
        "min", "q1", "median", "q3", "max")


def value_shares(df: DataFrame, col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` commonest non-null values with count and percentage share of non-null rows."""
    rows = df.where(F.col(col).isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col(col).asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col(col).asc())
    return top.select(F.row_number().over(w).alias(rank_col), col, "count",
                      (F.col("count") * 100.0 / total).alias("share"))


def quality_distribution(df: DataFrame, col: str = "quality_score", bands=QUALITY_BANDS) -> DataFrame:
    """Count and share per band closed on the left; every band appears, empty or not."""
    def in_band(lo, hi) -> Column:
        c = F.col(col) >= lo
        return c & (F.col(col) < hi) if hi is not None else c
    agg = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count_if(in_band(lo, hi)).alias(f"_b{i}") for i, (_, lo, hi) in enumerate(bands)])
    rows = F.array(*[F.struct(F.lit(name).alias("band"), F.col(f"_b{i}").alias("count"))
                     for i, (name, _, _) in enumerate(bands)])
    out = agg.select("_total", F.inline(rows))
    share = F.when(F.col("_total") == 0, 0.0).otherwise(F.col("count") * 100.0 / F.col("_total"))
    return out.select("band", "count", share.cast("double").alias("share"))


def histogram(df: DataFrame, col: str, bins: int, metric: str | None = None) -> DataFrame:
    """Equal-width bins from min to max (maximum in the last bin), empty bins included."""
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    ext = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).select(F.struct("lo", "hi")).scalar()
    lo, hi = ext.getField("lo"), ext.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    nbins = F.when(hi == lo, F.lit(1)).otherwise(F.lit(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).where(
        (F.col("bin") <= nbins) & lo.isNotNull())
    out = grid.join(counts, "bin", "left")
    return out.select(F.lit(metric or col).alias("metric"), "bin",
                      (lo + (F.col("bin") - 1) * width).alias("lower"),
                      F.when(hi == lo, hi).otherwise(lo + F.col("bin") * width).alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def spatial_profile(points: DataFrame, gridsize: int = 50, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Extent of located points and counts per non-empty hexagonal bin.

    Hexagons tile the extent with ``gridsize`` columns: each point goes to the
    nearer centre of two offset rectangular lattices.
    """
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(lon).alias("x"), F.col(lat).alias("y"))
    ext = pts.agg(F.min("x").alias("xmin"), F.max("x").alias("xmax"), F.min("y").alias("ymin"),
                  F.max("y").alias("ymax"), F.count(F.lit(1)).alias("n")).select(
        F.struct("xmin", "xmax", "ymin", "ymax", "n")).scalar()
    xmin, xmax, ymin, ymax = (ext.getField(c) for c in ("xmin", "xmax", "ymin", "ymax"))
    sx = F.greatest((xmax - xmin) / gridsize, F.lit(1e-9))
    sy = F.greatest((ymax - ymin) / F.lit(gridsize / 3 ** 0.5), F.lit(1e-9))
    ix, iy = (F.col("x") - xmin) / sx, (F.col("y") - ymin) / sy
    i1, j1 = F.rint(ix), F.rint(iy)
    i2, j2 = F.floor(ix) + 0.5, F.floor(iy) + 0.5
    d1 = F.pow(ix - i1, 2) + 3 * F.pow(iy - j1, 2)
    d2 = F.pow(ix - i2, 2) + 3 * F.pow(iy - j2, 2)
    cx = F.when(d1 <= d2, i1).otherwise(i2)
    cy = F.when(d1 <= d2, j1).otherwise(j2)
    bins = pts.groupBy((xmin + cx * sx).alias("hex_lon"), (ymin + cy * sy).alias("hex_lat")).agg(
        F.count(F.lit(1)).alias("count"))
    return bins.select(xmin.alias("min_lon"), xmax.alias("max_lon"), ymin.alias("min_lat"), ymax.alias("max_lat"),
                       "hex_lat", "hex_lon", "count")


def label_correlations(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Pearson correlation of each feature with ``label`` (pairwise non-null), ranked by |r|."""
    def pearson(f: str) -> Column:
        both = F.col(f).isNotNull() & F.col(label).isNotNull()
        x = F.when(both, F.col(f).cast("double"))
        y = F.when(both, F.col(label).cast("double"))
        sx, sy = F.stddev_samp(x), F.stddev_samp(y)
        # Zero variance on either side gives null rather than a division error.
        return F.when((sx > 0) & (sy > 0), F.try_divide(F.covar_samp(x, y), sx * sy))
    agg = df.agg(*[pearson(f).alias(f"_r{i}") for i, f in enumerate(features)])
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_r{i}").alias("correlation"))
                     for i, f in enumerate(features)])
    long = agg.select(F.inline(rows)).withColumn(
        "correlation", F.when(F.isnan("correlation"), F.lit(None)).otherwise(F.col("correlation")))
    w = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col("feature").asc())
    return long.select(F.row_number().over(w).alias("rank"), "feature", "correlation")

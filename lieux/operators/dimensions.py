"""Size-checked broadcast of dimension tables and box (range) joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension is shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000
# Cells along a side beyond which a box uses larger cells.
WIDE = 20


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Broadcast hint for ``dim`` when it has at most ``max_rows`` rows.

    The count is taken on the dimension only (never on a fact table). Returns
    the (possibly hinted) frame and whether it was hinted.
    """
    small = dim.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(dim), True) if small else (dim, False)


def _inside(lat, lon, south, north, west, east):
    return ((south.isNull() | (lat >= south)) & (north.isNull() | (lat <= north))
            & (west.isNull() | (lon >= west)) & (east.isNull() | (lon <= east)))


def box_join(points: DataFrame, boxes: DataFrame, lat: str = "latitude", lon: str = "longitude",
             cell_deg: float = 1.0) -> DataFrame:
    """Every (point, box) pair where the box contains the point, bounds inclusive.

    A null bound does not restrict. Points and boxes meet on grid cells, then the
    exact predicate decides. Boxes wider than ``WIDE`` cells, such as open-ended
    ones, use cells that many times larger, so that no box covers many cells.
    Points beyond the poles or the date line count to the outermost cells.
    Box columns are ``south, north, west, east``.
    """
    def cell(degrees, size, bound):
        return F.floor(F.greatest(F.least(degrees, F.lit(bound)), F.lit(-bound)) / size).cast("int")

    span = F.greatest(F.coalesce(F.col("north"), F.lit(90.0)) - F.coalesce(F.col("south"), F.lit(-90.0)),
                      F.coalesce(F.col("east"), F.lit(180.0)) - F.coalesce(F.col("west"), F.lit(-180.0)))
    sized = boxes.withColumn("_size", F.when(span > WIDE * cell_deg, WIDE * cell_deg).otherwise(F.lit(cell_deg)))
    for low, high, bound, name in (("south", "north", 90.0, "_bx"), ("west", "east", 180.0, "_by")):
        first = cell(F.coalesce(F.col(low), F.lit(-bound)), F.col("_size"), bound)
        last = cell(F.coalesce(F.col(high), F.lit(bound)), F.col("_size"), bound)
        sized = sized.withColumn(name, F.explode(F.sequence(first, F.greatest(first, last))))
    keyed = (points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
             .withColumn("_size", F.explode(F.array(F.lit(cell_deg), F.lit(WIDE * cell_deg))))
             .withColumns({"_bx": cell(F.col(lat), F.col("_size"), 90.0), "_by": cell(F.col(lon), F.col("_size"), 180.0)}))
    joined = keyed.join(sized, ["_size", "_bx", "_by"], "inner")
    cond = _inside(F.col(lat), F.col(lon), F.col("south"), F.col("north"), F.col("west"), F.col("east"))
    return joined.where(cond).drop("_size", "_bx", "_by")

"""Point-in-polygon lookup as joins and aggregations.

Two small tables are cut from the polygons once:

* a grid index, one row per (grid cell, polygon) for every cell the
  polygon's bounding box touches, which turns each point into a few
  candidate polygons;
* an edge index, one row per (polygon, horizontal band, edge) for every band
  of height ``band_deg`` an edge spans vertically.

The even-odd test casts a ray from the point towards +x and counts the edges
it crosses. Only an edge whose vertical span straddles the point's y can be
crossed, and every such edge is listed under the point's band, so a candidate
joins just the few edges of its own band instead of walking every vertex of
the polygon. Crossings are then counted per ring with a plain aggregation.
The work grows with the points and the edges near them, however detailed the
boundaries are, and all of it stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from districtlens.functions.geometry import bounding_box
from districtlens.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_each_if_small


def grid_index(polygons: DataFrame, polygon_id: str, geometry_col: str, cell_deg: float) -> DataFrame:
    """``(__cx, __cy, polygon_id)`` for every grid cell a polygon's bounding box touches."""
    box = bounding_box(F.col(geometry_col))
    with_box = polygons.select(polygon_id, box.alias("__box")).where(F.col("__box.min_x").isNotNull())
    xs = F.sequence(F.floor(F.col("__box.min_x") / cell_deg).cast("long"),
                    F.floor(F.col("__box.max_x") / cell_deg).cast("long"))
    ys = F.sequence(F.floor(F.col("__box.min_y") / cell_deg).cast("long"),
                    F.floor(F.col("__box.max_y") / cell_deg).cast("long"))
    return with_box.select(polygon_id, F.explode(xs).alias("__cx"), "__box") \
        .select(polygon_id, "__cx", F.explode(ys).alias("__cy"))


def edge_index(polygons: DataFrame, polygon_id: str, geometry_col: str, band_deg: float) -> DataFrame:
    """``(polygon_id, __part, __ring, __band, ax, ay, bx, by)`` for each non-horizontal edge and band it spans.

    ``__ring`` 0 is a part's outer ring; higher numbers are holes.
    """
    parts = polygons.select(polygon_id, F.posexplode(F.col(geometry_col)).alias("__part", "__poly"))
    rings = parts.select(polygon_id, "__part", F.posexplode("__poly").alias("__ring", "__pts"))
    m = F.greatest(F.size("__pts") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("__pts", 1, m).alias("a"), F.slice("__pts", 2, m).alias("b"))
    edges = rings.select(polygon_id, "__part", "__ring", F.explode(pairs).alias("__e")).select(
        polygon_id, "__part", "__ring",
        F.try_element_at(F.col("__e.a"), F.lit(1)).alias("ax"), F.try_element_at(F.col("__e.a"), F.lit(2)).alias("ay"),
        F.try_element_at(F.col("__e.b"), F.lit(1)).alias("bx"), F.try_element_at(F.col("__e.b"), F.lit(2)).alias("by"))
    # A horizontal edge (or one with a missing coordinate) is never crossed.
    edges = edges.where(F.col("ay") != F.col("by"))
    bands = F.sequence(F.floor(F.least("ay", "by") / band_deg).cast("long"),
                       F.floor(F.greatest("ay", "by") / band_deg).cast("long"))
    return edges.withColumn("__band", F.explode(bands))


def locate_points(points: DataFrame, point_id: str, x_col: str, y_col: str, polygons: DataFrame,
                  polygon_id: str, geometry_col: str, cell_deg: float = 0.5,
                  band_deg: float = 0.05, broadcast_limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``(point_id, polygon_id)`` for every polygon containing the point (inner-join semantics).

    A polygon contains the point when the point lies inside the outer ring of
    one of its parts and in none of that part's holes (even-odd rule); a
    point exactly on an edge is not inside. Points outside every polygon do
    not appear; left-join the result back for them.

    Both indexes grow with the boundaries, not with the points. They are
    measured together first, and each one under ``broadcast_limit`` bytes is
    broadcast, so the points are never shuffled to meet them, however many
    fall in one district; a larger index joins by shuffle instead.
    """
    px, py = F.col(x_col), F.col(y_col)
    keyed = points.select(point_id, px.alias("__px"), py.alias("__py"),
                          F.floor(px / cell_deg).cast("long").alias("__cx"),
                          F.floor(py / cell_deg).cast("long").alias("__cy"),
                          F.floor(py / band_deg).cast("long").alias("__band"))
    cells, edges = broadcast_each_if_small([grid_index(polygons, polygon_id, geometry_col, cell_deg),
                                            edge_index(polygons, polygon_id, geometry_col, band_deg)],
                                           broadcast_limit)
    candidates = keyed.join(cells, ["__cx", "__cy"]).drop("__cx", "__cy")
    near = candidates.join(edges, [polygon_id, "__band"])
    ax, ay, bx, by = F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")
    pxc, pyc = F.col("__px"), F.col("__py")
    crosses = ((ay > pyc) != (by > pyc)) & (pxc < (bx - ax) * (pyc - ay) / (by - ay) + ax)
    rings = near.where(crosses).groupBy(point_id, polygon_id, "__part", "__ring") \
        .agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") % 2 == 1)
    parts = rings.groupBy(point_id, polygon_id, "__part").agg(
        F.max(F.col("__ring") == 0).alias("__outer"), F.max(F.col("__ring") > 0).alias("__hole"))
    inside = parts.where(F.col("__outer") & ~F.col("__hole"))
    return inside.select(point_id, polygon_id).distinct()

"""Nearest reference point for coordinates, without pairing every point.

Points and queries are placed on a 3-D grid over the unit sphere. A query
looks only at the 27 cells around its own; any point closer than one cell
side lies among them, so a nearest candidate no farther than that is exact.
Queries left without an exact answer retry on a grid with cells twice as
large, until one cell spans the sphere. The reference points are a fixed
gazetteer, so they are broadcast; queries are partitioned as they come.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.functions.geo import chord_for_km, haversine_km, km_for_chord, unit_vector

def _offsets():
    """The 27 cells around and including a cell."""
    return F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)
    ])


def _levels(base_chord: float) -> list[float]:
    sides = [base_chord]
    while sides[-1] < 2.0:
        sides.append(sides[-1] * 2.0)
    return sides


def _cells(df: DataFrame, side: float) -> DataFrame:
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    return (df.withColumn("_cx", F.floor(x / side))
            .withColumn("_cy", F.floor(y / side))
            .withColumn("_cz", F.floor(z / side)))


def _point_grid(points: DataFrame, sides: list[float]) -> DataFrame:
    pts = points.select("point_id", "state", F.col("latitude").alias("p_lat"),
                        F.col("longitude").alias("p_lon"))
    x, y, z = unit_vector(F.col("p_lat"), F.col("p_lon"))
    levels = F.array(*[F.struct(F.lit(i).alias("level"), F.lit(s).alias("side"))
                       for i, s in enumerate(sides)])
    return (pts.withColumn("_lv", F.explode(levels))
            .select("point_id", "state", "p_lat", "p_lon",
                    F.col("_lv.level").alias("level"),
                    F.floor(x / F.col("_lv.side")).alias("_cx"),
                    F.floor(y / F.col("_lv.side")).alias("_cy"),
                    F.floor(z / F.col("_lv.side")).alias("_cz")))


def _nearest_at(probe: DataFrame, grid: DataFrame, level: int, side: float) -> DataFrame:
    cells = (_cells(probe, side)
             .withColumn("_o", F.explode(_offsets()))
             .select("latitude", "longitude", F.lit(level).alias("level"),
                     (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
                     (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
                     (F.col("_cz") + F.col("_o.dz")).alias("_cz")))
    pairs = cells.join(grid.filter(F.col("level") == level), ["level", "_cx", "_cy", "_cz"])
    best = (pairs.withColumn("_d", haversine_km("latitude", "longitude", "p_lat", "p_lon"))
            .groupBy("latitude", "longitude")
            .agg(F.min(F.struct("_d", "point_id", "state")).alias("_best")))
    return (probe.join(best, ["latitude", "longitude"], "left")
            .select("latitude", "longitude",
                    F.col("_best.point_id").alias("point_id"),
                    F.col("_best.state").alias("point_state"),
                    F.col("_best._d").alias("distance_km")))


def within_radius(centres: DataFrame, points: DataFrame, radius_km: float, splits: int = 8, equal: Sequence[str] = ()) -> DataFrame:
    """Pairs of a centre and a point at most ``radius_km`` apart, with the
    same values in the ``equal`` columns, which are not returned.

    Both sides have ``latitude`` and ``longitude``; other column names must
    differ. Returns the other columns of both and ``distance_km``. Cells are
    twice as wide as the radius, so a centre reaches two in each direction of
    space. The points of a cell are dealt over ``splits`` keys, so that a
    crowded city is shared by several tasks.
    """
    reach = max(chord_for_km(radius_km), 1e-7) * (1 + 1e-9)
    own = [c for c in centres.columns if c not in ("latitude", "longitude", *equal)]
    other = [c for c in points.columns if c not in ("latitude", "longitude", *equal)]
    cell = ["_cx", "_cy", "_cz", "_split"]
    spread = (_cells(points, 2 * reach).withColumnsRenamed({"latitude": "p_lat", "longitude": "p_lon"})
              .withColumn("_split", F.pmod(F.xxhash64(*other, "p_lat", "p_lon"), F.lit(splits))))
    around = centres
    for name, at in zip(cell, unit_vector(F.col("latitude"), F.col("longitude"))):
        around = around.withColumn(name, F.explode(F.sequence(F.floor((at - reach) / (2 * reach)), F.floor((at + reach) / (2 * reach)))))
    around = around.withColumn("_split", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long"))))
    # A size estimated before the cells are listed is far too small, so neither side may be broadcast by it.
    return (around.join(spread.hint("merge"), [*equal, *cell]).withColumn("distance_km", haversine_km("latitude", "longitude", "p_lat", "p_lon"))
            .filter(F.col("distance_km") <= radius_km).select(*own, *other, "distance_km"))


def nearest_points(queries: DataFrame, points: DataFrame,
                   within_km: float | None = None) -> DataFrame:
    """Nearest point (ties to the smaller ``point_id``) for each distinct
    ``(latitude, longitude)`` of ``queries``.

    Returns ``latitude, longitude, point_id, point_state, distance_km``.
    With ``within_km`` only points at most that far are considered and one
    grid pass suffices; otherwise every query gets its nearest point however
    far, through coarser passes for the few that need them.
    """
    probe = (queries.select("latitude", "longitude")
             .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .distinct())
    base = chord_for_km(100.0 if within_km is None else max(within_km, 0.001))
    sides = [base] if within_km is not None else _levels(base)
    grid = _point_grid(points, sides)
    if within_km is not None:
        found = _nearest_at(probe, grid, 0, base)
        keep = F.col("distance_km") <= F.lit(within_km)
        return found.select("latitude", "longitude",
                            *[F.when(keep, F.col(c)).alias(c)
                              for c in ("point_id", "point_state", "distance_km")])
    parts = []
    for level, side in enumerate(sides):
        found = _nearest_at(probe, grid, level, side).checkpoint()
        if level == len(sides) - 1:
            parts.append(found)
            break
        # A candidate no farther than the cell side is the true nearest.
        exact = F.col("distance_km") <= F.lit(km_for_chord(side) * (1 - 1e-9))
        parts.append(found.filter(exact))
        probe = found.filter(~exact | F.col("distance_km").isNull()).select("latitude", "longitude")
        if probe.isEmpty():
            break
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

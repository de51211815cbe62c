"""Exact nearest neighbours on the sphere without comparing all pairs.

Points become unit vectors and fall into cubic grid cells.  Each point is
compared only with the points of its own and the 26 surrounding cells.  The
best match found is certainly the nearest one when it is closer than the
nearest face of that 3x3x3 block, because every point outside the block is
at least that far away.  Points that cannot be certified move to the next
level, where cells are four times larger; once a cell spans the whole
sphere every point is a candidate, so the search is always exact.  In
practice nearly all points are settled at the first level and each point
meets a few dozen candidates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclekit.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from cyclekit.session import shared_dir

_AXES = ("x", "y", "z")


def nearest_neighbours(points: DataFrame, id_col: str, lat_col: str, lon_col: str,
                       first_cell_km: float = 1.0, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """For each point, the other point with the smallest great-circle distance.

    Returns (id, nearest_id, distance_km); ties go to the smaller id.  Points
    with a null or NaN coordinate are skipped.  The search runs level by
    level on the points still open; each level's open set is checkpointed
    to the shared folder, so lineage stays short.
    """
    valid = points.where(
        F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull()
        & ~F.isnan(lat_col) & ~F.isnan(lon_col))
    x, y, z = unit_vector(F.col(lat_col), F.col(lon_col))
    pts = valid.select(F.col(id_col).alias("id"), F.col(lat_col).alias("lat"),
                       F.col(lon_col).alias("lon"), x.alias("x"), y.alias("y"), z.alias("z"))
    shared_dir(points.sparkSession)
    pts = pts.checkpoint()
    open_ids = pts.select("id")
    cell = first_cell_km / radius_km
    settled: list[DataFrame] = []
    while True:
        last_level = cell >= 2.0
        best = _best_in_block(pts, open_ids, cell)
        chord = F.sqrt(sum((F.col(f"q{a}") - F.col(f"c{a}")) ** 2 for a in _AXES))
        certain = F.lit(True) if last_level else chord < F.col("margin") * (1 - 1e-9)
        done = best.where(certain).select(
            F.col("qid").alias(id_col), F.col("cid").alias("nearest_id"),
            F.col("dist").alias("distance_km")).checkpoint()
        settled.append(done)
        if last_level:
            break
        # points without a certain answer, including those with no candidate at all
        open_ids = open_ids.join(done.select(F.col(id_col).alias("id")), "id", "left_anti").checkpoint()
        if open_ids.limit(1).count() == 0:
            break
        cell *= 4.0
    return reduce(DataFrame.unionByName, settled)


def _cell(c: str, size: float):
    return F.floor(F.col(c) / size).cast("long")


def _best_in_block(pts: DataFrame, open_ids: DataFrame, cell: float) -> DataFrame:
    keyed = pts.select("*", *[_cell(a, cell).alias(f"k{a}") for a in _AXES])
    query = keyed.join(open_ids, "id", "left_semi")
    # the 27 cells around each open point
    offsets = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    query = (query
             .withColumn("ox", F.explode(offsets))
             .withColumn("oy", F.explode(offsets))
             .withColumn("oz", F.explode(offsets)))
    q = query.select(
        *[F.col(c).alias(f"q{c}") for c in ("id", "lat", "lon", "x", "y", "z")],
        *[(F.col(f"k{a}") + F.col(f"o{a}")).alias(f"n{a}") for a in _AXES],
        # distance from the point to the nearest face of its 3x3x3 block
        F.least(*[F.least(F.col(a) - (F.col(f"k{a}") - 1) * cell,
                          (F.col(f"k{a}") + 2) * cell - F.col(a)) for a in _AXES]).alias("margin"),
    )
    c = keyed.select(*[F.col(c).alias(f"c{c}") for c in ("id", "lat", "lon", "x", "y", "z")],
                     *[F.col(f"k{a}").alias(f"m{a}") for a in _AXES])
    pairs = q.join(c, [q[f"n{a}"] == c[f"m{a}"] for a in _AXES]).where(F.col("qid") != F.col("cid"))
    pairs = pairs.withColumn("dist", haversine_km(F.col("qlat"), F.col("qlon"),
                                                  F.col("clat"), F.col("clon")))
    best = pairs.groupBy("qid").agg(
        F.min(F.struct("dist", "cid", "qx", "qy", "qz", "cx", "cy", "cz", "margin")).alias("b"))
    return best.select("qid", "b.*")

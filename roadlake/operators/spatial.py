"""Spatial joins as grid-cell equi-joins.

Neither join compares every pair: boxes are expanded into the grid cells
they cover and points probe their own cell; for nearest-location search each
distinct position probes only the cells that can hold a candidate within the
distance limit, with the cell width in longitude scaled by latitude.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.geo import KM_PER_DEGREE_LAT, haversine_km


def points_in_boxes(points: DataFrame, boxes: DataFrame, least_deg: float = 0.001) -> DataFrame:
    """Pairs (point, box) with min_lat <= lat <= max_lat and min_lon <= lon <= max_lon.

    ``points``: point_name, lat, lon. ``boxes``: box_name, box_city, min/max lat/lon.

    A box is laid on a grid whose cells (powers of two of a degree, from
    ``least_deg`` on) are as wide as itself, so it covers about four cells
    whatever its area. A point probes one cell for each cell width in use, of
    which there are at most about twenty.
    """
    height, width = F.col("max_lat") - F.col("min_lat"), F.col("max_lon") - F.col("min_lon")
    span = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / F.col("cell")), F.floor(F.col(high) / F.col("cell"))))
    sized = (boxes.filter((height >= 0) & (width >= 0))
             .withColumn("cell", F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(height, width, F.lit(least_deg)))))))
    widths = [row.cell for row in sized.select("cell").distinct().collect()]
    cells = sized.withColumn("cy", span("min_lat", "max_lat")).withColumn("cx", span("min_lon", "max_lon"))
    probes = (points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .withColumn("cell", F.explode(F.array(*map(F.lit, widths)).cast("array<double>")))
              .withColumns({"cy": F.floor(F.col("lat") / F.col("cell")), "cx": F.floor(F.col("lon") / F.col("cell"))}))
    joined = probes.join(cells, ["cell", "cy", "cx"])
    inside = (F.col("lat").between(F.col("min_lat"), F.col("max_lat"))
              & F.col("lon").between(F.col("min_lon"), F.col("max_lon")))
    return joined.filter(inside).select("point_name", "box_name", "box_city")


def nearest_candidate(positions: DataFrame, candidates: DataFrame, max_km: float) -> DataFrame:
    """For each distinct (lat, lon): the candidate key with the least haversine distance <= max_km.

    ``candidates``: location_sk, lat, lon. Ties go to the lowest key. Returns
    lat, lon, location_sk, distance_km for positions that have a candidate.
    """
    cell = max_km / KM_PER_DEGREE_LAT
    n_lon = int(math.ceil(360.0 / cell))
    c = F.lit(cell)

    def lon_cell(lon):
        return F.pmod(F.floor((lon + 180.0) / c), F.lit(n_lon))

    cand = (candidates.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(F.col("location_sk").alias("_sk"), F.col("lat").alias("_clat"), F.col("lon").alias("_clon"))
            .withColumns({"cy": F.floor(F.col("_clat") / c), "cx": lon_cell(F.col("_clon"))}))

    pos = positions.select("lat", "lon").filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    # Widest longitude span of a max_km circle within the three latitude bands probed.
    band_edge = F.least(F.lit(90.0), F.abs(F.col("lat")) + 2 * cell)
    cos_edge = F.cos(F.radians(band_edge))
    span_deg = F.when(cos_edge > 1e-9, F.lit(max_km / KM_PER_DEGREE_LAT) / cos_edge)
    k = F.least(F.coalesce(F.ceil(span_deg / c) + 1, F.lit(n_lon)), F.lit(n_lon // 2 + 1)).cast("int")
    probes = (pos.withColumns({"_py": F.floor(F.col("lat") / c), "_px": lon_cell(F.col("lon")), "_k": k})
              .withColumn("_dy", F.explode(F.sequence(F.lit(-1), F.lit(1))))
              .withColumn("_dx", F.explode(F.sequence(-F.col("_k"), F.col("_k"))))
              .select("lat", "lon", (F.col("_py") + F.col("_dy")).alias("cy"),
                      F.pmod(F.col("_px") + F.col("_dx"), F.lit(n_lon)).alias("cx"))
              .distinct())
    pairs = probes.join(cand, ["cy", "cx"])
    dist = haversine_km("lat", "lon", "_clat", "_clon")
    near = pairs.withColumn("_d", dist).filter(F.col("_d") <= F.lit(max_km))
    best = near.groupBy("lat", "lon").agg(F.min(F.struct(F.col("_d"), F.col("_sk"))).alias("_b"))
    return best.select("lat", "lon", F.col("_b._sk").alias("location_sk"), F.col("_b._d").alias("distance_km"))


def nearest_location(records: DataFrame, candidates: DataFrame, max_km: float = 2.0) -> DataFrame:
    """Add location_sk and distance_km of the nearest candidate within ``max_km`` (else nulls).

    The search runs once per distinct position and is joined back, so repeated
    reports of one place cost one search.
    """
    best = (nearest_candidate(records, candidates, max_km)
            .withColumnsRenamed({"lat": "_blat", "lon": "_blon"}))
    # Records without a position get keys that match nothing, many different ones, so they don't meet in one task.
    nowhere = F.lit(-1000.0) - F.pmod(F.monotonically_increasing_id(), F.lit(1000))
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    keyed = records.withColumns({"_lat": F.when(placed, F.col("lat")).otherwise(nowhere),
                                 "_lon": F.coalesce("lon", F.lit(0.0))})
    joined = keyed.join(best, (F.col("_lat") == F.col("_blat")) & (F.col("_lon") == F.col("_blon")), "left")
    return joined.drop("_lat", "_lon", "_blat", "_blon")

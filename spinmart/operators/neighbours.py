"""Exact geospatial k-nearest neighbours, using equi-joins on a density-adaptive grid.

A fixed grid would compare all pairs of places in a large city. Instead, space is divided into cubic cells at
several levels, each with half the cell size of the previous one. If a point's own cell already contains enough
places, its nearest neighbours are no farther than that cell's diagonal, and so lie within the 27 surrounding
cells at the next coarser level. Each point searches at the finest level for which this holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
    xxhash64,
)

from spinmart.functions.geo import cartesian_metres, great_circle_metres
from spinmart.operators.basics import repartition_by_keys
from spinmart.operators.joins import skew_join
from spinmart.operators.ranking import top_rows
from spinmart.scratch import materialize, write_scratch

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_AXES = ["x", "y", "z"]

# This size exceeds the diagonal of a half-size cell by a metre, which covers ties from rounding to whole metres.
_MIN_CELL_SIZE_M = 8


def _grid_cell_hash(
    max_cell_size: float, offsets: tuple[Column | int, ...] = (0, 0, 0)
) -> Column:
    cell_size = max_cell_size / F.pow(2, "level")
    return xxhash64(
        "level",
        *[
            floor(col(axis) / cell_size) + offset
            for axis, offset in zip(_AXES, offsets)
        ],
    )


def _get_search_cells(
    grid_index: DataFrame, n_nearest: int, max_cell_size: float
) -> DataFrame:
    """Return the 27 grid cells to search for each distinct point."""
    dense_cells = materialize(
        grid_index.groupBy("cube").count().filter(col("count") >= n_nearest)
    )
    finest_dense_level = F.max(when(col("count").isNotNull(), col("level")))
    points = (
        skew_join(grid_index, dense_cells, ["cube"], "left")
        .groupBy(*_COORDINATE_COLUMNS, *_AXES)
        .agg(greatest(finest_dense_level - 1, lit(0)).alias("level"))
    )
    offsets = tuple(floor(col("around") / 3**power) % 3 - 1 for power in range(3))
    exploded = points.withColumn("around", explode(sequence(lit(0), lit(26))))
    return exploded.select(
        *_COORDINATE_COLUMNS, _grid_cell_hash(max_cell_size, offsets).alias("cube")
    )


def find_nearest_places(places: DataFrame, limit: int, radius_m: int) -> DataFrame:
    """Return the ``limit`` nearest neighbours within ``radius_m`` of each ``id``, by ``latitude`` and ``longitude``.

    ``neighbour_rank`` orders them by ``distance_m``, rounded to whole metres, and then by ``neighbour_id``.
    """
    max_cell_size = radius_m + 2.0
    n_levels = max(int(math.log2(max_cell_size / _MIN_CELL_SIZE_M)), 0) + 2
    n_nearest = limit + 1

    # Among places with identical coordinates, only the ``limit + 1`` smallest ids can be returned as neighbours.
    places = materialize(places)
    eligible_places = top_rows(
        places, _COORDINATE_COLUMNS, ["id"], n_nearest, "place"
    ).withColumns(cartesian_metres(*map(col, _COORDINATE_COLUMNS)))
    levels = explode(sequence(lit(0), lit(n_levels - 1)))
    grid_index = (
        materialize(eligible_places)
        .withColumn("level", levels)
        .withColumn("cube", _grid_cell_hash(max_cell_size))
    )

    probes = write_scratch(_get_search_cells(grid_index, n_nearest, max_cell_size))
    candidates = grid_index.select("cube", "id", *_COORDINATE_COLUMNS).toDF(
        "cube", "neighbour_id", "other_latitude", "other_longitude"
    )
    distance = F.round(
        great_circle_metres(
            *map(col, [*_COORDINATE_COLUMNS, "other_latitude", "other_longitude"])
        )
    ).cast("int")
    within_radius = (
        skew_join(
            repartition_by_keys(candidates, "neighbour_id"),
            probes,
            ["cube"],
            left_like=candidates,
            left_exploded=True,
        )
        .select(*_COORDINATE_COLUMNS, "neighbour_id", distance.alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
    )
    order = ["distance_m", "neighbour_id"]
    nearest_per_point = materialize(
        top_rows(within_radius, _COORDINATE_COLUMNS, order, n_nearest, "place")
    )
    neighbours = skew_join(places, nearest_per_point, _COORDINATE_COLUMNS).filter(
        col("id") != col("neighbour_id")
    )
    ranked = top_rows(neighbours, ["id"], order, limit, "neighbour_rank")
    return ranked.select("id", "neighbour_rank", "neighbour_id", "distance_m")

"""Count small map features in dense areas without cross joining sites and features.

Dense cells are indexed as a hierarchical grid, where each tile stores the count and bounding box of its features. A
tile entirely inside or outside a radius is resolved in one step. Only tiles that intersect the boundary are expanded,
so the cost per site scales with the circumference rather than the number of enclosed features. Counts are exact.

A *segment* is a row of ``spatial.shapes_to_edges`` with ``shape_id``, ``poi_type`` and ``n_places``; a point is a
zero-length segment with no ID. A feature is assigned to the tile containing its bounding box's south-west corner.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.functions import geometry
from uncapped.functions.geometry import point
from uncapped.operators.joins import block_join, lookup_join
from uncapped.operators.spatial import explode_cell_range
from uncapped.sources.scratch import materialize

# Cell width followed by the tile width at each level. Powers of two ensure the levels nest exactly.
TILE_WIDTHS_M = (2048.0, 256.0, 32.0, 4.0)
MAX_SMALL_FEATURE_SIZE_M = 256.0
# Up to this many segments per cell, pairwise comparison is cheaper than the extra joins.
CROWDED_PIECES = 32_768

_TILE_KEYS = ("_tile_x", "_tile_y")
_SUBTILE_KEYS = ("_subtile_x", "_subtile_y")
_FEATURE_COLUMNS = ("west", "south", "shape_id", "poi_type", "n_places")


def _tile_index_columns(
    width: float, names: Sequence[str] = _TILE_KEYS
) -> list[Column]:
    return [
        F.floor(F.col(bound) / width).alias(name)
        for bound, name in zip(("west", "south"), names)
    ]


def flag_dense_cells(segments: DataFrame) -> DataFrame | None:
    """Flag segments of small features in dense cells with ``in_crowd``. Return None if no cell is dense."""
    is_small = F.col("extent") <= MAX_SMALL_FEATURE_SIZE_M
    indexed_df = segments.select("*", *_tile_index_columns(TILE_WIDTHS_M[0]))
    dense_cells = (
        indexed_df.filter(is_small)
        .groupBy(*_TILE_KEYS)
        .count()
        .filter(F.col("count") > CROWDED_PIECES)
    )
    if dense_cells.isEmpty():
        return None
    joined_df = lookup_join(
        indexed_df, dense_cells, _TILE_KEYS, "left", spread_by=segments.columns
    )
    return materialize(
        joined_df.select(
            *segments.columns, (is_small & F.col("count").isNotNull()).alias("in_crowd")
        )
    )


@dataclass(frozen=True)
class DenseCellIndex:
    """Hierarchical grid index over the segments in dense cells, with tile levels ordered from coarse to fine."""

    pieces: DataFrame
    tiles: list[DataFrame]

    @classmethod
    def of(cls, segments: DataFrame) -> DenseCellIndex:
        """Build the index by aggregating segments by tile and POI type."""
        features = segments.groupBy(*_FEATURE_COLUMNS).agg(
            F.max(F.greatest("start_x", "end_x")).alias("east"),
            F.max(F.greatest("start_y", "end_y")).alias("north"),
        )
        agg_exprs = [
            F.sum("n_places").alias("n_places"),
            *[F.min(bound).alias(bound) for bound in ("west", "south")],
            *[F.max(bound).alias(bound) for bound in ("east", "north")],
        ]
        tiles = [
            materialize(
                features.groupBy(
                    *_tile_index_columns(width),
                    *_tile_index_columns(subtile_width, _SUBTILE_KEYS),
                    "poi_type",
                ).agg(*agg_exprs)
            )
            for width, subtile_width in pairwise(TILE_WIDTHS_M)
        ]
        return cls(segments, tiles)

    def around(self, sites: DataFrame, radii_m: Sequence[float]) -> DataFrame:
        """Return partial ``n_places`` counts per site and ``poi_type`` that together cover all POIs in range.

        ``distance_m`` is the smallest radius in ``radii_m`` that includes the POIs, not their actual distance.
        """
        site = point("x", "y")
        corners = (point("west", "south"), point("east", "north"))

        def get_radius_bucket(distance: Column) -> Column:
            return F.coalesce(
                *[
                    F.when(distance <= radius, float(radius))
                    for radius in sorted(radii_m)
                ]
            )

        min_radius = get_radius_bucket(geometry.distance_to_box(site, *corners))
        crosses_boundary = ~min_radius.eqNullSafe(
            get_radius_bucket(geometry.distance_to_far_corner(site, *corners))
        )
        next_tile_keys = [
            F.when(crosses_boundary, F.col(subtile_key)).alias(key)
            for key, subtile_key in zip(_TILE_KEYS, _SUBTILE_KEYS)
        ]

        resolved_dfs = []
        probes = _with_cells_in_radius(sites, max(radii_m))
        join_keys = _TILE_KEYS
        for tiles in self.tiles:
            matched_df = block_join(probes, tiles, join_keys).filter(
                min_radius.isNotNull()
            )
            counts = matched_df.groupBy(
                *sites.columns,
                "poi_type",
                min_radius.alias("distance_m"),
                *next_tile_keys,
            )
            counts = materialize(counts.agg(F.sum("n_places").alias("n_places")))
            resolved_dfs.append(
                counts.filter(F.col(_TILE_KEYS[0]).isNull()).drop(*_TILE_KEYS)
            )
            probes = counts.select(*sites.columns, "poi_type", *_TILE_KEYS).dropna()
            join_keys = (*_TILE_KEYS, "poi_type")

        boundary_df = self._measure(probes, sites.columns).withColumn(
            "distance_m", get_radius_bucket(F.col("distance_m"))
        )
        return reduce(DataFrame.unionByName, resolved_dfs, boundary_df)

    def _measure(self, probes: DataFrame, site_columns: list[str]) -> DataFrame:
        """Compute the distance from each site to each feature in its unresolved leaf tiles."""
        edge_args = (
            point("x", "y"),
            point("start_x", "start_y"),
            point("end_x", "end_y"),
        )
        is_inside = (
            F.count_if(F.col("is_area") & geometry.crosses_eastward_ray(*edge_args)) % 2
            == 1
        )
        distance = F.when(is_inside, 0.0).otherwise(
            F.min(geometry.distance_to_segment(*edge_args))
        )
        pairs = block_join(
            probes,
            self.pieces.select("*", *_tile_index_columns(TILE_WIDTHS_M[-1])),
            (*_TILE_KEYS, "poi_type"),
        )
        distances = pairs.groupBy(*site_columns, *_FEATURE_COLUMNS).agg(
            distance.alias("distance_m")
        )
        return distances.drop("west", "south", "shape_id")


def _with_cells_in_radius(sites: DataFrame, radius_m: float) -> DataFrame:
    search_radius = radius_m + MAX_SMALL_FEATURE_SIZE_M + 1
    for name, coord in zip(_TILE_KEYS, point("x", "y")):
        sites = sites.withColumn(
            name,
            explode_cell_range(
                coord - search_radius, coord + search_radius, TILE_WIDTHS_M[0]
            ),
        )
    return sites

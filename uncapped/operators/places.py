"""Classify points of interest (POIs) that drive footfall and count them around each outlet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncapped.operators import spatial
from uncapped.operators.crowds import DenseCellIndex, flag_dense_cells
from uncapped.operators.joins import lookup_join
from uncapped.session import run_concurrently
from uncapped.sources.scratch import materialize

CATCHMENT_RADIUS_M = 1500

# Classification rules as (map tag, tag values, POI type), in order of precedence.
POI_RULES = (
    ("tourism", ("attraction", "hotel", "guest_house"), "tourism"),
    ("shop", ("supermarket",), "supermarket"),
    ("highway", ("bus_stop",), "bus_stop"),
    ("amenity", ("school",), "school"),
    ("amenity", ("hospital",), "hospital"),
    ("amenity", ("marketplace",), "market"),
)
POI_TYPES = tuple(sorted(poi_type for _, _, poi_type in POI_RULES))


def poi_count_column(poi_type: str, radius_m: int) -> str:
    """Return the count column name for a POI type and radius."""
    return f"poi_{poi_type}_{radius_m}m"


def poi_count_columns(radius_m: int = CATCHMENT_RADIUS_M) -> list[str]:
    """Return all POI count column names for a radius."""
    return [poi_count_column(poi_type, radius_m) for poi_type in POI_TYPES]


def classify(features: DataFrame) -> DataFrame:
    """Keep the features that match a rule and add the ``poi_type`` of the first match. Tag columns may be absent."""
    matches = [
        F.when(F.col(tag).isin(*values), name)
        for tag, values, name in POI_RULES
        if tag in features.columns
    ]
    classified_df = features.withColumn(
        "poi_type", F.coalesce(*matches, F.lit(None).cast("string"))
    )
    return classified_df.filter(F.col("poi_type").isNotNull())


def extract_poi_points(map_points: DataFrame) -> DataFrame:
    """Return point POIs with projected coordinates: ``poi_id``, ``poi_type``, ``x`` and ``y``."""
    return spatial.project_coordinates(classify(map_points)).select(
        "poi_id", "poi_type", "x", "y"
    )


def extract_poi_edges(map_shapes: DataFrame) -> DataFrame:
    """Return the projected edges of line and polygon POIs, with ``shape_id`` and ``poi_type``."""
    return spatial.shapes_to_edges(
        classify(map_shapes).select("shape_id", "poi_type", "is_area", "paths")
    )


@dataclass(frozen=True)
class PoiIndex:
    """A spatial index of POIs, built once and reused for radius counts around any number of outlets."""

    spots: DataFrame
    edges: DataFrame
    crowds: DenseCellIndex | None = None

    @classmethod
    def prepare(cls, map_points: DataFrame, map_shapes: DataFrame) -> PoiIndex:
        """Classify and project map features, indexing dense cells separately.

        Points with the same type and coordinates are aggregated into one row, with their count in ``n_places``.
        """
        points = (
            extract_poi_points(map_points)
            .groupBy("x", "y", "poi_type")
            .agg(F.count("*").alias("n_places"))
        )
        jobs = [
            partial(materialize, points),
            partial(materialize, extract_poi_edges(map_shapes)),
        ]
        points, edges = run_concurrently(map_points.sparkSession, jobs)
        return cls(points, edges.withColumn("n_places", F.lit(1))).with_crowds_apart()

    @property
    def pieces(self) -> DataFrame:
        """All features as edges, with points represented as zero-length edges."""
        edges = self.edges.unionByName(
            spatial.points_to_edges(self.spots), allowMissingColumns=True
        )
        return (
            edges.union(self.crowds.pieces.select(*edges.columns))
            if self.crowds
            else edges
        )

    def restricted_to(
        self, edges: DataFrame, dense_index: DenseCellIndex | None = None
    ) -> PoiIndex:
        """Return a new index built from ``edges``, a subset of this index's ``pieces``."""
        is_point = F.col("shape_id").isNull()
        points = (
            edges.filter(is_point)
            .withColumnsRenamed({"west": "x", "south": "y"})
            .select(*self.spots.columns)
        )
        return PoiIndex(
            points, edges.filter(~is_point).select(*self.edges.columns), dense_index
        )

    def with_crowds_apart(self) -> PoiIndex:
        """Return an equivalent index with small features in dense cells split out for tile-based counting."""
        flagged_df = flag_dense_cells(self.pieces)
        if flagged_df is None:
            return self
        return self.restricted_to(
            flagged_df.filter(~F.col("in_crowd")),
            DenseCellIndex.of(flagged_df.filter("in_crowd")),
        )

    def count_around(
        self, outlets: DataFrame, radii_m: Sequence[int] = (CATCHMENT_RADIUS_M,)
    ) -> DataFrame:
        """Add a count column per POI type and radius to ``outlets``; outlets with no POIs in range get zeros.

        Outlet coordinates are deduplicated before counting, and all radii share one join at the largest radius.
        ``outlets`` is scanned more than once.
        """
        location_cols = ["latitude", "longitude"]
        locations = materialize(
            spatial.project_coordinates(outlets.select(*location_cols).distinct())
        )
        radius_queries = [
            lambda: spatial.join_points_within_radius(
                locations, self.spots, max(radii_m)
            ),
            lambda: spatial.join_shapes_within_radius(
                locations, self.edges, max(radii_m)
            ).drop("shape_id"),
            *([partial(self.crowds.around, locations, radii_m)] if self.crowds else []),
        ]
        nearby_pois = reduce(
            DataFrame.unionByName,
            run_concurrently(outlets.sparkSession, radius_queries),
        )
        conditions = {
            poi_count_column(poi_type, radius): (F.col("poi_type") == poi_type)
            & (F.col("distance_m") <= radius)
            for radius in radii_m
            for poi_type in POI_TYPES
        }
        poi_counts = nearby_pois.groupBy(*location_cols).agg(
            *[
                F.sum(F.when(condition, F.col("n_places"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
        joined_df = lookup_join(
            outlets, poi_counts, location_cols, "left", spread_by=["outlet_id"]
        )
        return joined_df.select(
            *outlets.columns,
            *[F.coalesce(name, F.lit(0)).alias(name) for name in conditions],
        )

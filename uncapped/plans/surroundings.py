"""Jobs that join outlets to nearby points of interest (POIs). Distances are in Web Mercator meters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uncapped.functions.records import make_struct
from uncapped.operators import places, spatial
from uncapped.operators.places import CATCHMENT_RADIUS_M
from uncapped.operators.profiling import stack
from uncapped.plans.warehouse import Warehouse
from uncapped.sources.lake import GOLD, Lake
from uncapped.sources.scratch import materialize
from uncapped.sources.tables import MAP_POINTS, MAP_SHAPES, read_table

SWEEP_RADII_M = (500, 1500, 3000)


def poi_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the map points and shapes that drive foot traffic and assign each exactly one POI type."""

    def classify_features(table: str, id_column: str) -> DataFrame:
        features = places.classify(read_table(spark, data_dir, table))
        return features.select(F.col(id_column).alias("feature_id"), "poi_type")

    features_by_kind = {
        "point": classify_features(MAP_POINTS, "poi_id"),
        "shape": classify_features(MAP_SHAPES, "shape_id"),
    }
    return stack("feature_kind", features_by_kind)


def outlet_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project cleaned outlet coordinates to Web Mercator, rounded to 1 mm. Outlets at a pole cannot be projected."""
    outlets = spatial.project_coordinates(Warehouse.open(spark, data_dir).coordinates)
    return outlets.select(
        "outlet_id", F.round("x", 3).alias("x_m"), F.round("y", 3).alias("y_m")
    )


def radius_join_points(
    spark: SparkSession, data_dir: str, radius_m: int = CATCHMENT_RADIUS_M
) -> DataFrame:
    """Join each outlet to the POI points within ``radius_m``."""
    outlets = _load_projected_outlets(spark, data_dir)
    points = places.extract_poi_points(read_table(spark, data_dir, MAP_POINTS))
    return spatial.join_points_within_radius(outlets, points, radius_m).select(
        "outlet_id", "poi_id", "poi_type", "distance_m"
    )


def radius_join_shapes(
    spark: SparkSession, data_dir: str, radius_m: int = CATCHMENT_RADIUS_M
) -> DataFrame:
    """Join each outlet to the POI lines and polygons that are at least partly within ``radius_m``."""
    outlets = _load_projected_outlets(spark, data_dir)
    edges = materialize(
        places.extract_poi_edges(read_table(spark, data_dir, MAP_SHAPES))
    )
    return spatial.join_shapes_within_radius(outlets, edges, radius_m).select(
        "outlet_id", "shape_id", "poi_type", "distance_m"
    )


def poi_features(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    radius_m: int = CATCHMENT_RADIUS_M,
) -> DataFrame:
    """Count schools, hospitals, markets, bus stops, supermarkets and tourist sites within ``radius_m`` of each outlet.

    Downstream jobs reuse the stored counts only if they were computed with the default radius.
    """
    lake = Lake(spark, output_root)
    warehouse = Warehouse.open(spark, data_dir, lake=lake)
    if radius_m == CATCHMENT_RADIUS_M:
        return warehouse.store("place_counts")
    poi_index, positions = warehouse.together("place_map", "positions")
    poi_counts = poi_index.count_around(positions, [radius_m]).drop(
        "latitude", "longitude"
    )
    return lake.write(poi_counts, GOLD, "poi_features")


def poi_radius_sweep(
    spark: SparkSession, data_dir: str, radii_m: Sequence[int] = SWEEP_RADII_M
) -> DataFrame:
    """Count nearby POIs at several radii to help tune the catchment radius of the demand features."""

    def build_counts_struct(radius: int) -> Column:
        counts = {
            f"n_{poi_type}": F.col(places.poi_count_column(poi_type, radius))
            for poi_type in places.POI_TYPES
        }
        return make_struct(radius_m=radius, **counts)

    poi_index, positions = Warehouse.open(spark, data_dir).together(
        "place_map", "positions"
    )
    poi_counts = poi_index.count_around(positions, radii_m)
    return poi_counts.select(
        "outlet_id", F.inline(F.array(*map(build_counts_struct, radii_m)))
    )


def _load_projected_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        spatial.project_coordinates(Warehouse.open(spark, data_dir).coordinates).select(
            "outlet_id", "x", "y"
        )
    )

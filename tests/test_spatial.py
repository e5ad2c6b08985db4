import math

import numpy as np
import pandas as pd
import pytest

from tests import odd_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    create_source_df,
    run_reference_sql,
    write_tables,
)
from uncapped.functions.geometry import EARTH_RADIUS_M
from uncapped.operators import crowds, places, spatial
from uncapped.plans import surroundings
from uncapped.sources.tables import MAP_SHAPES


def meters_to_degrees(x: float, y: float) -> dict[str, float]:
    """Convert Web Mercator coordinates in metres to latitude and longitude."""
    return {
        "lat": math.degrees(math.atan(math.sinh(y / EARTH_RADIUS_M))),
        "lon": math.degrees(x / EARTH_RADIUS_M),
    }


def make_square(half_side_m: float) -> list[dict]:
    return [
        meters_to_degrees(x * half_side_m, y * half_side_m)
        for x, y in ((-1, -1), (1, -1), (1, 1), (-1, 1))
    ]


def compute_distances(spark, is_area, paths, *positions) -> list[float | None]:
    sites_df = spark.createDataFrame(
        [(i, float(x), float(y)) for i, (x, y) in enumerate(positions)],
        ["site", "x", "y"],
    )
    edges_df = places.extract_poi_edges(
        create_source_df(spark, MAP_SHAPES, [(1, is_area, paths, None, "school")])
    )
    distance_by_site = dict(
        collect_sorted_rows(
            spatial.join_shapes_within_radius(sites_df, edges_df, 1500),
            "site",
            "distance_m",
        )
    )
    return [distance_by_site.get(site) for site in range(len(positions))]


def test_radius_join_includes_point_on_boundary(spark):
    sites_df = spark.createDataFrame([("here", 0.0, 0.0)], ["site", "x", "y"])
    points_df = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, -900.0, 1200.0), (3, 1500.001, 0.0)], ["point", "x", "y"]
    )
    assert collect_sorted_rows(
        spatial.join_points_within_radius(sites_df, points_df, 1500),
        "point",
        "distance_m",
    ) == [(1, 0.0), (2, 1500.0)]


def test_polygon_contains_interior_but_excludes_hole(spark):
    distances = compute_distances(
        spark,
        True,
        [make_square(3e6), make_square(5000)],
        (1e6, 2e6),
        (0, 0),
        (4000, 0),
        (3e6 + 700, 0),
        (4e6, 0),
    )
    assert distances == pytest.approx([0, None, 1000, 700, None])


def test_linestring_has_no_interior_or_closing_edge(spark):
    assert compute_distances(
        spark, None, [make_square(5000)], (0, 0), (4900, 0), (-4900, 0)
    ) == pytest.approx([None, 100, None])


def test_ray_casting_counts_vertex_crossing_once(spark):
    diamond = [
        meters_to_degrees(*vertex)
        for vertex in ((9000, 0), (0, 9000), (-9000, 0), (0, -9000))
    ]
    vertex_y = (
        places.extract_poi_edges(
            create_source_df(spark, MAP_SHAPES, [(1, True, [diamond], None, "school")])
        )
        .first()
        .start_y
    )
    assert compute_distances(
        spark, True, [diamond], (0, vertex_y), (-11_000, vertex_y)
    ) == [0, None]


def test_classify_uses_highest_priority_tag_and_allows_missing_tag_columns(spark):
    features_df = spark.createDataFrame(
        [("school", "hotel"), ("school", "zoo"), ("bank", None)], ["amenity", "tourism"]
    )
    assert collect_sorted_rows(places.classify(features_df), "poi_type") == [
        ("school",),
        ("tourism",),
    ]


def test_negative_radius_raises(spark):
    sites_df = spark.createDataFrame([(0.0, 0.0)], ["x", "y"])
    with pytest.raises(ValueError, match="radius"):
        spatial.join_points_within_radius(sites_df, sites_df, -1)


def test_poi_features_accepts_custom_radius(spark, odd_dir):
    expected_pdf = (
        run_reference_sql("poi_radius_sweep", odd_dir)
        .query("radius_m == 500")
        .drop(columns="radius_m")
    )
    expected_pdf.columns = ["outlet_id", *places.poi_count_columns(500)]
    assert_same_rows(
        surroundings.poi_features(spark, odd_dir, radius_m=500), expected_pdf
    )


def test_tiled_counts_match_pairwise_counts_for_irregular_shapes(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(8)

    def make_random_shape() -> list[list[dict]]:
        vertices = rng.uniform(-3000, 3000, 2) + rng.normal(size=(5, 2)) * rng.choice(
            [1, 40, 150]
        )
        return [[meters_to_degrees(*vertex) for vertex in vertices]]

    source_tables = odd_tables.build()
    source_tables["map_shapes"] += [
        (i, i % 3 > 0, make_random_shape(), None, "school") for i in range(1, 3000)
    ]
    data_dir = write_tables(tmp_path, **source_tables)
    radii = (0, 500, 1500, 3000)
    monkeypatch.setattr(crowds, "CROWDED_PIECES", 10**9)
    pairwise_df = surroundings.poi_radius_sweep(spark, data_dir, radii)
    monkeypatch.setattr(crowds, "CROWDED_PIECES", 0)
    tiled_df = surroundings.poi_radius_sweep(spark, data_dir, radii)
    assert_same_rows(tiled_df, pairwise_df)
    assert_same_rows(
        tiled_df.filter("radius_m > 0"), run_reference_sql("poi_radius_sweep", data_dir)
    )


@pytest.mark.parametrize(
    "crowded_pieces", [10**9, 1000], ids=["in blocks", "partly by tiles"]
)
def test_counts_in_dense_area_match_brute_force(
    spark, tmp_path, monkeypatch, crowded_pieces
):
    monkeypatch.setattr(crowds, "CROWDED_PIECES", crowded_pieces)
    rng = np.random.default_rng(3)

    def make_clustered_points(size: int) -> np.ndarray:
        return 100_000 + rng.normal(size=(size, 2)) * rng.choice(
            [5, 300, 2500], (size, 1)
        )

    outlets = make_clustered_points(3000)
    schools = make_clustered_points(12_000)
    data_dir = write_tables(
        tmp_path,
        outlet_coordinates=[
            (i, f"O{i}", *meters_to_degrees(*position).values())
            for i, position in enumerate(outlets)
        ],
        map_points=[
            (i, *meters_to_degrees(*position).values(), None, "school")
            for i, position in enumerate(schools)
        ],
    )
    distances_per_outlet = (np.hypot(*(schools - position).T) for position in outlets)
    expected = [
        (f"O{i}", radius, (distances <= radius).sum())
        for i, distances in enumerate(distances_per_outlet)
        for radius in (500, 1500)
    ]
    result_df = surroundings.poi_radius_sweep(spark, data_dir, (500, 1500)).select(
        "outlet_id", "radius_m", "n_school"
    )
    assert_same_rows(result_df, pd.DataFrame(expected, columns=result_df.columns))

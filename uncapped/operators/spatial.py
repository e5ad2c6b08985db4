"""Radius joins in the Web Mercator plane, implemented as equi-joins on grid cells.

A *site* is a row with ``x`` and ``y``. Cells are slightly wider than the radius, so any geometry within the radius of
a site intersects the site's cell or one of its eight neighbors. Distances are projected metres, not ground distances,
and there is no wrapping at the antimeridian.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.functions import geometry
from uncapped.functions.geometry import Point, point
from uncapped.operators.joins import block_join

# Below this width, long edges would be split into needlessly many segments.
MIN_CELL_M = 100.0
# Point-in-polygon tests use a grid hierarchy, each level this many times coarser than the previous one. A polygon uses
# the finest grid on which it is at most MAX_CELLS_ACROSS cells wide, which bounds its cell count regardless of size.
LEVEL_RATIO = 4.0
MAX_CELLS_ACROSS = 8

_CELL_KEYS = ("_level", "_column", "_row")
# The grid level used for distance calculations.
_PROXIMITY_LEVEL = -1
_EDGE_COLUMNS = ("start_x", "start_y", "end_x", "end_y")
_OUTLINE_COLUMNS = ("is_area", "west", "south", "extent")


def project_coordinates(df: DataFrame) -> DataFrame:
    """Add ``x`` and ``y`` from ``latitude`` and ``longitude``, dropping rows that cannot be projected."""
    lat_lon = F.col("latitude"), F.col("longitude")
    return df.filter(geometry.is_projectable(*lat_lon)).select(
        "*", *geometry.to_web_mercator(*lat_lon)
    )


def shapes_to_edges(shapes: DataFrame) -> DataFrame:
    """Explode each shape's ``paths`` into one row per projected edge, keeping the shape's other columns.

    Polygon paths are closed, and a single vertex becomes a zero-length edge. A shape with any vertex that cannot
    be projected is dropped. ``west``, ``south`` and ``extent`` describe the shape's bounding box.
    """
    passthrough_columns = [
        column for column in shapes.columns if column not in ("paths", "is_area")
    ]
    with_vertices = shapes.withColumn("vertices", F.flatten(F.array_compact("paths")))
    lats = F.col("vertices.lat")
    lons = F.col("vertices.lon")
    corners = (F.array_min(lats), F.array_min(lons)), (
        F.array_max(lats),
        F.array_max(lons),
    )
    is_complete = F.forall(
        "vertices", lambda vertex: vertex.lat.isNotNull() & vertex.lon.isNotNull()
    )
    is_valid = (
        is_complete
        & geometry.is_projectable(*corners[0])
        & geometry.is_projectable(*corners[1])
    )
    south_west, north_east = (geometry.to_web_mercator(*corner) for corner in corners)
    extent = F.greatest(north_east.x - south_west.x, north_east.y - south_west.y)

    is_area, path = F.col("is_area"), F.col("path")
    bbox_columns = dict(zip(_OUTLINE_COLUMNS, (is_area, *south_west, extent)))
    with_bbox = with_vertices.withColumns(
        {**bbox_columns, "paths": F.when(is_valid, F.col("paths"))}
    )
    paths = with_bbox.select(
        *passthrough_columns, *bbox_columns, F.explode("paths").alias("path")
    )
    last_end_vertex = F.when(is_area, path[0]).otherwise(F.element_at(path, -1))
    end_vertices = F.array_append(F.slice(path, 2, F.size(path)), last_end_vertex)
    vertex_pairs = F.when(
        F.size(path) > 0, F.arrays_zip(path.alias("start"), end_vertices.alias("end"))
    )
    segments = paths.select(
        *passthrough_columns,
        *bbox_columns,
        F.posexplode(vertex_pairs).alias("position", "step"),
    )

    start = F.col("step.start")
    end = F.col("step.end")
    projected = (
        *geometry.to_web_mercator(start.lat, start.lon),
        *geometry.to_web_mercator(end.lat, end.lon),
    )
    edges = segments.filter((F.col("position") == 0) | (start != end))
    return edges.select(
        *passthrough_columns,
        *bbox_columns,
        *[value.alias(name) for name, value in zip(_EDGE_COLUMNS, projected)],
    )


def points_to_edges(points: DataFrame) -> DataFrame:
    """Convert projected points to zero-length edges, with the same columns as ``shapes_to_edges``."""
    xy = point("x", "y")
    return points.withColumns(
        dict(
            zip(
                (*_OUTLINE_COLUMNS, *_EDGE_COLUMNS),
                (F.lit(False), *xy, F.lit(0.0), *xy, *xy),
            )
        )
    ).drop("x", "y")


def join_points_within_radius(
    sites: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Join each site to every point at most ``radius_m`` away.

    Returns the site's columns, the point's columns other than ``x`` and ``y``, and ``distance_m``.
    """
    cell_width = _cell_width(radius_m)
    point_cells = points.select(
        "*",
        *_cell_key_columns(point("x", "y"), F.lit(_PROXIMITY_LEVEL), F.lit(cell_width)),
    )
    point_cells = point_cells.withColumnsRenamed({"x": "_point_x", "y": "_point_y"})
    candidate_pairs = block_join(
        _with_neighbor_cells(sites, cell_width), point_cells, _CELL_KEYS
    )
    with_distance = candidate_pairs.withColumn(
        "distance_m",
        geometry.euclidean_distance(point("x", "y"), point("_point_x", "_point_y")),
    )
    return with_distance.filter(F.col("distance_m") <= radius_m).drop(
        *_CELL_KEYS, "_point_x", "_point_y"
    )


def join_shapes_within_radius(
    sites: DataFrame, edges: DataFrame, radius_m: float
) -> DataFrame:
    """Join each site to every shape within ``radius_m``. The distance is 0 for a site inside a polygon.

    ``edges`` comes from ``shapes_to_edges`` and must include a shape id. A site is joined only to nearby edges and
    those that may cross its eastward ray, never to a whole shape. Containment uses ray casting with the even-odd rule,
    so holes count as outside. Returns the site's columns, the shape's passthrough columns and ``distance_m``.
    """
    cell_width = _cell_width(radius_m)
    shape_columns = [
        column
        for column in edges.columns
        if column not in (*_EDGE_COLUMNS, *_OUTLINE_COLUMNS)
    ]
    ring_edges = _with_grid_level(
        edges.filter(F.col("is_area") & (F.col("start_y") != F.col("end_y"))),
        cell_width,
    )
    levels = ring_edges.agg(F.collect_set("_level")).first()[0]

    site_cells = _with_neighbor_cells(sites, cell_width).unionByName(
        _with_cell_per_level(sites, levels, cell_width)
    )
    edge_cells = _with_edge_cells(edges, cell_width).select(
        *shape_columns, *_EDGE_COLUMNS, *_CELL_KEYS
    )
    edge_cells = edge_cells.union(
        _with_ray_casting_cells(ring_edges, cell_width).select(
            *shape_columns, *_EDGE_COLUMNS, *_CELL_KEYS
        )
    )

    site_and_edge = (
        point("x", "y"),
        point("start_x", "start_y"),
        point("end_x", "end_y"),
    )
    is_proximity_level = F.col("_level") == _PROXIMITY_LEVEL
    # A cheap check against the edge's bounding box prunes most candidate pairs.
    is_near_bbox = geometry.distance_to_box(*site_and_edge) <= cell_width
    is_match = F.when(is_proximity_level, is_near_bbox).otherwise(
        geometry.crosses_eastward_ray(*site_and_edge)
    )
    matches = block_join(site_cells, edge_cells, _CELL_KEYS).filter(is_match)

    is_inside = F.count_if(~is_proximity_level) % 2 == 1
    distance = F.when(is_inside, 0.0).otherwise(
        F.min(F.when(is_proximity_level, geometry.distance_to_segment(*site_and_edge)))
    )
    with_distance = matches.groupBy(*sites.columns, *shape_columns).agg(
        distance.alias("distance_m")
    )
    return with_distance.filter(F.col("distance_m") <= radius_m)


def _cell_width(radius_m: float) -> float:
    """Return the cell width, padded by 1 m so that rounding at a border cannot drop a pair at exactly the radius."""
    if not radius_m >= 0:
        raise ValueError(f"The radius must not be negative, but is {radius_m}.")
    return max(radius_m, MIN_CELL_M) + 1.0


def _level_width(cell_width: float) -> Column:
    return F.pow(F.lit(LEVEL_RATIO), "_level") * cell_width


def _cell_key_columns(
    position: Point, level: Column, cell_width: Column
) -> list[Column]:
    values = level, F.floor(position.x / cell_width), F.floor(position.y / cell_width)
    return [value.alias(name) for name, value in zip(_CELL_KEYS, values)]


def explode_cell_range(
    start: Column, end: Column, cell_width: Column | float
) -> Column:
    """Generate one row per cell index between two coordinates along an axis, inclusive."""
    return F.explode(F.sequence(F.floor(start / cell_width), F.floor(end / cell_width)))


def _with_neighbor_cells(sites: DataFrame, cell_width: float) -> DataFrame:
    site_cells = sites.select(
        "*",
        *_cell_key_columns(point("x", "y"), F.lit(_PROXIMITY_LEVEL), F.lit(cell_width)),
    )
    for axis in ("_column", "_row"):
        site_cells = site_cells.withColumn(
            axis, F.explode(F.array(*[F.col(axis) + offset for offset in (-1, 0, 1)]))
        )
    return site_cells


def _with_edge_cells(edges: DataFrame, cell_width: float) -> DataFrame:
    """Assign cells per edge segment, so that a long diagonal covers the cells along it, not its whole bounding box."""
    start = point("start_x", "start_y")
    end = point("end_x", "end_y")
    num_segments = (
        F.floor(F.greatest(F.abs(end.x - start.x), F.abs(end.y - start.y)) / cell_width)
        + 1
    )
    segment_start = geometry.interpolate_point(
        start, end, (F.col("_piece") - 1) / num_segments
    )
    segment_end = geometry.interpolate_point(start, end, F.col("_piece") / num_segments)
    return (
        edges.withColumn("_piece", F.explode(F.sequence(F.lit(1), num_segments)))
        .withColumn(
            "_column", explode_cell_range(segment_start.x, segment_end.x, cell_width)
        )
        .withColumn(
            "_row", explode_cell_range(segment_start.y, segment_end.y, cell_width)
        )
        .withColumn("_level", F.lit(_PROXIMITY_LEVEL))
    )


def _with_grid_level(ring_edges: DataFrame, cell_width: float) -> DataFrame:
    scale_factor = F.greatest(
        F.col("extent") / (MAX_CELLS_ACROSS * cell_width), F.lit(1.0)
    )
    return ring_edges.withColumn(
        "_level", F.ceil(F.log(LEVEL_RATIO, scale_factor)).cast("int")
    )


def _with_cell_per_level(
    sites: DataFrame, levels: list[int], cell_width: float
) -> DataFrame:
    site_levels = sites.withColumn(
        "_level", F.explode(F.lit(sorted(levels)).cast("array<int>"))
    )
    return site_levels.select(
        *sites.columns,
        *_cell_key_columns(point("x", "y"), F.col("_level"), _level_width(cell_width)),
    )


def _with_ray_casting_cells(ring_edges: DataFrame, cell_width: float) -> DataFrame:
    """Assign each edge to the cells of its polygon's bounding box from which an eastward ray can intersect it."""
    max_x = F.greatest("start_x", "end_x")
    with_grid_column = ring_edges.withColumn(
        "_column", explode_cell_range(F.col("west"), max_x, _level_width(cell_width))
    )
    return with_grid_column.withColumn(
        "_row",
        explode_cell_range(F.col("start_y"), F.col("end_y"), _level_width(cell_width)),
    )

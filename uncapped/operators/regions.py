"""A POI index partitioned by region, so that radius queries for a few outlets read only nearby partitions.

Each feature is stored once, in the square region that contains its south-west corner. Region widths grow by factors
of four, and a feature uses the smallest that is several times its own width, so only adjacent regions need to be
searched for an outlet. Regions are hash-partitioned into a fixed number of buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.operators import spatial
from uncapped.operators.joins import lookup_join
from uncapped.operators.places import PoiIndex
from uncapped.sources.scratch import materialize, scratch_folder

MIN_REGION_WIDTH_M = 16_384.0
MIN_FEATURES_ACROSS_REGION = 4
NUM_REGION_BUCKETS = 64

_REGION_KEYS = ["_size", "_east", "_north"]


class RegionPartitionedMap:
    """A POI index written to shared scratch storage, partitioned by region bucket."""

    def __init__(self, poi_index: PoiIndex, folders: int = NUM_REGION_BUCKETS):
        self.place_map = poi_index
        self.folder = F.pmod(F.xxhash64(*_REGION_KEYS), F.lit(folders)).alias("folder")
        scale_factor = F.greatest(
            F.col("extent") * MIN_FEATURES_ACROSS_REGION / MIN_REGION_WIDTH_M,
            F.lit(1.0),
        )
        with_size = poi_index.pieces.withColumn(
            "_size", F.ceil(F.log(4.0, scale_factor))
        )
        region_indices = {
            "_east": F.floor(F.col("west") / _region_width()),
            "_north": F.floor(F.col("south") / _region_width()),
        }
        bucketed = with_size.withColumns(region_indices).select("*", self.folder)
        with scratch_folder(bucketed.sparkSession) as path:
            bucketed.hint("rebalance", "folder").write.parquet(
                path, partitionBy="folder"
            )
        self.pieces = bucketed.sparkSession.read.schema(bucketed.schema).parquet(path)
        self.sizes = with_size.agg(F.collect_set("_size")).first()[0]

    def pieces_near(self, outlets: DataFrame, radius_m: float) -> DataFrame:
        """Return the geometry rows of every region that may contain a feature within ``radius_m`` of an outlet."""
        upper_margin = radius_m + 1.0
        lower_margin = upper_margin + _region_width() / MIN_FEATURES_ACROSS_REGION
        sites = spatial.project_coordinates(outlets).withColumn(
            "_size", F.explode(F.lit(self.sizes).cast("array<long>"))
        )
        for name, axis in (("_east", F.col("x")), ("_north", F.col("y"))):
            sites = sites.withColumn(
                name,
                spatial.explode_cell_range(
                    axis - lower_margin, axis + upper_margin, _region_width()
                ),
            )
        regions = materialize(sites.select(*_REGION_KEYS).distinct())
        buckets = [
            bucket for (bucket,) in regions.select(self.folder).distinct().collect()
        ]
        pruned = self.pieces.filter(F.col("folder").isin(buckets))
        return lookup_join(
            pruned, regions, _REGION_KEYS, spread_by=["start_x", "start_y"]
        ).drop("folder", *_REGION_KEYS)

    def near(self, outlets: DataFrame, radius_m: float) -> PoiIndex:
        """Return a pruned index that gives these outlets the same counts as the full index, up to ``radius_m``."""
        pruned_index = self.place_map.restricted_to(
            materialize(self.pieces_near(outlets, radius_m))
        )
        return (
            pruned_index.with_crowds_apart() if self.place_map.crowds else pruned_index
        )


def _region_width() -> Column:
    return F.pow(F.lit(4.0), "_size") * MIN_REGION_WIDTH_M

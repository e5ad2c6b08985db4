"""Streaming counts of points of interest (POIs) near newly registered outlets."""

from pyspark.sql import DataFrame

from uncapped.operators.places import CATCHMENT_RADIUS_M, PoiIndex
from uncapped.operators.regions import RegionPartitionedMap
from uncapped.operators.screening import ValidationChain
from uncapped.session import run_concurrently
from uncapped.sources.batches import BatchTable
from uncapped.sources.lake import GOLD, QUARANTINE, Lake, tag_dataset
from uncapped.sources.scratch import materialize
from uncapped.sources.tables import COORDINATES
from uncapped.streaming.job import StreamJob
from uncapped.streaming.repeats import DuplicateTracker


class CatchmentStream(StreamJob):
    """Appends POI counts once per new outlet.

    Deduplication keeps each outlet's first complete row, even if its coordinates then fail validation. Later rows
    never update the location.
    """

    name = "poi_features_live"

    def __init__(
        self, lake: Lake, poi_index: PoiIndex, radius_m: int = CATCHMENT_RADIUS_M
    ):
        super().__init__(lake)
        self.regions = RegionPartitionedMap(poi_index)
        self.radius_m = radius_m
        self.repeats = DuplicateTracker(
            ["outlet_id"], required=["outlet_id", "latitude", "longitude"]
        )
        self.counts = BatchTable(lake.spark, lake.path(GOLD, self.name))
        self.quarantine = BatchTable(
            lake.spark, lake.path(QUARANTINE, "coordinates_live")
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return self.repeats.track(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated, duplicates = self.repeats.split(batch_df)
        validation = (
            ValidationChain.of(deduplicated).require_complete().require_position()
        )

        def write_poi_counts() -> None:
            outlets = materialize(validation.kept.drop("row_id"))
            nearby_pois = self.regions.near(outlets, self.radius_m)
            self.counts.append(
                nearby_pois.count_around(outlets, [self.radius_m]), batch_id
            )

        def write_quarantine() -> None:
            self.quarantine.append(
                tag_dataset(validation.rejected.unionByName(duplicates), COORDINATES),
                batch_id,
            )

        run_concurrently(self.lake.spark, [write_poi_counts, write_quarantine])

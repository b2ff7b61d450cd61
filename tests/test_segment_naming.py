"""Check that naming new segments does not recompute the segment assignments."""

from bidyard.ml.segment_model import SegmentModel
from bidyard.queries import segments
from bidyard.sources.tables import read_input


def test_each_listing_is_assigned_once_across_aggregations(spark, odd_dir, monkeypatch):
    row_counter = spark.sparkContext.accumulator(0)
    original_assign = SegmentModel.assign

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    def assign_and_count(model, listings):
        assigned_df = original_assign(model, listings)
        return assigned_df.mapInArrow(count_rows, assigned_df.schema)

    monkeypatch.setattr(SegmentModel, "assign", assign_and_count)
    profiles = segments.name_segments_from_profiles(spark, odd_dir).collect()
    assert (
        row_counter.value
        == sum(row.listing_count for row in profiles)
        == read_input(spark, odd_dir, "listings").count()
    )

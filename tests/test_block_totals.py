"""Tests for aggregating partial sums across point blocks."""

from dataclasses import replace

import numpy as np
import pytest

from bidyard.ml import points
from bidyard.ml.kernels import moments
from tests.support import rows_scanned
from tests.test_segment_models import make_2d_point_set


def test_partial_sums_are_shuffled_only_above_collect_limit(spark, monkeypatch):
    point_set = make_2d_point_set(spark, np.random.default_rng(0).normal(size=(200, 2)))
    stage_counts = []
    for collect_limit in (8, 0):
        monkeypatch.setattr(points, "_MOST_TOTALS_COLLECTED", collect_limit)
        with point_set.cached_blocks() as blocks:
            with_empty_partitions = replace(
                blocks, table=blocks.table.repartition(12).checkpoint()
            )
            with rows_scanned(spark) as input_counts:
                total = with_empty_partitions.total(
                    lambda block: moments(block).sum(axis=1)
                )
        assert total == pytest.approx([0, 0, 200, 400], abs=1e-9)
        stage_counts.append(len(input_counts))
    assert stage_counts[0] == 1 < stage_counts[1]

"""Check the segment models against brute-force clustering of the same feature matrix."""

import numpy as np
import pandas as pd
import pytest

from bidyard.errors import MissingInputError, ModelError
from bidyard.functions.segments import SEGMENT_DEFINITIONS, SEGMENT_NAMES
from bidyard.jobs import layout
from bidyard.ml.points import PointSet
from bidyard.ml.segment_model import SegmentModel
from bidyard.plans.feature_catalog import SEGMENT_FEATURES
from bidyard.plans.matrices import FeatureSet, Scaler, build_segment_features
from bidyard.queries import segments
from bidyard.runtime import create_local_dataframe
from bidyard.sources.tables import resolve_data_path, read_input
from tests import brute_force
from tests.support import (
    REFERENCE_SQL,
    to_pandas_by_listing,
    read_published_json,
    run_sql,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def points(data_dir):
    return to_pandas_by_listing(
        run_sql(REFERENCE_SQL["segment_matrix"], data_dir)
    ).to_numpy()


def make_2d_point_set(spark, coordinates):
    rows = [(f"L{i}", float(x), float(y)) for i, (x, y) in enumerate(coordinates)]
    return PointSet.of(
        FeatureSet.from_table(
            create_local_dataframe(
                spark, rows, "listing_id string, x double, y double"
            ),
            "xy",
        )
    )


def test_kmeans_segments_converge_with_low_inertia(spark, data_dir, points, tmp_path):
    result = to_pandas_by_listing(
        segments.segment_listings(spark, data_dir, str(tmp_path))
    )
    labels = result.segment_kmeans.to_numpy()
    distances = brute_force.pairwise_distances(
        points, np.array([points[labels == k].mean(axis=0) for k in range(5)])
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), labels], abs=0.02
    )
    assert brute_force.within_cluster_sum_of_squares(
        points, labels
    ) <= 1.05 * brute_force.lowest_inertia(points, 5, 20)
    assert result.segment_label.equals(result.segment_kmeans.map(SEGMENT_NAMES))

    saved_model = SegmentModel.load(spark, f"{tmp_path}/{layout.SEGMENT_MODEL}")
    reassigned = saved_model.assign(
        build_segment_features(read_input(spark, data_dir, "listings"))
    )
    assert to_pandas_by_listing(
        reassigned.select("listing_id", "segment_kmeans")
    ).segment_kmeans.equals(result.segment_kmeans)

    assert [
        trial["k"]
        for trial in read_published_json(spark, tmp_path / layout.SEGMENT_COUNT_TRIALS)
    ] == list(range(2, 9))
    (comparison,) = read_published_json(spark, tmp_path / layout.SEGMENT_COMPARISON)
    assert comparison["methods"][0]["silhouette"] == pytest.approx(
        brute_force.silhouette(points, labels), abs=1e-6
    )
    assert comparison["davies_bouldin"] > 0
    profiles = spark.read.csv(
        resolve_data_path(spark, f"{tmp_path}/{layout.SEGMENT_PROFILES}", "profiles"),
        header=True,
    ).collect()
    assert [int(row.listing_count) for row in profiles] == np.bincount(labels).tolist()


def test_each_trial_reports_its_own_inertia_and_silhouette(spark, data_dir, points):
    trials = segments.select_segment_count(spark, data_dir).collect()
    assert [len(trial.centres) for trial in trials] == list(range(2, 9))
    for trial in trials:
        distances = brute_force.pairwise_distances(points, np.array(trial.centres))
        assert trial.inertia == pytest.approx((distances.min(axis=1) ** 2).sum())
        assert trial.inertia <= 1.08 * brute_force.lowest_inertia(points, trial.k, 10)
        assert trial.silhouette == pytest.approx(
            brute_force.silhouette(points, distances.argmin(axis=1)), abs=1e-6
        )
    assert [trial for trial in trials if trial.is_best] == [
        max(trials, key=lambda trial: trial.silhouette)
    ]


def test_hierarchical_segments_are_nested_with_inertia_close_to_kmeans(
    spark, data_dir, points
):
    result = to_pandas_by_listing(segments.hierarchical_segments(spark, data_dir))
    for level in (2, 3, 4, 5):
        assert set(result[f"level_{level}"]) == set(range(level))
    for level in (3, 4, 5):
        assert (
            result.groupby(f"level_{level}")[f"level_{level - 1}"].nunique() == 1
        ).all()
    inertia = brute_force.within_cluster_sum_of_squares(
        points, result.level_5.to_numpy()
    )
    assert inertia <= 1.15 * brute_force.lowest_inertia(points, 5, 20)


def test_refit_matches_reference_lloyd_kmeans(spark, data_dir, points, tmp_path):
    saved = (
        run_sql("FROM segment_model", data_dir)
        .to_pandas()
        .set_index("feature")
        .filter(like="centre_")
    )
    centres, labels, iterations = brute_force.run_lloyd_kmeans(
        points, saved.reindex(SEGMENT_FEATURES).fillna(0).to_numpy().T
    )
    result = segments.refit_saved_segments(spark, data_dir, str(tmp_path)).toPandas()
    assert result.centre.to_numpy() == pytest.approx(centres.ravel(), abs=1e-9)
    assert (
        result.groupby("segment_kmeans").listing_count.first().tolist()
        == np.bincount(labels, minlength=5).tolist()
    )
    assert set(result["rounds"]) == {iterations}
    assert SegmentModel.load(
        spark, f"{tmp_path}/{layout.SEGMENT_MODEL}"
    ).centres == pytest.approx(centres, abs=1e-9)


def test_principal_components_match_svd(spark, data_dir, points):
    result = to_pandas_by_listing(segments.project_two_components(spark, data_dir))
    _, sigma, components = np.linalg.svd(points, full_matrices=False)
    for i, component in enumerate(components[:2]):
        sign_corrected = component * np.sign(component[np.abs(component).argmax()])
        assert result[f"pc{i + 1}"].to_numpy() == pytest.approx(
            points @ sign_corrected, abs=1e-8
        )
        assert result[f"explained_{i + 1}"].to_numpy() == pytest.approx(
            sigma[i] ** 2 / (sigma**2).sum()
        )


def test_segment_map_counts_listings_per_grid_cell(spark, odd_dir):
    binned = (
        to_pandas_by_listing(segments.project_two_components(spark, odd_dir))[
            ["pc1", "pc2"]
        ]
        // 0.25
        * 0.25
        + 0.125
    )
    binned["segment"] = to_pandas_by_listing(
        run_sql(REFERENCE_SQL["assign_saved_segments"], odd_dir)
    ).segment_kmeans
    cells = segments.segment_map_cells(spark, odd_dir).collect()
    assert {
        (c.pc1, c.pc2, c.segment_kmeans): c.listing_count for c in cells
    } == binned.value_counts().to_dict()


def test_silhouette_is_exact_for_small_datasets(spark, data_dir, points):
    labels = to_pandas_by_listing(
        run_sql(REFERENCE_SQL["assign_saved_segments"], data_dir)
    ).segment_kmeans.to_numpy()
    expected = pytest.approx(brute_force.silhouette(points, labels), abs=1e-7)
    assert tuple(segments.segment_silhouette(spark, data_dir).first()) == (
        len(points),
        len(set(labels)),
        expected,
    )


def test_each_initialisation_is_distinct_and_matches_reference_lloyd_kmeans(
    spark, sample_dir, tmp_path
):
    points = to_pandas_by_listing(
        run_sql(REFERENCE_SQL["segment_matrix"], sample_dir)
    ).to_numpy()
    runs = segments.compare_segment_starts(spark, sample_dir, str(tmp_path)).collect()
    assert [run.start_no for run in runs] == list(range(1, 21))
    assert len({str(run.first_centres) for run in runs}) == 20
    for run in runs:
        centres, _, iterations = brute_force.run_lloyd_kmeans(
            points, np.array(run.first_centres)
        )
        distances = brute_force.pairwise_distances(points, centres)
        assert (
            np.array(run.centres) == pytest.approx(centres, abs=1e-9)
            and run.rounds == iterations
        )
        assert run.sizes == np.bincount(distances.argmin(axis=1)).tolist()
        assert run.inertia == pytest.approx((distances.min(axis=1) ** 2).sum())
    (best_run,) = [run for run in runs if run.is_best]
    assert best_run == min(runs, key=lambda run: run.inertia)
    saved_model = SegmentModel.load(spark, f"{tmp_path}/{layout.SEGMENT_MODEL}")
    assert sorted(saved_model.centres.tolist()) == sorted(best_run.centres)


def test_centres_are_numbered_by_matching_segment_definition():
    prototypes = (
        pd.DataFrame(
            [segment.traits for segment in SEGMENT_DEFINITIONS],
            columns=SEGMENT_FEATURES,
        )
        .fillna(0)
        .to_numpy()
    )
    scaler = Scaler(
        dict.fromkeys(SEGMENT_FEATURES, 0.0), dict.fromkeys(SEGMENT_FEATURES, 1.0)
    )
    assert (
        SegmentModel(scaler, prototypes[[3, 0, 4, 2, 1]]).numbered_by_kind().centres
        == prototypes
    ).all()


def test_new_segment_names_match_their_profiles(spark, sample_dir):
    profiles = (
        segments.name_segments_from_profiles(spark, sample_dir)
        .toPandas()
        .set_index("segment_name")
    )
    assert (
        set(profiles.index) == set(SEGMENT_NAMES.values())
        and profiles.strategy.is_unique
    )
    assert profiles.avg_age_years.idxmax() == "Aging Low-Engagement"
    assert profiles.avg_engagement.idxmax() == "Hot Fast-Moving Deals"


def test_method_with_highest_silhouette_is_flagged_best(spark, odd_dir):
    methods = segments.compare_segment_methods(spark, odd_dir).collect()
    assert [row.method for row in methods] == ["kmeans", "hierarchical"]
    assert [row for row in methods if row.is_best] == [
        max(methods, key=lambda row: row.silhouette)
    ]


def test_missing_model_and_empty_listings_raise_descriptive_errors(
    spark, empty_dir, tmp_path
):
    with pytest.raises(MissingInputError, match="saved segment model"):
        segments.assign_saved_segments(spark, str(tmp_path))
    with pytest.raises(ModelError, match="no listings"):
        segments.segment_listings(spark, empty_dir)

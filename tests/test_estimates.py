"""Tests that approximations, samples and splits stay within their documented error bounds."""

import numpy as np
import pytest

from bidyard.queries import exploration, features, segments
from tests.support import REFERENCE_SQL, to_pandas_by_listing, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def listings(data_dir):
    sql = "SELECT *, year(list_date) || 'Q' || quarter(list_date) AS list_period FROM listings"
    return to_pandas_by_listing(run_sql(sql, data_dir))


def test_approx_quantiles_are_within_rank_error(spark, data_dir, listings):
    peer_prices = listings.groupby(["category", "condition"]).asking_price
    actual = exploration.approx_price_quantiles(spark, data_dir).collect()
    assert len(actual) == peer_prices.ngroups
    for category, condition, size, *estimates in actual:
        prices = peer_prices.get_group((category, condition))
        assert size == len(prices) and estimates == sorted(estimates)
        for fraction, estimate in zip(
            (0.005, 0.25, 0.5, 0.75, 0.995), estimates, strict=True
        ):
            assert (prices < estimate).sum() <= (fraction + 0.001) * size + 1
            assert (prices <= estimate).sum() >= (fraction - 0.001) * size - 1


def test_approx_labels_are_consistent_with_approx_median(spark, data_dir, listings):
    actual = to_pandas_by_listing(exploration.approx_price_labels(spark, data_dir))
    assert actual.peer_median.isna().equals(listings.condition.isna())
    for _, peers in actual.groupby([listings.category, listings.condition]):
        (median,) = peers.peer_median.unique()
        assert (
            max(
                (peers.asking_price < median).sum(), (peers.asking_price > median).sum()
            )
            <= 0.501 * len(peers) + 1
        )
    ratio = actual.asking_price / actual.peer_median.replace(0, np.nan)
    labels = np.select(
        [ratio <= 0.8, ratio <= 1.2, ratio > 1.2],
        ["underpriced", "fair_priced", "overpriced"],
        "none",
    )
    assert (actual.price_label.fillna("none") == labels).all()


def test_distinct_counts_are_within_five_percent(spark, data_dir, listings):
    listings = listings.assign(all="all")
    actual = exploration.approx_distinct_counts(spark, data_dir).collect()
    assert (
        len(actual)
        == listings[["all", "category", "region", "list_period"]].nunique().sum()
    )
    for dimension, name, size, seller_count, make_count in actual:
        group = listings[listings[dimension] == name]
        assert size == len(group)
        for estimate, exact in (
            (seller_count, group.seller_id.nunique()),
            (make_count, group.make.nunique()),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact) and (
                estimate == 0
            ) == (exact == 0)


def test_stratified_split_preserves_class_proportions(spark, data_dir):
    actual = to_pandas_by_listing(features.stratified_split(spark, data_dir))
    labelled = to_pandas_by_listing(run_sql(REFERENCE_SQL["price_labels"], data_dir))
    assert (actual.price_label_enc == labelled.price_label_enc.fillna(1)).all()
    for _, splits in actual.groupby("price_label_enc").split:
        for split, fraction in (("train", 0.7), ("validation", 0.15), ("test", 0.15)):
            assert abs((splits == split).sum() - fraction * len(splits)) <= 1


def test_sampled_listings_match_source_rows(spark, data_dir, listings):
    sample = to_pandas_by_listing(features.sample_listings(spark, data_dir, size=100))
    assert len(sample) == 100 and sample.equals(
        listings.loc[sample.index, sample.columns]
    )


def test_segment_density_matches_kde_of_clipped_prices(spark, data_dir, listings):
    actual = segments.segment_price_density(spark, data_dir).toPandas()
    assignments = to_pandas_by_listing(
        run_sql(REFERENCE_SQL["assign_saved_segments"], data_dir)
    ).segment_kmeans
    for segment, prices in listings.asking_price.groupby(assignments):
        values = prices.clip(upper=prices.quantile(0.99)).to_numpy()
        curve = actual[actual.segment_kmeans == segment]
        assert len(curve) == (1000 if np.ptp(values) else 0)
        if len(curve):
            bandwidth = values.std(ddof=1) * len(values) ** -0.2
            kernels = np.exp(
                -(((curve.price.to_numpy()[:, None] - values) / bandwidth) ** 2) / 2
            )
            expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
            assert curve.density.to_numpy() == pytest.approx(
                expected, abs=1e-3 * expected.max()
            )

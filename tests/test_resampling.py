"""Test that resampling matches the expected distributions and is independent of input partitioning."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from feedgauge.experiments import resampling
from tests.builders import units
from tests.compare import assert_rows, collect_rows


def random_counts(seed, size, rate=0.2):
    rng = np.random.default_rng(seed)
    views = rng.geometric(0.1, size)
    return list(zip(rng.binomial(views, rate).tolist(), views.tolist()))


def reference_bootstrap(counts, seed):
    """Return bootstrap replicates of (likes, views) using an independent Poisson weight per unit."""
    return np.random.default_rng(seed).poisson(1, (20_000, len(counts))) @ np.array(
        counts
    )


def ks_distance(sample_a, sample_b):
    points = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(np.sort(values), points, side="right") / len(values)
        for values in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: resampling.sample_per_group(df, 20, seed, replicates=3),
        lambda df, seed: resampling.aa_pvalues(
            df, "ctr", (0, 1), replicates=30, n=20, seed=seed
        ),
        lambda df, seed: resampling.poisson_bootstrap(df, replicates=30, seed=seed),
    ],
    ids=["sample", "subsamples", "bootstrap"],
)
def test_resampling_depends_on_seed_but_not_partitioning(spark, draw):
    units_df = units(spark, {0: random_counts(0, 100), 1: random_counts(1, 100)})
    baseline_rows = collect_rows(draw(units_df, 7))
    assert_rows(draw(units_df.repartition(11), 7), baseline_rows)
    assert collect_rows(draw(units_df, -8)) != baseline_rows


def test_samples_have_exact_size_and_are_uniform_within_group(spark):
    units_df = units(
        spark, {0: random_counts(0, 4000), 1: [(0, 0)] * 3, None: [(1, 1)]}
    )
    sample = resampling.sample_per_group(units_df).toPandas()
    assert sample.groupby("exp_group", dropna=False).user_id.nunique().to_dict() == {
        0: 500,
        1: 3,
    }
    assert ks_distance(sample.user_id[sample.exp_group == 0], np.arange(4000)) < 0.08


def test_units_are_sampled_uniformly_across_replicates(spark):
    samples = resampling.sample_per_group(
        units(spark, {0: random_counts(0, 10)}), n=3, replicates=1000
    ).toPandas()
    assert (samples.groupby("replicate").user_id.nunique() == 3).all()
    assert samples.user_id.value_counts().between(240, 360).sum() == 10


def test_subsamples_are_drawn_uniformly_without_replacement(spark):
    # Use distinct powers of two so that each sum identifies the sampled units.
    values = [1, 2, 4, 8, 16]
    units_df = units(
        spark,
        {
            0: [*((value, 1) for value in values), (9, 0)],
            1: [(value, 1) for value in values],
        },
    )
    aa_results = resampling.aa_pvalues(units_df, "ctr", (0, 1)).toPandas()
    pair_counts = Counter(zip(2 * aa_results.mean_a, 2 * aa_results.mean_b))
    subset_sums = [sum(subset) for subset in combinations(values, 2)]
    assert set(pair_counts) == {(a, b) for a in subset_sums for b in subset_sums}
    assert all(abs(count - 100) < 45 for count in pair_counts.values())


def test_subsamples_match_with_and_without_broadcast(spark, monkeypatch):
    units_df = units(spark, {0: random_counts(0, 100), 1: random_counts(1, 100)})
    broadcast_rows = collect_rows(
        resampling.aa_pvalues(units_df, "ctr", (0, 1), replicates=30)
    )
    monkeypatch.setattr(resampling, "_BROADCAST_UNITS", 0)
    assert_rows(
        resampling.aa_pvalues(units_df, "ctr", (0, 1), replicates=30), broadcast_rows
    )


@pytest.mark.parametrize(
    ("other_rate", "least", "most"), [(0.2, 4, 6), (0.25, 90, 100)]
)
def test_false_positive_rate_distinguishes_biased_and_unbiased_splits(
    spark, other_rate, least, most
):
    units_df = units(
        spark, {2: random_counts(2, 40_000), 3: random_counts(3, 40_000, other_rate)}
    )
    *sizes, percent = resampling.compute_false_positive_rate(
        resampling.aa_pvalues(units_df, "ctr", (2, 3))
    ).first()
    assert sizes == [40_000, 40_000, 500, 500, 10_000]
    assert least <= percent <= most


def test_aggregated_bootstrap_matches_per_unit_weighting(spark):
    counts = [*random_counts(4, 300), (0, 0), (3, 0), (200, 3000)]
    replicates = resampling.poisson_bootstrap(
        units(spark, {-1: counts, None: [(1, 1)]})
    ).toPandas()
    likes, views = reference_bootstrap(counts, 0).T
    assert sorted(replicates.replicate) == list(range(2000))
    for column, expected in {
        "weighted_likes": likes,
        "weighted_views": views,
        "ratio": likes / views,
    }.items():
        assert ks_distance(replicates[column], expected) < 0.045


def test_lift_interval_matches_reference_bootstrap(spark):
    control = random_counts(5, 200)
    treatment = random_counts(6, 200, 0.21)
    units_df = units(spark, {0: control, 1: treatment, 2: [(1, 0)]})
    lift, no_views_lift = (
        resampling.bootstrap_lift(units_df, [(0, 1), (0, 2)])
        .orderBy("group_b")
        .collect()
    )
    ref_lifts = np.divide(*reference_bootstrap(treatment, 1).T) - np.divide(
        *reference_bootstrap(control, 2).T
    )
    assert lift.ctr_diff == pytest.approx(
        np.divide(*np.sum(treatment, 0)) - np.divide(*np.sum(control, 0))
    )
    assert (
        0.013 < (ref_lifts < lift.ci_low).mean() < 0.04
        and 0.013 < (ref_lifts > lift.ci_high).mean() < 0.04
    )
    assert lift.share_positive == pytest.approx((ref_lifts > 0).mean(), abs=0.04)
    assert no_views_lift[2:] == (None, None, None, None)

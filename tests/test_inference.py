"""Check group assignment, metrics and statistical tests against known values."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedgauge.experiments import design, inference
from feedgauge.experiments.pairs import expand_by_pair
from feedgauge.experiments.priors import fit_smoothing_weight
from feedgauge.experiments.units import compute_group_ratio, linearize, smoothed_ctr
from feedgauge.functions.distributions import student_two_sided_p_value
from feedgauge.plans import experiments
from tests.builders import frame, units
from tests.compare import assert_rows, md5_group, collect_rows

CONTROL = [(1, 10), (2, 10), (6, 20), (1, 10)]
TREATMENT = [(3, 10), (8, 20), (2, 4), (9, 30), (10, 16)]
PAIRS = [(0, 1)]
STATISTICS = ("t_stat", "dof", "p_value")


@pytest.fixture
def example(spark):
    return units(spark, {0: CONTROL, 1: TREATMENT})


def test_default_group_assignment_matches_known_values(spark):
    assert_rows(
        design.assign_groups(spark.range(10), "id"),
        enumerate([0, 2, 3, 1, 1, 3, 2, 4, 3, 1]),
    )


@pytest.mark.parametrize("n_groups", [1, 7, 2**31 - 1])
def test_group_assignment_uses_full_md5_digest(spark, n_groups):
    ids = [*range(-50, 50), 2**63 - 1, -(2**63)]
    assigned_df = design.assign_groups(
        frame(spark, zip(ids), "user_id long"), salt="sél", n_groups=n_groups
    )
    assert_rows(assigned_df, [(user, md5_group(user, "sél", n_groups)) for user in ids])


def test_t_distribution_matches_closed_forms(spark):
    cases = [(1, 1, 0.5), (-2, 2, 1 - 2 / math.sqrt(6)), (0, 5, 1.0), (None, 5, None)]
    cases += [
        (t, dof, math.erfc(t / math.sqrt(2)))
        for t in (1e-4, 0.9, 1.1, 1.96)
        for dof in (1e8, 2e9)
    ]
    df = frame(spark, cases, "t double, dof double")
    assert_rows(
        df.withColumn("p", student_two_sided_p_value(col("t"), col("dof"))),
        cases,
        tolerance=1e-7,
    )


def test_t_tests_match_worked_example(example):
    for result_df, expected in [
        (inference.student_ttest(example, "ctr", PAIRS), (-3.042903, 7, 0.018770)),
        (inference.welch_ttest(example, "ctr", PAIRS), (-3.183573, 6.908508, 0.015687)),
        (
            inference.welch_ttest(example, "ctr", [(1, 0)]),
            (3.183573, 6.908508, 0.015687),
        ),
        (
            inference.welch_ttest(smoothed_ctr(example), "smoothed_ctr", PAIRS),
            (-3.915636, 6.884828, 0.005974),
        ),
    ]:
        assert_rows(result_df.select(*STATISTICS), [expected], tolerance=1e-6)


def test_linearization_does_not_always_improve_sensitivity(example):
    linearized_df = linearize(
        expand_by_pair(example, PAIRS), compute_group_ratio(example)
    )
    assert_rows(
        linearized_df.select("linearized_likes"), zip([-1, 0, 2, -1, 1, 4, 1.2, 3, 6.8])
    )
    comparison_df = inference.compare_sensitivity(
        linearized_df, "ctr", "linearized_likes"
    )
    expected = (-2.511059, 6.607028, 0.042281, 0.015687, False)
    assert_rows(
        comparison_df.select(*STATISTICS, "p_value_ctr", "improved"),
        [expected],
        tolerance=1e-6,
    )


def test_zero_smoothing_returns_raw_ctr(example):
    assert smoothed_ctr(example, alpha=0).where("smoothed_ctr = ctr").count() == 9


def test_welch_ttest_returns_nulls_for_degenerate_groups(spark):
    degenerate_df = units(
        spark, {0: [(1, 10)] * 41, 1: [(1, 3)] * 29, 2: [(1, 2), (5, 0)]}
    ).repartition(7)
    result_df = inference.welch_ttest(degenerate_df, "ctr", [(0, 1), (0, 2), (0, 9)])
    assert_rows(
        result_df.select("n_b", *STATISTICS),
        [(n, None, None, None) for n in (29, 1, 0)],
    )


def test_rank_sum_u_statistic_counts_ties_as_half(example):
    expected_u = sum(
        (a * d > c * b) + (a * d == c * b) / 2 for a, b in CONTROL for c, d in TREATMENT
    )
    assert_rows(
        inference.rank_sum_test(example, "ctr", PAIRS).select("n_a", "n_b", "u_stat"),
        [(4, 5, expected_u)],
    )


def test_adjusted_p_values_are_monotone_and_equal_for_ties(spark):
    expected = [
        (0.01, 0.025),
        (0.01, 0.025),
        (0.039, 0.05),
        (0.04, 0.05),
        (0.9, 0.9),
        (None, None),
    ]
    assert_rows(
        inference.adjust_p_values(frame(spark, expected, "p_value double")), expected
    )


def log_likelihood(counts, rate, alpha):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    a, b = alpha * rate, alpha * (1 - rate)
    return math.fsum(
        log_beta(likes + a, views - likes + b) - log_beta(a, b)
        for likes, views in counts
    )


def test_fitted_smoothing_weight_is_no_worse_than_grid_search(spark, data_dir):
    homogeneous = [(5, 10)] * 9
    polarized = [(0, 40), (40, 40)] * 5
    uninformative = [(0, 3), (4, 1)]
    edge_cases_df = units(spark, {10: homogeneous, 11: polarized, 12: uninformative})
    df = experiments.experiment_units(spark, data_dir).unionByName(edge_cases_df)
    valid_counts = defaultdict(list)
    for group, likes, views in collect_rows(
        df.where("likes <= views AND views > 0"), "exp_group", "likes", "views"
    ):
        valid_counts[group].append((likes, views))
    fits = collect_rows(fit_smoothing_weight(df))
    assert {fit[0] for fit in fits} - {-1} == {0, 1, 2, 3, 4, 10, 11}
    for group, size, rate, alpha, fitted_loglik in fits:
        grid_loglik = max(
            log_likelihood(valid_counts[group], rate, weight)
            for weight in np.geomspace(0.1, 1000, 300)
        )
        assert size == len(valid_counts[group]) and 0.1 <= alpha <= 1000
        assert fitted_loglik == pytest.approx(
            log_likelihood(valid_counts[group], rate, alpha), rel=1e-9
        )
        assert fitted_loglik >= grid_loglik - 1e-9 * abs(grid_loglik)

"""DuckDB SQL reference queries for the ``experiments`` plans that do not use random sampling."""

from feedgauge.plans.shared_sql import (
    CTR,
    UNPIVOT_DIMENSIONS,
    LIKES,
    LOGS,
    MESSAGES,
    VIEWS,
)

_METRICS = f"{LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr"
_PAIR_KEY = "group_a, group_b"

EXPERIMENT_INPUT_CTES = f"""
WITH {LOGS},
aa_week AS (FROM feed WHERE event_date BETWEEN '2023-05-24' AND '2023-05-30'),
test_week AS (FROM feed WHERE event_date BETWEEN '2023-05-31' AND '2023-06-06'),
units AS (SELECT exp_group, user_id, {_METRICS} FROM test_week GROUP BY ALL),
pairs({_PAIR_KEY}) AS (VALUES (0, 3), (1, 2)),
sides AS (SELECT *, unnest([{_PAIR_KEY}]) AS exp_group, unnest([true, false]) AS is_a FROM pairs),
lifetime AS (SELECT exp_group AS group_a, {CTR} AS control_ctr FROM feed GROUP BY ALL),
smoothed AS (
    SELECT *, sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS group_ctr,
           (likes + 5 * group_ctr) / (views + 5) AS smoothed_ctr
    FROM units WHERE exp_group IS NOT NULL WINDOW own AS (PARTITION BY exp_group)
),
paired AS (
    SELECT *, likes - control_ctr * views AS linearized_likes
    FROM sides LEFT JOIN smoothed USING (exp_group) LEFT JOIN lifetime USING (group_a)
),
arms AS (
    SELECT *, unnest(['control', 'treatment']) AS arm, unnest([control_group, treatment_group]) AS exp_group
    FROM experiment_plans
),
plan_units AS (
    SELECT experiment_id, arm, user_id, {_METRICS} FROM arms JOIN feed USING (exp_group)
    WHERE event_date >= start_date AND (end_date IS NULL OR event_date <= end_date) GROUP BY ALL
)
"""


def _integral_sql(integrand: str) -> str:
    """Build SQL that integrates ``integrand`` over ``s`` from 0 to 1 using Simpson's rule."""
    values = f"[{integrand} FOR s IN [i / 2000 FOR i IN range(2001)]]"
    return f"list_dot_product({values}, [if(i % 2000 = 0, 1, 2 + i % 2 * 2) / 6000 FOR i IN range(2001)])"


def _normal_p_value_sql(z: str) -> str:
    tail_integral = _integral_sql(f"exp(-pow(abs(coalesce({z}, 0)) + 12 * s, 2) / 2)")
    return f"if({z} IS NULL, NULL, 24 * {tail_integral} / sqrt(2 * pi()))"


def _md5_modulo_sql(expr: str, modulus: str) -> str:
    hash_halves = [
        f"('0x' || substr(md5({expr}), {start}, 16))::UBIGINT::UHUGEINT"
        for start in (1, 17)
    ]
    return f"((({hash_halves[0]} << 64::UHUGEINT) + {hash_halves[1]}) % {modulus}::UHUGEINT)::INT"


def _ttest_sql(keys: str, metric: str, relation: str, pooled: bool = False) -> str:
    """Build SQL for a t-test on ``metric``, split by ``is_a``: Student's if ``pooled``, otherwise Welch's."""
    se_squared = "var_a / n_a + var_b / n_b"
    dof = f"pow({se_squared}, 2) / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1))"
    if pooled:
        dof = "(n_a + n_b - 2)::DOUBLE"
        se_squared = (
            f"((n_a - 1) * var_a + (n_b - 1) * var_b) / {dof} * (1 / n_a + 1 / n_b)"
        )
    # With t = sqrt(dof) * tan(angle), the density of the angle is proportional to cos(angle)^(dof - 1).
    tail_integral = _integral_sql(
        "coalesce(2 * s * width * pow(abs(cos(angle + width * (1 - s * s))), dof - 1), 0)"
    )
    return f"""
    SELECT {keys}, n_a, n_b, mean_a, mean_b, t_stat, dof,
           2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * {tail_integral} AS p_value
    FROM (
        SELECT {keys}, count(a) AS n_a, count(b) AS n_b, avg(a) AS mean_a, avg(b) AS mean_b,
               var_samp(a) AS var_a, var_samp(b) AS var_b,
               least(n_a, n_b) >= 2 AND (min(a) < max(a) OR min(b) < max(b)) AS testable,
               if(testable, (mean_a - mean_b) / sqrt({se_squared}), NULL) AS t_stat, if(testable, {dof}, NULL) AS dof,
               atan(abs(t_stat) / sqrt(dof)) AS angle, least(pi() / 2 - angle, 12 / sqrt(dof)) AS width
        FROM (SELECT {keys}, if(is_a, {metric}, NULL) AS a, if(NOT is_a, {metric}, NULL) AS b FROM {relation})
        GROUP BY {keys}
    )
    """


def _sensitivity_sql(metric: str) -> str:
    return f"""
    SELECT tested.*, raw.p_value AS p_value_ctr, tested.p_value <= raw.p_value AS improved
    FROM ({_ttest_sql(_PAIR_KEY, metric, "paired")}) tested JOIN ({_ttest_sql(_PAIR_KEY, "ctr", "paired")}) raw USING ({_PAIR_KEY})
    """


ASSIGN_GROUPS = f"""
WITH {LOGS}
SELECT user_id, {_md5_modulo_sql("user_id || '-exp_mess_1'", "5")} AS assigned_group
FROM (SELECT DISTINCT user_id FROM logs)
"""

SPLIT_INDEPENDENCE = f"""
WITH {LOGS},
assigned AS (
    SELECT experiment_id, user_id, {_md5_modulo_sql("user_id || '-' || salt", "n_groups")} AS part
    FROM (SELECT DISTINCT user_id FROM logs) JOIN experiment_plans ON n_groups >= 2
),
margins AS (
    SELECT experiment_id, part, count(*) AS size, sum(count(*)) OVER (PARTITION BY experiment_id) AS users
    FROM assigned GROUP BY experiment_id, part
),
expectations AS (
    SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, a.part AS part_a, b.part AS part_b,
           a.users::BIGINT AS users, a.size * b.size / a.users AS expected
    FROM margins a JOIN margins b ON a.experiment_id < b.experiment_id
),
observations AS (
    SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, a.part AS part_a, b.part AS part_b,
           count(*) AS observed
    FROM assigned a JOIN assigned b USING (user_id) GROUP BY ALL
)
SELECT experiment_a, experiment_b, users, sum(pow(coalesce(observed, 0) - expected, 2) / expected) AS chi_square,
       (count(DISTINCT part_a) - 1) * (count(DISTINCT part_b) - 1) AS dof,
       sqrt(chi_square / users / nullif(least(count(DISTINCT part_a), count(DISTINCT part_b)) - 1, 0))
           AS cramers_v
FROM expectations LEFT JOIN observations USING (experiment_a, experiment_b, part_a, part_b) GROUP BY 1, 2, 3
"""

EXPERIMENT_SAMPLE_SIZE = f"""
{EXPERIMENT_INPUT_CTES},
moments AS (
    SELECT unnest(['likes', 'views', 'ctr']) AS metric, unnest([count(likes), count(views), count(ctr)]) AS users,
           unnest([avg(likes), avg(views), avg(ctr)]) AS metric_mean,
           unnest([var_samp(likes), var_samp(views), var_samp(ctr)]) AS metric_variance
    FROM (SELECT {_METRICS} FROM aa_week GROUP BY user_id)
)
SELECT *, 2 * pow(1.959964 + 0.841621, 2) * metric_variance / pow(nullif(metric_mean, 0) * lift_pct / 100, 2)
              AS users_needed
FROM (SELECT metric, unnest([1, 2, 5, 10]) AS lift_pct, * EXCLUDE metric FROM moments)
"""

STUDENT_TTEST_PAIRS = f"""
{EXPERIMENT_INPUT_CTES},
all_pairs AS (SELECT range::INT AS group_a, unnest(range(range + 1, 5))::INT AS group_b FROM range(5)),
compared AS (
    SELECT *, exp_group = group_a AS is_a
    FROM all_pairs LEFT JOIN (SELECT exp_group, user_id, {_METRICS} FROM aa_week GROUP BY ALL)
      ON exp_group IN ({_PAIR_KEY})
)
{_ttest_sql(_PAIR_KEY, "ctr", "compared", pooled=True)}
"""

EXPERIMENT_UNITS = f"{EXPERIMENT_INPUT_CTES} FROM units"

GROUP_SIZES = f"""
{EXPERIMENT_INPUT_CTES}
SELECT exp_group, count(COLUMNS(* EXCLUDE exp_group)) FROM units WHERE exp_group IS NOT NULL GROUP BY exp_group
"""

GROUP_SUMMARY = f"""
{EXPERIMENT_INPUT_CTES}
SELECT exp_group, count(*) AS units, count(ctr) AS units_with_ctr, sum(likes)::BIGINT AS likes,
       sum(views)::BIGINT AS views, max(group_ctr) AS pooled_ctr, avg(ctr) AS mean_ctr
FROM smoothed GROUP BY exp_group
"""

SMOOTHED_CTR_USERS = f"{EXPERIMENT_INPUT_CTES} SELECT * EXCLUDE ctr FROM smoothed"

SMOOTHED_CTR_TEST_JOB = f"""
{EXPERIMENT_INPUT_CTES}
SELECT (SELECT {CTR} FROM test_week WHERE exp_group = 1) AS pooled_ctr_a,
       (SELECT {CTR} FROM test_week WHERE exp_group = 2) AS pooled_ctr_b, * EXCLUDE ({_PAIR_KEY})
FROM ({_ttest_sql(_PAIR_KEY, "smoothed_ctr", "paired")}) WHERE group_a = 1
"""

SMOOTHING_SENSITIVITY = f"{EXPERIMENT_INPUT_CTES} {_sensitivity_sql('smoothed_ctr')}"

LINEARIZED_LIKES_USERS = f"""
{EXPERIMENT_INPUT_CTES}
SELECT exp_group, user_id, group_a AS control_group, likes, views, linearized_likes,
       likes - max(group_ctr) FILTER (is_a) OVER (PARTITION BY group_a) * views AS linearized_in_window
FROM paired WHERE user_id IS NOT NULL
"""

LINEARIZED_LIKES_TEST_JOB = f"""
{EXPERIMENT_INPUT_CTES}
SELECT {_PAIR_KEY}, control_ctr, tests.* EXCLUDE ({_PAIR_KEY})
FROM ({_sensitivity_sql("linearized_likes")}) tests LEFT JOIN lifetime USING (group_a)
"""

METRIC_HISTOGRAMS = f"""
{EXPERIMENT_INPUT_CTES},
points AS (FROM paired UNPIVOT (x FOR metric IN (ctr, smoothed_ctr, linearized_likes)) WHERE group_a = 1),
bins AS (
    SELECT metric, exp_group, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi, unnest(range(10))::INT AS bin
    FROM points GROUP BY metric, exp_group
)
SELECT metric, exp_group, bin, lo + bin * (hi - lo) / 10 AS bin_low, lo + (bin + 1) * (hi - lo) / 10 AS bin_high,
       count(*) FILTER (least(9, floor(10 * (x - lo) / (hi - lo))) = bin) AS units
FROM bins JOIN points USING (metric, exp_group) GROUP BY 1, 2, 3, 4, 5
"""

POOLED_CTR_DELTA_TEST = f"""
{EXPERIMENT_INPUT_CTES},
rates AS (
    SELECT {_PAIR_KEY}, is_a, count(user_id) AS n, max(group_ctr) AS rate,
           sqrt(n / nullif(n - 1, 0) * sum(pow(likes - group_ctr * views, 2))) / sum(views) AS se
    FROM paired GROUP BY {_PAIR_KEY}, is_a
),
tests AS (
    SELECT {_PAIR_KEY}, a.n AS n_a, b.n AS n_b, a.rate AS ctr_a, b.rate AS ctr_b, a.se AS se_a, b.se AS se_b,
           (ctr_a - ctr_b) / nullif(sqrt(se_a * se_a + se_b * se_b), 0) AS z_stat
    FROM rates a JOIN rates b USING ({_PAIR_KEY}) WHERE a.is_a AND NOT b.is_a
)
SELECT *, {_normal_p_value_sql("z_stat")} AS p_value FROM tests
"""

RANK_SUM_TEST = f"""
{EXPERIMENT_INPUT_CTES},
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY {_PAIR_KEY}, ctr) AS tied,
           rank() OVER (PARTITION BY {_PAIR_KEY} ORDER BY ctr) + (tied - 1) / 2 AS mid_rank
    FROM paired WHERE ctr IS NOT NULL
),
tests AS (
    SELECT {_PAIR_KEY}, count(ctr) FILTER (is_a) AS n_a, count(ctr) FILTER (NOT is_a) AS n_b, count(ctr) AS n,
           coalesce(sum(mid_rank) FILTER (is_a), 0) - n_a * (n_a + 1) / 2 AS u_stat,
           n_a * n_b / 12 * (n + 1 - sum(tied * tied - 1) / nullif(n * (n - 1), 0)) AS spread,
           (u_stat - n_a * n_b / 2) / sqrt(nullif(spread, 0)) AS z_stat
    FROM pairs LEFT JOIN ranked USING ({_PAIR_KEY}) GROUP BY {_PAIR_KEY}
)
SELECT * EXCLUDE (n, spread), {_normal_p_value_sql("z_stat")} AS p_value FROM tests
"""

BUCKETED_CTR_TEST = f"""
{EXPERIMENT_INPUT_CTES},
buckets AS (
    SELECT exp_group, {_md5_modulo_sql("user_id || '-buckets'", "50")} AS bucket, {CTR} AS ctr
    FROM test_week GROUP BY ALL
)
{_ttest_sql(_PAIR_KEY, "ctr", "sides LEFT JOIN buckets USING (exp_group)")}
"""

WELCH_TTEST_BY_SEGMENT = f"""
{EXPERIMENT_INPUT_CTES},
segment_units AS (
    SELECT dimension, dimension_value, exp_group = 1 AS is_a, user_id, {CTR} AS ctr
    FROM (SELECT *, {UNPIVOT_DIMENSIONS} FROM test_week WHERE exp_group IN (1, 2)) GROUP BY ALL
)
{_ttest_sql("dimension, dimension_value", "ctr", "segment_units")}
"""

CUMULATIVE_DAILY_TEST = f"""
{EXPERIMENT_INPUT_CTES},
days AS (SELECT *, DATE '2023-05-31' + unnest(range(7))::INT AS through_date FROM sides),
standings AS (
    SELECT {_PAIR_KEY}, through_date, is_a, user_id, {CTR} AS ctr
    FROM days LEFT JOIN test_week t ON t.exp_group = days.exp_group AND event_date <= through_date GROUP BY ALL
)
{_ttest_sql(f"{_PAIR_KEY}, through_date", "ctr", "standings")}
"""

CUPED_TEST = f"""
{EXPERIMENT_INPUT_CTES},
covariates AS (
    SELECT paired.*, coalesce(earlier, 0) AS x
    FROM paired LEFT JOIN (SELECT user_id, {LIKES} AS earlier FROM aa_week GROUP BY ALL) USING (user_id)
),
fits AS (
    SELECT {_PAIR_KEY}, if(regr_sxx(likes, x) > 0, regr_slope(likes, x), 0) AS theta, regr_avgx(likes, x) AS mean_x
    FROM covariates GROUP BY ALL
)
{_ttest_sql(f"{_PAIR_KEY}, theta", "likes - theta * (x - mean_x)", f"covariates JOIN fits USING ({_PAIR_KEY})")}
"""

MESSENGER_GUARDRAIL_TEST = f"""
{EXPERIMENT_INPUT_CTES},
senders AS (
    SELECT user_id, {MESSAGES} AS sent FROM logs
    WHERE event_date BETWEEN '2023-05-31' AND '2023-06-06' GROUP BY ALL
)
{_ttest_sql(_PAIR_KEY, "sent", "paired LEFT JOIN senders USING (user_id)")}
"""

EXPERIMENT_SCORECARD = f"""
{EXPERIMENT_INPUT_CTES},
points AS (
    SELECT experiment_id, arm = 'control' AS is_a, unnest(['likes', 'views', 'ctr']) AS metric,
           unnest([likes, views, ctr]) AS x
    FROM experiment_plans LEFT JOIN plan_units USING (experiment_id)
),
tests AS MATERIALIZED (
    SELECT *, p_value * count(p_value) OVER () / row_number() OVER (ORDER BY p_value NULLS LAST) AS scaled
    FROM ({_ttest_sql("experiment_id, metric", "x", "points")})
)
SELECT * EXCLUDE scaled, (SELECT min(scaled) FROM tests later WHERE later.p_value >= t.p_value) AS p_adjusted
FROM tests t
"""

SAMPLE_RATIO_CHECK = f"""
{EXPERIMENT_INPUT_CTES},
sizes AS (
    SELECT experiment_id, count(*) FILTER (arm = 'control') AS users_control,
           count(*) FILTER (arm = 'treatment') AS users_treatment,
           count(user_id) - count(DISTINCT user_id) AS users_both,
           pow(users_control - users_treatment, 2) / nullif(count(user_id), 0) AS chi_square
    FROM experiment_plans LEFT JOIN plan_units USING (experiment_id) GROUP BY experiment_id
)
SELECT *, {_normal_p_value_sql("sqrt(chi_square)")} AS p_value FROM sizes
"""

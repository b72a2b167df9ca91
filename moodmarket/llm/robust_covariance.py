"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

A group's MCD estimate is the mean and covariance of the fixed-size subset of its points with the smallest covariance
determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999), which refit on the points
nearest to the current estimate. Each step is one aggregation. Points are pre-aggregated into narrow distance bins
(shells), so a task receives a bounded number of partial sums regardless of group size.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmarket.llm.frames import skew_join_groups, materialize

# Each shell spans about 2% in squared distance. Squared distances are clamped to [2^-16, 2^16].
_SHELLS_PER_DOUBLING = 32
_DOUBLINGS = 16
# Fraction of normally distributed points to include in the final reweighted estimate.
_REWEIGHTED_SHARE = 0.975

_ESTIMATE_SCHEMA = (
    "group bigint, start int, n_points bigint, center array<double>, whitener array<double>, log_det double, "
    "gain double"
)


def fit_mcd(
    points: DataFrame,
    std_floors: Mapping[str, float],
    support: float = 0.6,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Fit an MCD estimate per `group`, returning `n_points` and the `center` and `whitener` for `squared_distance`.

    `std_floors` maps each feature column to a standard deviation whose square is added to its variance. This
    regularization keeps the covariance invertible when most points share one value. `support` is the fraction of
    points used in the fit, so up to `1 - support` of them may be arbitrary outliers. Concentration steps run from two
    initial estimates, the medians and the means, until no log-determinant decreases by more than `tolerance`. The
    estimate with the smaller determinant is then reweighted by refitting on all of its inliers.
    """
    if not 0.5 <= support < 1:
        raise ValueError(f"the support must be at least 0.5 and below 1, not {support}")
    inlier_cutoff = _SHELLS_PER_DOUBLING * math.log2(
        chi_square_quantile(_REWEIGHTED_SHARE, len(std_floors))
    )

    def get_support_weights(shells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.clip(
            (math.ceil(support * counts.sum()) - counts.cumsum()) / counts + 1, 0, 1
        )

    def get_inlier_weights(shells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.maximum(shells < inlier_cutoff, get_support_weights(shells, counts))

    estimates = materialize(_compute_initial_estimates(points, std_floors))
    for _ in range(max_steps):
        estimates = _update_estimates(
            points, estimates, std_floors, get_support_weights, support
        )
        if estimates.filter(F.col("gain") > tolerance).isEmpty():
            break
    best = estimates.groupBy("group").agg(
        F.min_by(F.struct("*"), F.struct("log_det", "start")).alias("best")
    )
    reweighted = _update_estimates(
        points,
        materialize(best.select("best.*")),
        std_floors,
        get_inlier_weights,
        _REWEIGHTED_SHARE,
    )
    return reweighted.select("group", "n_points", "center", "whitener")


def squared_distance(features: Sequence[str]) -> Column:
    """Compute the squared Mahalanobis distance from a row's feature, `center` and `whitener` columns.

    `whitener` is the inverse of the covariance's Cholesky factor, flattened in row-major order.
    """
    n_features = len(features)
    whitened_exprs = (
        " + ".join(
            f"whitener[{i * n_features + j}] * (`{features[j]}` - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance enclosing this fraction of normally distributed points."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    half = value / 2
    powers = (dof / 2 + k for k in range(int(value) + 100))
    return math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def _compute_initial_estimates(
    points: DataFrame, std_floors: Mapping[str, float]
) -> DataFrame:
    """Return two diagonal-covariance estimates per group: one from the median and IQR, one from the mean and stddev."""

    def build_estimate(
        start_id: int, center_template: str, scale_template: str
    ) -> Column:
        scales = [
            f"1 / hypot({scale_template.format(name)}, {std_floor}D)"
            for name, std_floor in std_floors.items()
        ]
        whitener = ", ".join(
            scale if i == j else "0D"
            for i, scale in enumerate(scales)
            for j in range(len(scales))
        )
        centers = ", ".join(center_template.format(name) for name in std_floors)
        return F.expr(
            f"struct({start_id} AS start, array({centers}) AS center, array({whitener}) AS whitener)"
        )

    quartiles = "percentile_approx(`{0}`, array(0.25, 0.5, 0.75), 1000)"
    robust = build_estimate(
        0, f"{quartiles}[1]", f"({quartiles}[2] - {quartiles}[0]) / 1.349"
    )
    classical = build_estimate(1, "avg(`{0}`)", "stddev_pop(`{0}`)")
    estimates = points.groupBy("group").agg(
        F.count("*").alias("n_points"), F.array(robust, classical).alias("starts")
    )
    return estimates.select(
        "group", "n_points", F.inline("starts"), F.lit(math.inf).alias("log_det")
    )


def _update_estimates(
    points: DataFrame,
    estimates: DataFrame,
    std_floors: Mapping[str, float],
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    fraction: float,
) -> DataFrame:
    """Refit on shells weighted by `weight_fn`, correcting for truncation to a normal's central `fraction`."""
    features = list(std_floors)
    n_features = len(std_floors)
    consistency_factor = fraction / _chi_square_cdf(
        chi_square_quantile(fraction, n_features), n_features + 2
    )
    ridge = np.diag(np.square(list(std_floors.values())))
    terms = [f"`{a}`" for a in features] + [
        f"`{a}` * `{b}`" for a, b in combinations_with_replacement(features, 2)
    ]

    def fit_group(shells: pa.Table) -> pa.Table:
        shells = shells.sort_by("shell")
        counts = shells["count"].to_numpy()
        weights = weight_fn(shells["shell"].to_numpy(), counts)
        moments = weights @ np.stack(shells["moments"].to_numpy()) / (weights @ counts)
        center = moments[:n_features]
        products = np.zeros((n_features, n_features))
        products[np.triu_indices(n_features)] = products.T[
            np.triu_indices(n_features)
        ] = moments[n_features:]
        cholesky_factor = np.linalg.cholesky(
            consistency_factor * (products - np.outer(center, center)) + ridge
        )
        log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
        estimate = {
            "n_points": [counts.sum()],
            "center": [center],
            "whitener": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [log_det],
            "gain": [shells["log_det"][0].as_py() - log_det],
        }
        return pa.table(
            {"group": shells["group"][:1], "start": shells["start"][:1], **estimate}
        )

    clamped = F.least(
        F.greatest(squared_distance(features), F.lit(2.0**-_DOUBLINGS)),
        F.lit(2.0**_DOUBLINGS),
    )
    shells = (
        skew_join_groups(points, estimates, "group", "n_points")
        .groupBy(
            "group",
            "start",
            F.floor(_SHELLS_PER_DOUBLING * F.log2(clamped)).alias("shell"),
        )
        .agg(
            F.count("*").alias("count"),
            F.min("log_det").alias("log_det"),
            F.expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias(
                "moments"
            ),
        )
    )
    return materialize(
        shells.groupBy("group", "start").applyInArrow(fit_group, _ESTIMATE_SCHEMA)
    )

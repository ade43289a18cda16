"""Single-machine reference implementations of the statistics that cannot be expressed in SQL."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import groupby
from statistics import NormalDist, fmean, stdev

import numpy as np


def t_two_sided_p_value(t: float, dof: int) -> float:
    """Compute the two-sided Student's t p-value by numerical integration, substituting ``t = sqrt(dof) cot(angle)``."""
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integrate(upper: float) -> float:
        return upper / 2 * float(weights @ np.sin(upper / 2 * (nodes + 1)) ** (dof - 1))

    return integrate(math.atan2(math.sqrt(dof), abs(t))) / integrate(math.pi / 2)


def p_value_from_r_squared(r_squared: float | Fraction, n: int) -> float:
    p_value = (
        0.0
        if r_squared == 1
        else t_two_sided_p_value(
            math.sqrt((n - 2) * r_squared / (1 - r_squared)), n - 2
        )
    )
    return 0.0 if p_value < 1e-12 else p_value


def fit_line(points: Sequence[tuple[float, float]]) -> tuple:
    """Return the OLS slope, intercept, r, slope standard error and p-value, using exact rational sums."""
    x, y = np.array(
        [[Fraction(repr(float(value))) for value in point] for point in points]
    ).T
    n = len(x)
    x_mean = sum(x) / len(x)
    y_mean = sum(y) / len(y)
    sxx = sum((x - x_mean) ** 2)
    sxy = sum((x - x_mean) * (y - y_mean))
    syy = sum((y - y_mean) ** 2)
    if n < 3 or sxx == 0:
        return (None,) * 5
    if syy == 0:
        return 0.0, float(y[0]), None, 0.0, None
    slope, r_squared = sxy / sxx, sxy**2 / (sxx * syy)
    stderr = math.sqrt(syy * (1 - r_squared) / (n - 2) / sxx)
    r = math.copysign(math.sqrt(r_squared), slope)
    return (
        float(slope),
        float(y_mean - slope * x_mean),
        r,
        stderr,
        p_value_from_r_squared(r_squared, n),
    )


def shapiro_wilk(values: Sequence[float]) -> tuple:
    """Return the Shapiro-Wilk W statistic and p-value, using Royston's full weight vector."""
    x, n = np.sort(values), len(values)
    if n < 3 or np.ptp(x) == 0:
        return None, None
    scores = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    weights = scores / np.linalg.norm(scores)
    if n > 3:
        corrections = [
            np.polyval(
                [-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], n**-0.5
            ),
            np.polyval(
                [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5
            ),
        ][: 2 if n > 5 else 1]
        n_outer = len(corrections)
        weights[:n_outer] -= corrections
        weights[-n_outer:] = -weights[:n_outer][::-1]
        inner_weights = weights[n_outer:-n_outer]
        inner_weights *= math.sqrt(
            1 - 2 * (weights[:n_outer] ** 2).sum()
        ) / np.linalg.norm(inner_weights)
    w = min(float((weights @ (x - x.mean())) ** 2 / (x.var() * n)), 1.0)
    if n == 3:
        return w, max(
            6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))), 0.0
        )
    if n < 12:
        y = -math.log(0.459 * n - 2.273 - math.log(1 - w))
        mean = np.polyval([-0.0006714, 0.025054, -0.39978, 0.544], n)
        log_sd = np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n)
    else:
        y = math.log(1 - w)
        mean = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
        log_sd = np.polyval([0.0030302, -0.082676, -0.4803], math.log(n))
    return w, math.erfc((y - mean) / math.exp(log_sd) / math.sqrt(2)) / 2


def ewma(values: Sequence[float], alpha: float) -> list[float]:
    smoothed = [fmean(values)]
    for value in values[1:]:
        smoothed.append(alpha * value + (1 - alpha) * smoothed[-1])
    return smoothed


def _flag_long_runs(directions: Sequence[float], length: int) -> list[bool]:
    runs = [list(run) for _, run in groupby(directions)]
    return [bool(direction) and len(run) >= length for run in runs for direction in run]


def evaluate_run_rules(values: Sequence[float]) -> list[tuple[bool, bool]]:
    """Return two flags per point: in a run of nine on one side of the mean, and in a monotonic trend of six."""
    step_flags = [False, *_flag_long_runs(np.sign(np.diff(values)), 5), False]
    trend_flags = [
        prev_step or next_step
        for prev_step, next_step in zip(step_flags, step_flags[1:])
    ]
    return list(
        zip(_flag_long_runs(np.sign(np.array(values) - fmean(values)), 9), trend_flags)
    )


def compute_trimmed_stats(values: Sequence[float], max_trims: int = 50) -> tuple:
    """Iteratively trim 3-sigma outliers and return (retained count, trim count, mean, stddev, converged)."""
    retained, n_trims = list(values), 0
    while True:
        mean, sd = fmean(retained), stdev(retained) if len(retained) > 1 else None
        inliers = [value for value in retained if not sd or abs(value - mean) <= 3 * sd]
        if len(inliers) == len(retained) or n_trims == max_trims:
            return len(retained), n_trims, mean, sd, len(inliers) == len(retained)
        retained, n_trims = inliers, n_trims + 1


def lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's k-means and return each point's cluster and squared distance, plus the iteration count."""
    centroids, prev_labels = centroids.copy(), None
    for iteration in range(1, 101):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
        if np.array_equal(labels, prev_labels):
            break
        prev_labels = labels
    return labels, ((points - centroids[labels]) ** 2).sum(axis=1), iteration


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for point, label in zip(points, labels):
        distances = ((points - point) ** 2).sum(axis=1)
        n_peers = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(n_peers, 1)
        inter_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(inter_dist, intra_dist) if n_peers else 0.0
        )
    return fmean(scores)

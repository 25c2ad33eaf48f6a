"""Linear regression with Huber loss, fitted for a few groups at once.

Spark ML's Huber regression estimates a scale, which changes the threshold. Here the threshold is
fixed in the target's units. Each pass over the points is one aggregation that returns a few sums
per group. No sum grows with an outlier's residual, so targets can have any magnitude.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabstand.operators.frames import lookup_array

_TOLERANCE = 1e-10
_ROUNDOFF_TOLERANCE = 16 * np.finfo(float).eps


class ConvergenceError(RuntimeError):
    """The fit did not converge within the maximum number of passes."""


@dataclass(frozen=True)
class _Fit:
    """Coefficients with their loss change from the best fit, negative gradient (``pull``) and curvature."""

    coefficients: np.ndarray
    loss_change: float
    pull: np.ndarray
    greatest_pull: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    @classmethod
    def of(cls, coefficients: np.ndarray, sums: Sequence[Row]) -> "_Fit":
        """Combine a group's inlier and outlier sums."""
        curvature = {row.inlier: np.array(row.curvature) for row in sums}
        zero_matrix = np.zeros((len(coefficients), len(coefficients)))
        return cls(
            coefficients,
            sum(row.loss_change for row in sums),
            np.sum([row.pull for row in sums], axis=0),
            np.sum([row.greatest_pull for row in sums], axis=0),
            curvature.get(True, zero_matrix),
            curvature.get(False, zero_matrix),
        )

    @property
    def settled(self) -> bool:
        """Whether the fit has converged: the gradient is near zero, allowing for coefficient round-off."""
        roundoff = (
            _ROUNDOFF_TOLERANCE
            * np.abs(self.inlier_curvature)
            @ np.abs(self.coefficients)
        )
        return bool(
            np.all(np.abs(self.pull) <= _TOLERANCE * self.greatest_pull + roundoff)
        )

    def step(self, damping: float) -> np.ndarray:
        """Return the next coefficients: an IRLS step (guaranteed descent) at damping 1, a Newton step at 0."""
        curvature = self.inlier_curvature + damping * self.outlier_curvature
        # Rescale the terms so that the solver does not treat a small one as round-off error.
        scale = np.sqrt(np.where(curvature.diagonal() > 0, curvature.diagonal(), 1))
        scaled = curvature / scale / scale[:, None]
        return (
            self.coefficients
            + np.linalg.lstsq(scaled, self.pull / scale, rcond=None)[0] / scale
        )


@dataclass
class _OptimizerState:
    """Per-group state. Damping (``caution``) falls after an accepted step and rises after a rejected one."""

    trial: np.ndarray
    best: _Fit | None = None
    caution: float = 1.0

    def advance(self, fit: _Fit) -> None:
        if self.best is None:
            self.best = fit
        elif fit.loss_change < 0 or self.caution == 1 or fit.settled:
            self.best, self.caution = fit, max(self.caution / 8, 1e-10)
        else:
            self.caution = min(self.caution * 4, 1)
        self.trial = self.best.step(self.caution)

    @property
    def move(self) -> np.ndarray:
        """The step from the best coefficients to the trial coefficients."""
        return self.trial - (self.best.coefficients if self.best else self.trial)


def _loss_aggregates(terms: Sequence[Column], threshold: float) -> list[Column]:
    def clip(value: Column) -> Column:
        return F.greatest(F.least(value, F.lit(threshold)), F.lit(-threshold))

    residual = F.col("residual")
    shift = F.col("shift")
    count = F.col("trip_count")
    clipped = clip(residual)
    prev_clipped = clip(residual + shift)
    # For a point that stays beyond the threshold, the loss change depends on the shift, not the residual's size.
    correction = F.when(
        clipped != prev_clipped,
        (clipped - prev_clipped) * (residual + shift - (clipped + prev_clipped) / 2),
    )
    weight = count * threshold / F.greatest(F.abs(residual), F.lit(threshold))
    gradient_bound = (F.sum(count * F.abs(term)) * threshold for term in terms)
    curvature = (
        F.array(*(F.sum(weight * term_i * term_j) for term_j in terms))
        for term_i in terms
    )
    return [
        F.sum(count * (correction.otherwise(0.0) - clipped * shift)).alias(
            "loss_change"
        ),
        F.array(*(F.sum(count * clipped * term) for term in terms)).alias("pull"),
        F.array(*gradient_bound).alias("greatest_pull"),
        F.array(*curvature).alias("curvature"),
    ]


def fit_huber(
    points: DataFrame,
    group_key: str,
    groups: Sequence[str],
    features: Sequence[str],
    target: str,
    threshold: float,
    max_passes: int = 300,
) -> dict[str, list[float]]:
    """Fit each non-empty group in ``groups``, returning its intercept followed by its feature coefficients.

    Points are weighted by ``trip_count``. ``points`` is read once per pass, so it should be
    aggregated and checkpointed. Each fit starts with zero slopes and the group's median as intercept.
    The returned coefficients always minimise the loss; otherwise :class:`ConvergenceError` is raised.
    """
    terms = [F.lit(1.0), *map(F.col, features)]
    aggregates = _loss_aggregates(terms, threshold)
    is_inlier = (F.abs("residual") <= threshold).alias("inlier")
    states = {
        group: _OptimizerState(np.array([median, *[0] * len(features)], dtype=float))
        for group, median in points.groupBy(group_key)
        .agg(F.percentile_approx(target, 0.5))
        .collect()
        if group in groups
    }
    unconverged, passes = states, 0
    while unconverged:
        if (passes := passes + 1) > max_passes:
            raise ConvergenceError(
                f"the fit of {target} did not settle in {max_passes} passes"
            )
        trials = lookup_array(
            group_key,
            {name: state.trial.tolist() for name, state in unconverged.items()},
        )
        steps = lookup_array(
            group_key,
            {name: state.move.tolist() for name, state in unconverged.items()},
        )
        residual = F.col(target) - linear_predictor(trials, terms[1:])
        shift = linear_predictor(steps, terms[1:])
        residuals = points.withColumns({"residual": residual, "shift": shift})
        sums = residuals.groupBy(group_key, is_inlier).agg(*aggregates).collect()
        for group, group_state in unconverged.items():
            group_state.advance(
                _Fit.of(
                    group_state.trial, [row for row in sums if row[group_key] == group]
                )
            )
        unconverged = {
            name: state for name, state in unconverged.items() if not state.best.settled
        }
    return {name: state.best.coefficients.tolist() for name, state in states.items()}


def linear_predictor(coefficients: Column, features: Sequence[Column]) -> Column:
    """Evaluate a linear model whose coefficient array has the intercept first, as in :func:`fit_huber`."""
    return sum(
        (coefficients[i] * feature for i, feature in enumerate(features, 1)),
        coefficients[0],
    )

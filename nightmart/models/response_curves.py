"""Per-platform response curve fitting, run inside each `nightmart.models.media_mix` task."""

from typing import NamedTuple

import numpy as np

from nightmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

CARRYOVER_GRID = np.arange(19) / 20
# Half-saturation points, as multiples of a platform's mean spend over days with positive spend.
SATURATION_GRID = 2 ** (np.arange(-5, 8) / 2)

MAX_ITERATIONS = 300
_TOLERANCE = 1e-5
# Coefficient, carryover and saturation.
_PARAMS_PER_PLATFORM = 3


class FitResult(NamedTuple):
    """The result of fitting response curves.

    Attributes:
        shapes: Index of the selected curve for each platform.
        strengths: Coefficient of each platform.
        effects: Daily revenue attributed to each platform.
        misses: Daily revenue residuals.
        settled: Whether coordinate descent converged.
    """

    shapes: np.ndarray
    strengths: np.ndarray
    effects: np.ndarray
    misses: np.ndarray
    settled: bool


class ResponseCurves:
    """Daily responses (0 to 1) per platform and candidate curve over the last `days` days."""

    def __init__(self, spend: np.ndarray, days: int):
        self._spend = np.maximum(spend, 0)
        start_day = spend.shape[1] - days
        mean_spend = self._spend.sum(axis=1) / np.maximum(
            (self._spend > 0).sum(axis=1), 1
        )
        self._halves = np.maximum(mean_spend, 0.01)[:, None] * SATURATION_GRID
        self._budget = self._spend[:, start_day:].sum(axis=1)
        adstock = np.zeros((len(spend), len(CARRYOVER_GRID), spend.shape[1] + 1))
        for day in range(spend.shape[1] * bool(len(spend))):
            weighted_spend = (1 - CARRYOVER_GRID) * self._spend[:, day, None]
            adstock[..., day + 1] = CARRYOVER_GRID * adstock[..., day] + weighted_spend
        adstock = adstock[:, :, None, start_day + 1 :]
        responses = adstock / (adstock + self._halves[:, None, :, None])
        self.responses = responses.reshape(
            len(spend), len(CARRYOVER_GRID) * len(SATURATION_GRID), days
        )

    def describe(self, fit: FitResult) -> dict[str, np.ndarray]:
        """Return per-platform parameters and metrics, with NaN where they are undefined."""
        platforms = np.arange(len(self.responses))
        carryover_idx, saturation_idx = np.divmod(fit.shapes, len(SATURATION_GRID))
        has_curve = np.where(fit.strengths > 0, 1, np.nan)
        has_days = 1 if len(fit.misses) else np.nan
        marginal_revenue = (
            fit.effects * (1 - self.responses[platforms, fit.shapes])
        ).sum(axis=1)
        return {
            "carry_over": has_curve * CARRYOVER_GRID[carryover_idx],
            "half_saturation": has_curve * self._halves[platforms, saturation_idx],
            "max_daily_revenue": has_days * fit.strengths,
            "attributed_revenue": has_days * fit.effects.sum(axis=1),
            "marginal_return": marginal_revenue
            / np.where(self._budget > 0, self._budget, np.nan),
        }


def fit_curves(
    curves: ResponseCurves, baseline: np.ndarray, revenue: np.ndarray, n_train: int
) -> FitResult:
    """Fit on the first `n_train` days by coordinate descent, with the baseline projected out.

    Uses backward elimination to avoid overfitting a short history. Starting from all platforms,
    drop the weakest and refit until every remaining platform passes the Bayesian information
    criterion (BIC) and total attributed revenue does not exceed actual revenue.
    """
    baseline_pinv = (
        np.linalg.pinv(baseline[:n_train])
        if n_train
        else np.zeros((baseline.shape[1], 0))
    )

    def residualize(series: np.ndarray) -> np.ndarray:
        return series - series[..., :n_train] @ baseline_pinv.T @ baseline.T

    candidates = residualize(curves.responses)
    residuals = residualize(revenue)
    squared_norms = np.square(candidates[..., :n_train]).sum(axis=2) + 1e-9
    platforms = np.arange(len(candidates))
    curve_indices = np.zeros(len(candidates), int)
    coefs = np.zeros(len(candidates))
    selected_platforms = platforms.tolist()
    noise_floor = 1e-12 * (revenue[:n_train] @ revenue[:n_train]) + 1e-12

    def compute_loss() -> float:
        return residuals[:n_train] @ residuals[:n_train] + noise_floor

    def update_platform(platform: int, curve_idx: int, coef: float) -> None:
        residuals[:] += coefs[platform] * candidates[platform, curve_indices[platform]]
        residuals[:] -= coef * candidates[platform, curve_idx]
        curve_indices[platform], coefs[platform] = curve_idx, coef

    def run_coordinate_descent() -> bool:
        for _ in range(MAX_ITERATIONS):
            previous_loss = compute_loss()
            for platform in selected_platforms:
                update_platform(platform, 0, 0.0)
                dot_products = np.maximum(
                    candidates[platform, :, :n_train] @ residuals[:n_train], 0
                )
                best_idx = np.argmax(dot_products**2 / squared_norms[platform])
                update_platform(
                    platform,
                    best_idx,
                    dot_products[best_idx] / squared_norms[platform, best_idx],
                )
            if previous_loss - compute_loss() <= _TOLERANCE * previous_loss:
                return True
        return False

    while True:
        converged = run_coordinate_descent()
        effects = coefs[:, None] * curves.responses[platforms, curve_indices]
        active = np.flatnonzero(coefs)
        if not len(active):
            break
        explained_ss = coefs[active] ** 2 * squared_norms[active, curve_indices[active]]
        residual_dof = n_train - baseline.shape[1] - _PARAMS_PER_PLATFORM * len(active)
        passes_bic = residual_dof * np.log1p(
            explained_ss.min() / compute_loss()
        ) > _PARAMS_PER_PLATFORM * np.log(n_train)
        if passes_bic and effects[:, :n_train].sum() <= revenue[:n_train].sum():
            break
        # A curve that over-attributes revenue is acting as a proxy for the baseline.
        importance = (
            explained_ss / effects[active, :n_train].sum(axis=1)
            if passes_bic
            else explained_ss
        )
        selected_platforms.remove(active[importance.argmin()])
        update_platform(active[importance.argmin()], 0, 0.0)
    return FitResult(curve_indices, coefs, effects, residuals, converged)

"""Single-series reference implementation of the demand model, using an independent optimiser."""

import calendar
import math
import statistics
from dataclasses import dataclass, field
from datetime import date, timedelta

import numpy as np

Series = dict[date, float]
Holidays = dict[date, set[str]]

CUTOFFS = [date(2025, 7, 1) + timedelta(30 * n) for n in range(7)]

# Standard normal quantiles for central prediction intervals, keyed by coverage in percent.
BAND_Z_SCORES = {50: 0.6745, 80: 1.2816, 95: 1.96}


def month_edge(ds: date) -> int:
    return int(not 3 < ds.day <= calendar.monthrange(ds.year, ds.month)[1] - 3)


@dataclass
class ReferenceModel:
    series: Series
    holidays: Holidays
    prior_scale: float = 0.03
    regressors: dict[str, Series] = field(default_factory=dict)
    flags: tuple[str, ...] = ()

    def __post_init__(self):
        self.days = sorted(self.series)
        self.units = {name: self._unit(name) for name in self.regressors}
        self.y_scale = max(abs(y) for y in self.series.values()) or 1.0
        n_candidates = math.floor(len(self.days) * 4 / 5)
        changepoint_indices = (
            np.linspace(0, n_candidates - 1, min(25, n_candidates - 1) + 1)
            .round()
            .astype(int)[1:]
        )
        self.bends = [self.t(self.days[i]) for i in changepoint_indices]
        self.names = sorted(
            {name for ds in self.days for name in self.holidays.get(ds, ())}
        )
        self.x = np.array([self.features(ds) for ds in self.days])
        self.y = np.array([self.series[ds] for ds in self.days]) / self.y_scale
        n_effects = 7 + len(self.names) + len(self.regressors)
        self.precision = np.array(
            [1 / 25] * 2 + [0] * len(self.bends) + [1 / 100] * n_effects
        )
        self.sigma, prev_sigma = 1.0, math.inf
        while prev_sigma - self.sigma > 1e-9 * self.sigma:
            self.theta = self._best_theta()
            rss = np.sum((self.y - self.x @ self.theta) ** 2)
            variance = max(np.roots([4, len(self.y), -rss]).real)
            prev_sigma, self.sigma = self.sigma, max(math.sqrt(variance), 0.001)

    def _unit(self, name: str) -> tuple[float, float]:
        """Return the offset and scale that standardise a regressor, zeroing out a constant one."""
        values = [self.regressors[name][ds] for ds in self.days]
        if len(set(values)) == 1:
            return 0, math.inf
        return (
            (0, 1)
            if name in self.flags
            else (statistics.mean(values), statistics.stdev(values))
        )

    def t(self, ds: date) -> float:
        return (ds - self.days[0]) / (self.days[-1] - self.days[0])

    def features(self, ds: date) -> list[float]:
        t = self.t(ds)
        angle = 2 * math.pi * (ds - date(1970, 1, 1)).days / 7
        return [
            1,
            t,
            *(max(0, t - changepoint) for changepoint in self.bends),
            *(
                trig_fn(order * angle)
                for order in (1, 2, 3)
                for trig_fn in (math.sin, math.cos)
            ),
            month_edge(ds),
            *(name in self.holidays.get(ds, ()) for name in self.names),
            *(
                (self.regressors[name][ds] - mean) / std
                for name, (mean, std) in self.units.items()
            ),
        ]

    def _best_theta(self) -> np.ndarray:
        """Fit theta with a log-barrier Newton method on the dual, whose variables lie in (-1, 1)."""
        inv_hessian = np.linalg.inv(
            self.x.T @ self.x / self.sigma**2 + np.diag(self.precision)
        )
        unpenalised = np.linalg.solve(
            self.x.T @ self.x + np.diag(self.precision) * self.sigma**2,
            self.x.T @ self.y,
        )
        delta_slice = slice(2, 2 + len(self.bends))
        quadratic = inv_hessian[delta_slice, delta_slice] / self.prior_scale**2
        linear = unpenalised[delta_slice] / self.prior_scale
        dual = np.zeros(len(self.bends))
        for weight in 10.0 ** np.arange(0, 10):
            for _ in range(200):
                gradient = weight * (quadratic @ dual - linear) + 2 * dual / (
                    1 - dual**2
                )
                barrier_hessian = np.diag(2 * (1 + dual**2) / (1 - dual**2) ** 2)
                step = np.linalg.solve(weight * quadratic + barrier_hessian, gradient)
                newton_decrement = math.sqrt(abs(gradient @ step))
                dual -= step / (1 + newton_decrement)
                if newton_decrement < 0.01:
                    break
        signs = np.zeros(len(self.precision))
        signs[delta_slice] = np.sign(dual) * (np.abs(dual) > 1 - 1e-5)
        return self._theta_with_signs(signs)

    def _theta_with_signs(self, signs: np.ndarray) -> np.ndarray:
        """Solve for theta on the active set, dropping changepoints whose delta has the wrong sign.

        A changepoint starts out active when its dual variable is at a bound.
        """
        active = (self.precision > 0) | (signs != 0)
        x, theta = self.x[:, active], np.zeros(len(signs))
        theta[active] = np.linalg.solve(
            x.T @ x + np.diag(self.precision[active]) * self.sigma**2,
            x.T @ self.y - signs[active] * self.sigma**2 / self.prior_scale,
        )
        if (theta * signs).min() >= 0:
            return theta
        signs[(theta * signs).argmin()] = 0
        return self._theta_with_signs(signs)

    def objective(self, theta: np.ndarray, sigma: float) -> float:
        return (
            np.sum((self.y - self.x @ theta) ** 2) / (2 * sigma**2)
            + len(self.y) * math.log(sigma)
            + 2 * sigma**2
            + self.precision @ theta**2 / 2
            + np.abs(theta[self.precision == 0]).sum() / self.prior_scale
        )

    def horizon(self) -> list[date]:
        return [self.days[-1] + timedelta(n) for n in range(1, 31)]

    def components(self, ds: date) -> dict[str, float]:
        terms = np.array(self.features(ds)) * self.theta * self.y_scale
        trend_end = 2 + len(self.bends)
        return {
            "trend": terms[:trend_end].sum(),
            "weekly": terms[trend_end : trend_end + 6].sum(),
            "holidays": terms[trend_end + 7 : trend_end + 7 + len(self.names)].sum(),
            "month_edge": terms[trend_end + 6],
            "yhat": terms.sum(),
        }

    def effects(self, ds: date) -> dict[str, float]:
        terms = np.array(self.features(ds)) * self.theta * self.y_scale
        return dict(zip(self.regressors, terms[len(terms) - len(self.regressors) :]))

    def band(self, ds: date, width: int = 80) -> dict[str, float]:
        deltas = np.abs(self.theta[2 : 2 + len(self.bends)])
        slope_variance = 2 * len(deltas) * deltas.mean() ** 2 if len(deltas) else 0
        variance = self.sigma**2 + slope_variance * max(self.t(ds) - 1, 0) ** 3 / 3
        yhat = self.components(ds)["yhat"]
        margin = BAND_Z_SCORES[width] * self.y_scale * math.sqrt(variance)
        return {"yhat": yhat, "yhat_lower": yhat - margin, "yhat_upper": yhat + margin}

    def floored(self, ds: date, width: int = 80) -> dict[str, float]:
        return {name: max(value, 0.0) for name, value in self.band(ds, width).items()}

    def plan(self, run_date: date) -> list[dict]:
        days = self.days + self.horizon()
        rows = []
        for i, ds in enumerate(days):
            if ds >= run_date and len(rows) < 14:
                covered_days = (
                    days[i : i + 3] if ds.weekday() == 4 and i + 2 < len(days) else [ds]
                )
                weekday_notes = [
                    "",
                    "",
                    "",
                    "",
                    "incluye sab + dom",
                    *["cubierto por viernes"] * 2,
                ]
                rows.append(
                    {
                        "ds": ds,
                        "observed_days": len(self.days),
                        "dia_num": ds.weekday(),
                        "nota": weekday_notes[ds.weekday()],
                        "yhat": sum(self.floored(day)["yhat"] for day in covered_days),
                        "yhat_upper": sum(
                            self.floored(day)["yhat_upper"] for day in covered_days
                        ),
                    }
                )
        return rows


def backtest(
    series: Series,
    holidays: Holidays,
    prior_scale: float = 0.03,
    min_days: int = 2,
    width: int = 80,
    **regressors,
) -> list[dict]:
    predictions = []
    for cutoff in CUTOFFS:
        train = {ds: y for ds, y in series.items() if ds <= cutoff}
        if len(train) < min_days:
            continue
        if test_days := [
            ds for ds in series if cutoff < ds <= max(train) + timedelta(30)
        ]:
            model = ReferenceModel(train, holidays, prior_scale, **regressors)
            fold = {"cutoff": cutoff, "training_mean": np.mean(list(train.values()))}
            predictions += [
                {**fold, "ds": ds, "y": series[ds], **model.band(ds, width)}
                for ds in test_days
            ]
    return [{**row, "error_abs": abs(row["y"] - row["yhat"])} for row in predictions]

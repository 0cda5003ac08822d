"""Date range, model and backtest settings for a run, with their defaults."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

PLAN_DAYS = 14
HORIZON_DAYS = 30
MIN_HISTORY_DAYS = 30
MIN_FIT_DAYS = 2
HOLIDAY_MODES = ("last", "union", "none")
BAND_WIDTHS = (50, 80, 95)


@dataclass(frozen=True)
class Period:
    """The date range of a run's history: ``start`` (inclusive) to ``run_date`` (exclusive).

    The run date is always explicit so that past runs are reproducible. It is excluded from the
    history because that day's data is still incomplete.
    """

    start: date = date(2025, 1, 1)
    run_date: date = date(2026, 2, 2)

    def __post_init__(self) -> None:
        if self.run_date <= self.start:
            raise ValueError(
                f"run date {self.run_date} must come after the start {self.start}"
            )


@dataclass(frozen=True)
class Regressors:
    """Additional daily model inputs, such as a campaign flag or an exchange rate.

    ``table`` must have the date column ``ds`` and a numeric column for each of ``names``, covering
    all training and forecast days. Optional ``keys``, such as the segment, let values vary by
    series. Each fit standardises the regressors on its own training data, except for ``flags``.
    """

    table: DataFrame
    names: Sequence[str]
    flags: Collection[str] = ()
    keys: Sequence[str] = ()

    def __post_init__(self) -> None:
        required = ["ds", *self.keys, *self.names]
        if missing := [name for name in required if name not in self.table.columns]:
            raise ValueError(
                f"the regressors lack the needed columns: {', '.join(missing)}"
            )
        if (
            not self.names
            or len(set(required)) < len(required)
            or set(self.flags) - set(self.names)
        ):
            raise ValueError(
                "regressors need distinct names, and the flags must be among them"
            )


@dataclass(frozen=True)
class ModelSettings:
    """Settings for fitting and forecasting a series.

    ``prior_scale`` controls trend flexibility. ``holiday_mode`` selects a segment's holidays:
    those of its ``last`` listed country, the ``union`` of all its countries, or ``none``.
    Series with fewer than ``min_history_days`` observed days are not forecast.

    ``band_width`` is the prediction interval's nominal coverage in percent; the interval's upper
    bound is the high scenario. A fit fails if it does not converge within ``max_iterations``.
    """

    prior_scale: float = 0.03
    holiday_mode: str = "last"
    min_history_days: int = MIN_HISTORY_DAYS
    horizon_days: int = HORIZON_DAYS
    regressors: Regressors | None = None
    band_width: float = 80
    max_iterations: int = 100_000

    def __post_init__(self) -> None:
        if self.holiday_mode not in HOLIDAY_MODES:
            raise ValueError(f"holiday mode must be one of {HOLIDAY_MODES}")
        if not self.prior_scale > 0 or min(self.horizon_days, self.max_iterations) < 1:
            raise ValueError(
                "the prior scale, the horizon and the iterations must be positive"
            )
        if self.min_history_days < MIN_FIT_DAYS:
            raise ValueError(f"a model needs at least {MIN_FIT_DAYS} observed days")


@dataclass(frozen=True)
class BacktestFolds:
    """A rolling-origin backtest: a cutoff every ``step_days``, each followed by a holdout."""

    first_cutoff: date = date(2025, 7, 1)
    last_cutoff: date = date(2026, 1, 1)
    step_days: int = 30
    horizon_days: int = HORIZON_DAYS

    def __post_init__(self) -> None:
        if self.last_cutoff < self.first_cutoff:
            raise ValueError("the last cutoff must not precede the first")
        if self.step_days < 1 or self.horizon_days < 1:
            raise ValueError("the step and the horizon must be positive")

    @property
    def cutoffs(self) -> list[date]:
        span = (self.last_cutoff - self.first_cutoff).days
        return [
            self.first_cutoff + timedelta(days)
            for days in range(0, span + 1, self.step_days)
        ]

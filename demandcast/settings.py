"""Settings shared by training, scoring and reporting."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

# Quantile levels that every model forecasts.
LEVELS = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)

# Days covered by each report. They are fixed lengths, not calendar periods.
REPORT_DAYS = {"week": 7, "month": 30, "year": 365}

# How to impute days with no sales: zero-fill, or forward-fill from the latest day with sales.
GAP_POLICIES = ("zero", "ffill")


def level_name(level: float) -> str:
    """Return the column name for a quantile level: ``q02`` for 0.02, ``q97_5`` for 0.975."""
    return f"q{level * 100:02g}".replace(".", "_")


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` unless every value is a positive integer."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(
                f"{name} must be a whole number of at least 1, got {value!r}"
            )


@dataclass(frozen=True)
class SeriesSpec:
    """Window specification: ``history`` input days, ``horizon`` output days, quantile ``levels``.

    Also configures how sales are converted to time series: the ``gap_policy`` and optional
    overrides for the source's time and menu column names. All fields are saved with the model.
    """

    history: int = 30
    horizon: int = 7
    levels: tuple[float, ...] = LEVELS
    gap_policy: str = "zero"
    time_col: str | None = None
    item_col: str | None = None

    def __post_init__(self) -> None:
        require_positive(history=self.history, horizon=self.horizon)
        object.__setattr__(self, "levels", tuple(self.levels))
        if not self.levels or not all(a < b for a, b in pairwise((0, *self.levels, 1))):
            raise ValueError(
                f"levels must rise strictly between 0 and 1, got {self.levels}"
            )
        if self.gap_policy not in GAP_POLICIES:
            raise ValueError(
                f"gap_policy must be one of {GAP_POLICIES}, got {self.gap_policy!r}"
            )

    @property
    def shape(self) -> tuple[int, int, tuple[float, ...]]:
        return self.history, self.horizon, self.levels

    def columns(self, defaults: tuple[str, str]) -> tuple[str, str]:
        """Return the time and menu column names, falling back to ``defaults``."""
        return self.time_col or defaults[0], self.item_col or defaults[1]

    @property
    def window_days(self) -> int:
        return self.history + self.horizon

    @property
    def level_names(self) -> list[str]:
        return [level_name(level) for level in self.levels]

    @property
    def median_position(self) -> int:
        """Index of the quantile level closest to 0.5, used as the point forecast."""
        return self.position(0.5)

    def position(self, level: float) -> int:
        """Return the index of the quantile level closest to ``level``."""
        return min(range(len(self.levels)), key=lambda i: abs(self.levels[i] - level))


WEEK = SeriesSpec(horizon=REPORT_DAYS["week"])
MONTH = SeriesSpec(horizon=REPORT_DAYS["month"])


@dataclass(frozen=True)
class TrainingSettings:
    """Gradient descent settings.

    The learning rate is halved, down to ``min_rate``, after ``patience`` epochs with no loss
    improvement. ``shard_windows`` and ``min_shards`` control shard size. Sharding depends only on
    the data, so the same sales produce the same model on any cluster.
    """

    epochs: int = 5
    rate: float = 0.03
    clip: float = 0.1
    batch_size: int = 64
    seed: int = 42
    patience: int = 4
    min_rate: float = 1e-5
    shard_windows: int = 32_768
    min_shards: int = 8

    def __post_init__(self) -> None:
        require_positive(
            epochs=self.epochs,
            batch_size=self.batch_size,
            patience=self.patience,
            shard_windows=self.shard_windows,
            min_shards=self.min_shards,
        )
        if not (self.rate > 0 and self.clip > 0):
            raise ValueError("rate and clip must be above 0")

"""Run configuration: training period, feature windows and model hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass, replace

TARGETS = ("sales", "revenue")
GROUPS = ("store_id", "state_id", "cat_id", "dept_id")


@dataclass(frozen=True)
class Settings:
    """Forecast target, day ranges and feature windows.

    Attributes:
        first_day: Sales before this day are dropped before anything is computed.
        last_day: The last training day. Later sales are masked.
        horizon: Number of days to forecast. The last ``horizon`` training days are the validation days.
        base_shift: Offset in days of the first lag and of the end of the rolling windows.
        n_lags: Number of consecutive lags.
        rolling_spans: Window sizes of the rolling means and standard deviations.
        recent_shifts: Offsets in days at which the recent mean windows end. These means are recomputed at inference.
        recent_spans: Window sizes of the recent means.
        tail_days: Number of trailing training days kept with the horizon for inference.
        target: The variable to build features from and predict: ``sales``, or ``revenue`` (sales times price).
        group: The column that partitions a run's outputs. Each value gets its own model and encodings.
    """

    first_day: int = 0
    last_day: int = 1913
    horizon: int = 28
    base_shift: int = 28
    n_lags: int = 15
    rolling_spans: tuple[int, ...] = (7, 14, 30, 60, 180)
    recent_shifts: tuple[int, ...] = (1, 7, 14)
    recent_spans: tuple[int, ...] = (7, 14, 30, 60)
    tail_days: int = 100
    target: str = "sales"
    group: str = "store_id"

    def __post_init__(self) -> None:
        if self.target not in TARGETS or self.group not in GROUPS:
            raise ValueError(
                f"the target must be one of {TARGETS} and the group one of {GROUPS}"
            )
        if not 0 <= self.first_day <= self.last_day:
            raise ValueError("first_day must lie between 0 and last_day")
        if (
            min(
                self.horizon,
                self.base_shift,
                *self.rolling_spans,
                *self.recent_shifts,
                *self.recent_spans,
            )
            < 1
        ):
            raise ValueError("the horizon, shifts and spans must be at least 1")
        if self.base_shift < self.horizon:
            raise ValueError(
                f"base_shift {self.base_shift} is smaller than the horizon {self.horizon}: "
                "the last forecast days would need sales that are not known yet"
            )
        if self.tail_days < self.recent_reach:
            raise ValueError(
                f"tail_days {self.tail_days} is shorter than the {self.recent_reach} days that the recent means need"
            )

    @property
    def end_day(self) -> int:
        """The last day of the horizon."""
        return self.last_day + self.horizon

    @property
    def cutoff_day(self) -> int:
        """The last day before the validation period. Target encodings use no data after it."""
        return self.last_day - self.horizon

    @property
    def lags(self) -> range:
        """The lag offsets, in days."""
        return range(self.base_shift, self.base_shift + self.n_lags)

    @property
    def recent_windows(self) -> list[tuple[int, int]]:
        """The shift and span of each recent mean."""
        return [
            (shift, span) for shift in self.recent_shifts for span in self.recent_spans
        ]

    @property
    def recent_reach(self) -> int:
        """The maximum lookback of the recent means, in days."""
        return max((shift + span - 1 for shift, span in self.recent_windows), default=0)

    @property
    def reach(self) -> int:
        """The maximum lookback of any lag or rolling feature, in days."""
        return max(
            [
                self.recent_reach,
                *self.lags,
                *(self.base_shift + span - 1 for span in self.rolling_spans),
            ]
        )

    def as_of(self, last_day: int) -> Settings:
        """Return a copy with a different last training day. The horizon and cutoff shift accordingly."""
        return replace(self, last_day=last_day)

    def last_days(self, n_days: int) -> Settings:
        """Return a copy limited to the last ``n_days`` training days, so earlier days are never read."""
        return replace(self, first_day=max(self.first_day, self.last_day - n_days + 1))


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with Tweedie loss.

    Attributes:
        rounds: Number of trees.
        learning_rate: Shrinkage applied to each leaf's Newton step.
        max_leaves: Maximum leaves per tree. Trees grow leaf-wise: the highest-gain leaf is split first, at any depth.
        max_depth: Maximum tree depth. 0 means no limit.
        min_leaf_rows: Minimum number of sampled rows per leaf.
        max_bins: Maximum bins per feature, excluding the bin for missing values.
        row_fraction: Fraction of rows sampled for each tree.
        input_fraction: Fraction of features sampled for each tree.
        power: Tweedie variance power, between Poisson (1) and gamma (2).
        seed: Random seed for row and feature sampling, which makes training deterministic.
        report_every: Interval in trees for logging training and validation errors. They are also logged at the end.
        commit_every: Approximate interval in rounds for saving trees. An interrupted run loses at most one interval.
    """

    rounds: int = 1400
    learning_rate: float = 0.03
    max_leaves: int = 2047
    max_depth: int = 0
    min_leaf_rows: int = 4095
    max_bins: int = 100
    row_fraction: float = 0.5
    input_fraction: float = 0.5
    power: float = 1.1
    seed: int = 42
    report_every: int = 100
    commit_every: int = 25

    def __post_init__(self) -> None:
        if not 1 < self.power < 2:
            raise ValueError("the Tweedie power must lie strictly between 1 and 2")
        if not 2 <= self.max_bins <= 255:
            raise ValueError("max_bins must lie between 2 and 255")
        counts = (
            self.rounds,
            self.max_leaves,
            self.min_leaf_rows,
            self.report_every,
            self.commit_every,
        )
        if min(counts) < 1 or self.max_depth < 0:
            raise ValueError(
                "rounds, leaf limits and intervals must be at least 1, and max_depth at least 0"
            )
        if not all(
            0 < fraction <= 1
            for fraction in (self.learning_rate, self.row_fraction, self.input_fraction)
        ):
            raise ValueError(
                "learning_rate, row_fraction and input_fraction must be above 0 and at most 1"
            )


DEFAULTS = Settings()
FULL_BOOSTING = Boosting()

# A few small trees with a high learning rate give a usable model in a few dozen passes over the data.
QUICK_BOOSTING = Boosting(rounds=8, learning_rate=0.5, max_leaves=8, min_leaf_rows=100)

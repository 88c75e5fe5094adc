"""Business parameters of the recommendation job and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

SEED = 42
COHORT_FRACTION = 0.1
HOLDOUT_WEEKS = 1
WINDOW_DAYS = 90
MIN_PURCHASES = 2
NUM_NEIGHBOURS = 200
LIST_LENGTH = 12

TABLE_FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class Settings:
    """Configuration for a run of the recommendation job.

    Attributes:
        sample_fraction: Fraction of customers to sample; 1 includes all customers.
        seed: Random seed for customer sampling.
        holdout_weeks: Number of weeks at the end of the history to hold out for evaluation.
        window_days: Popularity lookback window in days, measured from the last training date.
        min_purchases: Minimum units a customer must have purchased for collaborative filtering.
        neighbours: Number of nearest neighbours used for each customer.
        list_length: Number of articles recommended to each customer.
        table_format: Output table format, ``parquet`` or ``csv``.
    """

    sample_fraction: float = 1.0
    seed: int = SEED
    holdout_weeks: int = HOLDOUT_WEEKS
    window_days: int = WINDOW_DAYS
    min_purchases: int = MIN_PURCHASES
    neighbours: int = NUM_NEIGHBOURS
    list_length: int = LIST_LENGTH
    table_format: str = "parquet"

    def __post_init__(self) -> None:
        if not 0 < self.sample_fraction <= 1:
            raise ValueError(
                f"sample_fraction must lie in (0, 1], not {self.sample_fraction}"
            )
        if self.window_days < 0:
            raise ValueError(
                f"window_days must not be negative, not {self.window_days}"
            )
        for name in ("holdout_weeks", "min_purchases", "neighbours", "list_length"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(f"table_format must be one of {TABLE_FORMATS}")

"""Customer age segments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


@dataclass(frozen=True)
class AgeSegments:
    """Labelled age bins, each excluding its lower edge and including its upper edge."""

    edges: tuple[int, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError(
                "Age segments need rising edges, one more than they have labels"
            )

    def label(self, age_column: str = "age") -> Column:
        """Return the segment label for an age, or null if the age is missing or out of range."""
        age = col(age_column)
        segment = when(age <= self.edges[0], lit(None))
        for upper, label in zip(self.edges[1:], self.labels, strict=True):
            segment = segment.when(age <= upper, label)
        return segment


# Segments for the models, spending reports, colour report and range report, respectively.
GENERATIONS = AgeSegments(
    (0, 25, 40, 60, 120), ("Gen Z", "Millennials", "Gen X", "Seniors")
)
REPORT_GENERATIONS = AgeSegments((0, 25, 40, 60, 100), GENERATIONS.labels)
COLOUR_GENERATIONS = AgeSegments(
    GENERATIONS.edges, ("Gen Z", "Millennials", "Adults", "Seniors")
)
DECADES = AgeSegments(
    (0, 19, 29, 39, 49, 100), ("<20", "20-29", "30-39", "40-49", "50+")
)

NO_GENERATION = "none"


def generation_or_none(column: Column | str = "age_group") -> Column:
    """Return the generation label, replacing null with ``NO_GENERATION``."""
    return coalesce(column, lit(NO_GENERATION))

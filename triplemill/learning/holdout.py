"""Deterministic split of entities into training and holdout sets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring


@dataclass(frozen=True)
class PredictionResult:
    """A model's predictions and its ``quality`` metrics on the holdout set."""

    predictions: DataFrame
    quality: dict[str, float | None]


def is_held_out(id_column: str) -> Column:
    """Return whether an id ends in a digit. This split is independent of entity data and stable as the graph grows."""
    return substring(id_column, -1, 1).between("0", "9")

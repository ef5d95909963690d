"""Correlation that is NULL, not an error, where a column does not vary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over the rows where both are present; NULL if either is constant there."""
    both = a.isNotNull() & b.isNotNull()
    spread = F.stddev_pop(F.when(both, a)) * F.stddev_pop(F.when(both, b))
    return F.covar_pop(a, b) / F.nullif(spread, F.lit(0.0))

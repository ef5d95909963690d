"""Verbal labels for correlation strength."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper cut points of abs(r) and the label below each; at or above the last
# cut point the label is "very strong".  A value equal to a cut point takes
# the stronger label.
STRENGTH_CUTS = [
    (0.16, "very weak"),
    (0.29, "weak"),
    (0.49, "low"),
    (0.69, "moderate"),
    (0.89, "strong"),
]
STRONGEST = "very strong"


def correlation_strength(r: Column) -> Column:
    """Label abs(r); NULL when r is NULL."""
    a = F.abs(r)
    expr = None
    for cut, label in STRENGTH_CUTS:
        expr = F.when(a < cut, label) if expr is None else expr.when(a < cut, label)
    return F.when(r.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(STRONGEST))


def correlation_strength_sql(expr: str) -> str:
    """The same rule as a SQL CASE expression."""
    parts = " ".join(f"WHEN abs({expr}) < {cut} THEN '{label}'" for cut, label in STRENGTH_CUTS)
    return f"CASE WHEN {expr} IS NULL THEN NULL {parts} ELSE '{STRONGEST}' END"

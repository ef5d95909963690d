"""Small string helpers for landed music data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_SEPARATOR = "; "


def year_prefix(col: Column | str) -> Column:
    """Integer of the first four characters of a date string.

    Works for ``YYYY``, ``YYYY-MM`` and ``YYYY-MM-DD``; NULL when the text is
    NULL, shorter than four characters or not a number.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) >= 4, F.substring(c, 1, 4).try_cast("int"))


def split_items(col: Column | str) -> Column:
    """Array of the items of a list joined by exactly ``"; "``.

    A NULL list gives NULL, so ``explode_outer`` keeps one missing item.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, ITEM_SEPARATOR)

"""Column expressions used across the jobs (all JVM-side, no Python UDFs)."""

from loomstat.functions.hashing import name_hash
from loomstat.functions.labels import correlation_strength
from loomstat.functions.text import year_prefix, split_items

__all__ = [
    "name_hash",
    "correlation_strength",
    "year_prefix",
    "split_items",
]

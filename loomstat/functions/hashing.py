"""The 32-bit name hash used as the surrogate key of music tables.

The key of a name is computed over the code points of its lower-cased text:
``h = 0; h = (31 * h + code_point) mod 2**32`` for each character.  A missing
name hashes as the text ``"0"`` (giving 48).  Rock and ROCK share a key; a
trailing space gives another key.  Different names can collide (``an`` and
``c0`` both give 3117), which the constraint report surfaces.

It is a fold over characters, so it runs as a Spark higher-order function
(``aggregate`` over ``split(s, '')``) and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODULUS = 4294967296  # 2**32


def name_hash(col: Column | str) -> Column:
    """Long column: the name hash of a string column."""
    c = F.col(col) if isinstance(col, str) else col
    chars = F.split(F.lower(F.coalesce(c, F.lit("0"))), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda h, ch: F.pmod(h * 31 + F.ascii(ch), F.lit(MODULUS)),
    )


def name_hash_sql(expr: str) -> str:
    """The same hash as a Spark SQL expression string."""
    return (
        f"aggregate(split(lower(coalesce({expr}, '0')), ''), 0L, "
        f"(h, c) -> pmod(h * 31 + ascii(c), {MODULUS}L))"
    )

"""Parser of the landed fuel-economy text lines.

Each line holds ``mpg cylinders displacement horsepower weight acceleration
model_year origin`` and a quoted car name.  Tokens are maximal runs of
non-white-space characters, except that a run from one double quote to the
next is a single token that keeps its quotes.  Horsepower may be ``?``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r'(".*?"|\S+)'

NUMERIC_COLUMNS = [
    ("mpg", "double"),
    ("cylinders", "int"),
    ("displacement", "double"),
    ("horsepower", "double"),
    ("weight", "double"),
    ("acceleration", "double"),
    ("model_year", "int"),
    ("origin", "int"),
]
CAR_COLUMNS = [c for c, _ in NUMERIC_COLUMNS]
#: Digits with an optional sign and decimal point; NaN, exponents and type suffixes are no numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
MISSING_TOKEN = "?"
MAY_BE_MISSING = {"horsepower"}


@dataclass
class ParsedCars:
    cars: DataFrame          # line_id + typed columns + car_name
    quarantine: DataFrame    # line_id, line, reason
    missing_cells: DataFrame  # line_id, column_name


def _tokens(lines: DataFrame) -> DataFrame:
    """Lines with their tokens ``t``, typed values, and ``reason`` and ``column_name`` of the first fault.

    A line with a fault other than ``missing_cell`` does not parse.
    """
    tokens = F.regexp_extract_all(F.coalesce(F.col("line"), F.lit("")), F.lit(TOKEN_PATTERN), 1)
    # the optimizer copies an expression into the filters that use it, but not one behind an explode
    tok = lines.select("line_id", "line", F.explode(F.array(tokens)).alias("t"))
    typed, bad, missing = [], F.lit(None).cast("string"), F.lit(None).cast("string")
    for i, (name, kind) in reversed(list(enumerate(NUMERIC_COLUMNS))):
        token = F.try_element_at(F.col("t"), F.lit(i + 1))
        number = F.when(token.rlike(NUMBER_PATTERN), token).try_cast("double")
        value = number.try_cast(kind) if kind == "int" else F.when(F.abs(number) < float("inf"), number)
        typed.append(value.alias(name))
        asks = (token == MISSING_TOKEN) if name in MAY_BE_MISSING else F.lit(False)
        bad = F.when(value.isNull() & ~asks, name).otherwise(bad)
        missing = F.when(asks, name).otherwise(missing)
    name_tok = F.try_element_at(F.col("t"), F.lit(9))
    quoted = (F.length(name_tok) >= 2) & name_tok.startswith('"') & name_tok.endswith('"')
    reason = (F.when(F.size("t") == 0, "empty").when(F.size("t") != 9, "token_count")
              .when(~quoted, "name_unquoted").when(bad.isNotNull(), "not_a_number").when(missing.isNotNull(), "missing_cell"))
    found = tok.select("line_id", "line", *reversed(typed), name_tok.alias("car_name"), reason.alias("reason"),
                       bad.alias("_bad"), missing.alias("_missing"))
    column = F.when(F.col("reason") == "not_a_number", F.col("_bad")).when(F.col("reason") == "missing_cell", F.col("_missing"))
    return found.withColumn("column_name", column).drop("_bad", "_missing")


def parse_car_lines(lines: DataFrame) -> ParsedCars:
    """Typed car rows, the lines that do not parse, and the ``?`` cells."""
    found = _tokens(lines)
    parses = F.col("reason").isNull() | (F.col("reason") == "missing_cell")
    missing = found.where("reason = 'missing_cell'").select("line_id", "column_name")
    return ParsedCars(found.where(parses).select("line_id", *CAR_COLUMNS, "car_name"),
                      found.where(~parses).select("line_id", "line", "reason"), missing)


def reject_report(lines: DataFrame) -> DataFrame:
    """One row per line that does not parse or has a missing cell: line_id, reason, column_name, line."""
    return _tokens(lines).where("reason is not null").select("line_id", "reason", "column_name", "line")


def complete_cars(cars: DataFrame) -> DataFrame:
    """Rows with no NULL column."""
    return cars.dropna(subset=CAR_COLUMNS + ["car_name"])

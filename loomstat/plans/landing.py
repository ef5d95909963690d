"""Landed records that cleaning drops or blanks, across the tables of several jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.plans.music import EFFECT_CODES
from loomstat.plans.sleep import PRESSURE_PATTERN
from loomstat.session import materialize
from loomstat.sources import landed


def _faults(table: DataFrame, name: str, key: str, rules: dict[str, tuple[Column, Column | None]]) -> DataFrame:
    """A row for each record and reason whose condition holds, with the value that is at fault."""
    none = F.lit(None).cast("string")
    found = F.array(*[F.when(holds, F.struct(F.lit(reason).alias("reason"), (none if value is None else value).alias("value")))
                      for reason, (holds, value) in rules.items()])
    return table.select(F.lit(name).alias("table_name"), F.col(key).alias("record_id"), F.inline(F.array_compact(found)))


def reject_report(sleep: DataFrame, surveys: DataFrame, images: DataFrame) -> DataFrame:
    """One row per record and reason: table_name, record_id, reason, value.

    Sleep records with a missing or unreadable blood pressure, survey forms
    without age, genre or a known music effect, and images whose bytes don't
    fit their size.  ``value`` is the text or number of bytes at fault.
    """
    pressure, effects, size = F.col("blood_pressure"), F.col("music_effects"), F.length("data")
    wanted = F.col("height").cast("long") * F.col("width") * F.col("n_channels")
    return reduce(DataFrame.unionByName, [
        _faults(sleep, "sleep_records", "person_id", {
            "pressure_missing": (pressure.isNull(), None), "pressure_malformed": (~pressure.rlike(PRESSURE_PATTERN), pressure)}),
        _faults(surveys, "survey_responses", "line_no", {
            "age_missing": (F.col("age").isNull(), None), "effects_missing": (effects.isNull(), None),
            "effects_unknown": (~effects.isin(*EFFECT_CODES), effects), "genre_missing": (F.col("fav_genre").isNull(), None)}),
        _faults(images, "grain_images", "image_id", {"byte_length": (size != wanted, size.cast("string"))})])


def landing_reject_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the report of today's landed tables and return it."""
    report = reject_report(landed.sleep_records(spark, data_dir), landed.survey_responses(spark, data_dir),
                           landed.grain_images(spark, data_dir))
    return materialize(report, "landing-rejects")

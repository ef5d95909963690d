"""Expected-result SQL (DuckDB dialect) for the sleep cleaning and profiling jobs."""

from __future__ import annotations

from loomstat.sources.schemas import SLEEP_RECORDS, SURVEY_RESPONSES

_PRESSURE = r"'^\s*(\d+)\s*/\s*(\d+)\s*$'"

_CLEAN = f"""
clean AS (
    SELECT person_id, gender, age, occupation, sleep_duration, quality_of_sleep, physical_activity_level,
           stress_level,
           CASE WHEN bmi_category = 'Normal Weight' THEN 'Normal' ELSE bmi_category END AS bmi_category,
           CASE WHEN regexp_matches(blood_pressure, {_PRESSURE})
                THEN TRY_CAST(regexp_extract(blood_pressure, {_PRESSURE}, 1) AS INTEGER) END AS systolic,
           CASE WHEN regexp_matches(blood_pressure, {_PRESSURE})
                THEN TRY_CAST(regexp_extract(blood_pressure, {_PRESSURE}, 2) AS INTEGER) END AS diastolic,
           heart_rate, daily_steps,
           CASE sleep_disorder WHEN 'Sleep Apnea' THEN 0 WHEN 'Insomnia' THEN 1 WHEN 'None' THEN 2 END AS target
    FROM sleep_records
)"""

SLEEP_CLEAN_SQL = "WITH " + _CLEAN + "\nSELECT * FROM clean"

CATEGORY_SUMMARY_SQL = """
WITH long AS (
    SELECT 'gender' AS variable, gender AS value FROM sleep_records
    UNION ALL SELECT 'occupation', occupation FROM sleep_records
    UNION ALL SELECT 'bmi_category', bmi_category FROM sleep_records
    UNION ALL SELECT 'sleep_disorder', sleep_disorder FROM sleep_records
)
SELECT variable, value, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY variable) AS share
FROM long WHERE value IS NOT NULL GROUP BY variable, value"""

RARE_OCCUPATION_SHARE_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE occupation IN ('Software Engineer', 'Scientist', 'Sales Representative', 'Manager'))
           AS n_in,
       CASE WHEN count(*) > 0 THEN
           count(*) FILTER (WHERE occupation IN ('Software Engineer', 'Scientist', 'Sales Representative', 'Manager'))
           / count(*) END AS share
FROM sleep_records"""

LABEL_CODES_SQL = "WITH " + _CLEAN + """,
long AS (
    SELECT DISTINCT 'gender' AS variable, gender AS value FROM clean WHERE gender IS NOT NULL
    UNION SELECT DISTINCT 'occupation', occupation FROM clean WHERE occupation IS NOT NULL
    UNION SELECT DISTINCT 'bmi_category', bmi_category FROM clean WHERE bmi_category IS NOT NULL
)
SELECT variable, value, CAST(row_number() OVER (PARTITION BY variable ORDER BY value) - 1 AS INTEGER) AS code
FROM long"""


def _profile(table: str, schema) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"count(*) AS n_rows, count({f.name}) AS non_null FROM {table}"
        for f in schema.fields)


NULL_PROFILE_SQL = _profile("sleep_records", SLEEP_RECORDS) + " UNION ALL " + _profile(
    "survey_responses", SURVEY_RESPONSES)

"""File sinks: headed CSV and JSON records.

CSV round trips must keep NULL apart from the empty string, and survive
quotes, commas, tabs, line breaks and non-ASCII text, so the options below are
set explicitly on both the write and the read side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# NULL is written as an empty unquoted field and the empty string as "".  On
# read, Spark would turn both into the same text, so a quoted empty field is
# read as this marker (a NUL character cannot occur in the landed text) and
# mapped back to the empty string.
EMPTY_MARKER = "\u0000empty\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "quoteAll": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV folder (no index column)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder written by :func:`write_csv`."""
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("emptyValue", EMPTY_MARKER)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])


#: Texts that stand for a missing value in files of spreadsheets and data frames; the first is the empty field.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]


def read_csv_with_tokens(spark: SparkSession, path: str, schema: StructType, null_tokens: list[str] | None = None) -> DataFrame:
    """Read a headed CSV, taking every cell whose whole text is one of ``null_tokens`` as missing.

    Case and spaces count.  Other cells keep their text, or are cast to the
    column's type, where an empty field is always missing; one that doesn't fit
    the type fails the read, and so does a header with other names than ``schema``.
    """
    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    texts = StructType([StructField(f.name, StringType()) for f in schema.fields])
    cells = read_csv(spark, path, texts)

    def value(field: StructField) -> Column:
        cell = F.coalesce(F.col(f"`{field.name}`"), F.lit(""))
        missing = tokens if isinstance(field.dataType, StringType) else ["", *tokens]
        return F.when(~cell.isin(missing), cell).cast(field.dataType).alias(field.name)

    return cells.select(*map(value, schema.fields))


#: Rows of a compressed file, at most; readers can't share out the rows of one.
COMPRESSED_FILE_ROWS = 1_000_000


def write_json_records(df: DataFrame, path: str, compressed: bool = False) -> None:
    """One JSON object per row, NULL fields written as ``null``.

    ``compressed`` writes gzip files.  Every record repeats the field names, so
    plain text takes many times the room.
    """
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if compressed:
        writer = writer.option("compression", "gzip").option("maxRecordsPerFile", COMPRESSED_FILE_ROWS)
    writer.json(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)

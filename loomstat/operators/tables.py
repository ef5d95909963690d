"""Keyed tables on Parquet: snapshots, upserts, insert-or-ignore.

Plain Parquet has no MERGE, and a job cannot overwrite the folder it reads.
A stored table is therefore a folder of numbered snapshots::

    <root>/<table>/v000000/  v000001/ ...

A snapshot counts only once Spark's committer has written its ``_SUCCESS``
marker, so the previous snapshot stays intact until a new write commits, and a
restart after a failed write simply rewrites the uncommitted number.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


PENDING = "_PENDING"


def _committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            done = fs.exists(Path(status.getPath(), "_SUCCESS"))
            pending = fs.exists(Path(status.getPath(), PENDING))
            if done and not pending:
                versions.append(int(name[1:]))
    return sorted(versions)


@dataclass
class TableSpec:
    """Declared layout of a stored table and the rules it must satisfy."""

    name: str
    schema: T.StructType
    key: list[str]
    lengths: dict[str, int] = field(default_factory=dict)
    nullable: set[str] = field(default_factory=set)
    # (child columns, parent table, parent columns, blocking)
    foreign_keys: list[tuple[list[str], str, list[str], bool]] = field(default_factory=list)
    # (id column, name column) pairs whose ids are name hashes
    hashed_names: list[tuple[str, str]] = field(default_factory=list)


class TableStore:
    """Snapshot-versioned Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        return _committed_versions(self.spark, self.table_dir(name))

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, spec: TableSpec) -> DataFrame:
        versions = self.versions(spec.name)
        if not versions:
            return self.spark.createDataFrame([], spec.schema)
        path = f"{self.table_dir(spec.name)}/v{versions[-1]:06d}"
        return self.spark.read.schema(spec.schema).parquet(path)

    def create_if_absent(self, spec: TableSpec) -> None:
        """Write an empty typed snapshot when the table has none."""
        if not self.exists(spec.name):
            self.write(spec, self.spark.createDataFrame([], spec.schema))

    def read_before(self, spec: TableSpec, version: int) -> DataFrame:
        """The latest committed snapshot numbered below ``version`` (empty if none)."""
        older = [v for v in self.versions(spec.name) if v < version]
        if not older:
            return self.spark.createDataFrame([], spec.schema)
        path = f"{self.table_dir(spec.name)}/v{older[-1]:06d}"
        return self.spark.read.schema(spec.schema).parquet(path)

    def write_version(self, spec: TableSpec, df: DataFrame, version: int) -> str:
        """Commit ``df`` as snapshot ``version``, replacing an earlier try of it."""
        path = f"{self.table_dir(spec.name)}/v{version:06d}"
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        df.select(*cols).write.mode("overwrite").parquet(path)
        return path

    def _next_path(self, spec: TableSpec) -> str:
        fs, jpath = _fs(self.spark, self.table_dir(spec.name))
        used = []
        if fs.exists(jpath):
            used = [int(st.getPath().getName()[1:]) for st in fs.listStatus(jpath)
                    if st.getPath().getName()[1:].isdigit()]
        return f"{self.table_dir(spec.name)}/v{(max(used) + 1 if used else 0):06d}"

    def stage(self, spec: TableSpec, df: DataFrame) -> str:
        """Write ``df`` as a snapshot that readers ignore until :meth:`commit`.

        The pending marker is created before the data is written, so a crash
        at any point leaves nothing visible.
        """
        path = self._next_path(spec)
        fs, jpath = _fs(self.spark, path)
        fs.mkdirs(jpath)
        fs.create(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, PENDING), True).close()
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        df.select(*cols).write.mode("append").parquet(path)
        return path

    def read_staged(self, spec: TableSpec, path: str) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(path)

    def commit(self, path: str) -> None:
        """Make a staged snapshot visible by removing its pending marker."""
        fs, jpath = _fs(self.spark, path)
        fs.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, PENDING), False)

    def write(self, spec: TableSpec, df: DataFrame) -> str:
        """Commit ``df`` as the next snapshot; the old one stays readable."""
        versions = self.versions(spec.name)
        nxt = versions[-1] + 1 if versions else 0
        path = f"{self.table_dir(spec.name)}/v{nxt:06d}"
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        df.select(*cols).write.mode("overwrite").parquet(path)
        return path

    def insert_new(self, spec: TableSpec, batch: DataFrame) -> DataFrame:
        """Add the keys of ``batch`` that aren't stored yet as new files of the latest snapshot; return the table.

        For tables whose columns are all part of the key.  Stored files are not written again.
        """
        self.create_if_absent(spec)
        path = f"{self.table_dir(spec.name)}/v{self.versions(spec.name)[-1]:06d}"
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        new_rows(self.read(spec), batch, spec.key).select(*cols).write.mode("append").parquet(path)
        return self.read(spec)


def latest_per_key(batch: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple wins.

    ``max_by`` is a partial aggregate, so a key holding a large share of the
    rows is combined map-side before the shuffle instead of landing whole on
    one task.
    """
    others = [c for c in batch.columns if c not in key]
    if not others:
        return batch.select(*key).distinct()
    packed = F.struct(*[F.col(c) for c in others])
    rank = F.struct(*[F.col(c) for c in order])
    agg = batch.groupBy(*key).agg(F.max_by(packed, rank).alias("_row"))
    return agg.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])


def upsert(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows whose key is absent from the batch, plus every batch row.

    The batch must already hold one row per key (see :func:`latest_per_key`).
    Stored rows are never deleted; a rerun with the same batch gives the same
    table.
    """
    kept = stored.join(batch.select(*key), on=key, how="left_anti")
    return kept.unionByName(batch.select(*stored.columns))


def new_rows(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """The distinct keys of ``batch`` that are not stored yet."""
    return batch.select(*key).distinct().join(stored.select(*key), on=key, how="left_anti")


def insert_ignore(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows plus batch rows whose key pair is not stored yet."""
    return stored.select(*key).unionByName(new_rows(stored, batch, key))


VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("blocking", T.BooleanType()),
])


def constraint_violations(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    specs: dict[str, TableSpec],
    non_blocking: set[tuple[str, str, str]] = frozenset(),
    name_sources: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """One row per violated (table, rule, column) with its offending row count.

    Rules: ``not_null``, ``length`` (text longer than its declared limit),
    ``primary_key`` (rows in a key held by more than one row),
    ``foreign_key`` (child rows whose value is absent from the parent) and
    ``hash_collision`` (rows of an id shared by different lower-cased names).
    Each rule is one aggregate or anti join; nothing is collected.
    ``name_sources`` gives, per table, the (id, name) rows a hash collision is
    judged on when the table itself keeps one name per id.
    """
    name_sources = name_sources or {}
    parts: list[DataFrame] = []
    for name, spec in specs.items():
        df = tables[name]
        # not_null and length: one pass with conditional counts.
        aggs = []
        labels = []
        for f in spec.schema.fields:
            if f.name not in spec.nullable:
                aggs.append(F.count_if(F.col(f.name).isNull()))
                labels.append(("not_null", f.name))
            if f.name in spec.lengths:
                aggs.append(F.count_if(F.length(F.col(f.name)) > spec.lengths[f.name]))
                labels.append(("length", f.name))
        if aggs:
            row = df.agg(*[a.alias(f"c{i}") for i, a in enumerate(aggs)])
            stack = ", ".join(
                f"'{rule}', '{col}', c{i}" for i, (rule, col) in enumerate(labels)
            )
            parts.append(
                row.selectExpr(f"stack({len(labels)}, {stack}) AS (rule, column_name, violations)")
                .select(F.lit(name).alias("table_name"), "rule", "column_name", "violations")
            )
        # primary_key: rows in a duplicated key.
        dup = (
            df.groupBy(*spec.key).count().where(F.col("count") > 1)
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("violations"))
        )
        parts.append(dup.select(
            F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"),
            F.lit(",".join(spec.key)).alias("column_name"), "violations"))
        # foreign_key: child rows without a parent.
        for child_cols, parent, parent_cols, _blocking in spec.foreign_keys:
            parent_df = tables[parent].select(
                *[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).distinct()
            orphans = df.select(*child_cols).join(parent_df, on=child_cols, how="left_anti")
            parts.append(orphans.agg(F.count("*").alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                F.lit(",".join(child_cols)).alias("column_name"), "violations"))
        # hash_collision: one id from different lower-cased names.
        for id_col, name_col in spec.hashed_names:
            per_id = name_sources.get(name, df).groupBy(id_col).agg(
                F.count_distinct(F.lower(F.col(name_col))).alias("names"),
                F.count("*").alias("rows"))
            coll = per_id.where(F.col("names") > 1).agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations"))
            parts.append(coll.select(
                F.lit(name).alias("table_name"), F.lit("hash_collision").alias("rule"),
                F.lit(id_col).alias("column_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.where(F.col("violations") > 0)
    blocking = F.lit(True)
    for table, rule, col in non_blocking:
        blocking = F.when(
            (F.col("table_name") == table) & (F.col("rule") == rule) & (F.col("column_name") == col),
            F.lit(False)).otherwise(blocking)
    blocking = F.when(F.col("rule") == "hash_collision", F.lit(False)).otherwise(blocking)
    return out.select("table_name", "rule", "column_name",
                      F.col("violations").cast("long").alias("violations"),
                      blocking.alias("blocking"))

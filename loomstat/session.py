"""Session helpers: where jobs keep the tables and files they write.

Jobs never invent a machine-local folder.  They write below the shared folder
the cluster names in ``spark.checkpoint.dir`` (or below ``loomstat.store.dir``
when that is set), each run in a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORE_CONF = "loomstat.store.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not ckpt:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or loomstat.store.dir) "
            "to a folder every executor can reach"
        )
    return ckpt.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write below the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = f"{shared_dir(spark)}/rdd-checkpoints"
    sc.setCheckpointDir(target)
    return target


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/loomstat/{name}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of a landed input table inside a data folder."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def materialize(df, name: str):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Cuts lineage like ``checkpoint()``, but computes the plan a single time and
    keeps the result columnar.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

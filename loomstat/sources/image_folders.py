"""Folders of image files, one sub-folder per class."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: PNG colour types by number of channels.
COLOUR_TYPES = {1: 0, 3: 2, 4: 6}
#: Splits of image files that one task reads.  Spark counts a small file as 4 MB, so its own splits hold few images.
SPLITS_PER_TASK = 32


def png_bytes(data: bytes, height: int, width: int, n_channels: int) -> bytes:
    """An image of row-major grey, BGR or BGRA bytes as a PNG file, without loss."""
    if n_channels not in COLOUR_TYPES or not height or not width:
        raise ValueError(f"no image file can hold {height} x {width} pixels of {n_channels} channels")
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, n_channels)
    if n_channels > 1:
        pixels = pixels[..., [2, 1, 0, 3][:n_channels]]
    lines = np.insert(pixels.reshape(height, -1), 0, 0, axis=1)  # each line starts with its filter, 0 for none

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">2I5B", width, height, 8, COLOUR_TYPES[n_channels], 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(lines.tobytes()))
            + chunk(b"IEND", b""))


def _located(spark: SparkSession, path: str):
    """File system and full address of a folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files, files.makeQualified(folder)


def write_image_folder(images: DataFrame, path: str, class_name: Column) -> int:
    """Write each image to ``path/<class>/<image_id>.png``; returns how many were written.

    ``images`` holds image_id (unique), height, width, n_channels and data.
    Images without a class, or whose bytes don't fit their size, are left out.
    A repeated task writes the same files again.
    """
    uri = _located(images.sparkSession, path)[1].toUri()
    address = uri.getPath() if uri.getScheme() == "file" else uri.toString()
    fits = F.length("data") == F.col("height") * F.col("width") * F.col("n_channels")
    rows = images.select("image_id", "height", "width", "n_channels", "data", class_name.alias("class_name")).where(
        fits & ~F.col("class_name").isin("", ".", "..") & F.col("image_id").isNotNull())

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(address)
        for batch in batches:
            for name in batch["class_name"].unique():
                files.create_dir(f"{root}/{name}")
            for row in batch.itertuples():
                with files.open_output_stream(f"{root}/{row.class_name}/{row.image_id}.png") as out:
                    out.write(png_bytes(row.data, row.height, row.width, row.n_channels))
            yield pd.DataFrame({"written": [len(batch)]})

    return rows.mapInPandas(save, "written long").agg(F.sum("written")).first()[0] or 0


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """One row per image file below ``path``: file_name, class_name, label, height, width, n_channels, data.

    The class is the name of the folder directly below ``path``; ``label`` is
    its place, from 0, among all class folders in code-point order.  ``data``
    holds the pixels row by row, as grey, BGR or BGRA bytes.  A file that is no
    image has a height and width of -1 and no data.  Files whose names begin
    with a dot or an underscore are skipped.
    """
    files, folder = _located(spark, path)
    classes = sorted(f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory())
    if not classes:
        return spark.createDataFrame([], "file_name string, class_name string, label int, height int, width int, "
                                         "n_channels int, data binary")
    found = spark.read.format("image").option("recursiveFileLookup", True).load(f"{path.rstrip('/')}/*/")
    tasks = max(4 * spark.sparkContext.defaultParallelism, found.rdd.getNumPartitions() // SPLITS_PER_TASK)
    found = found.coalesce(tasks)
    # the source gives addresses, in which a plus sign stands for itself
    plain = F.regexp_replace("image.origin", r"^[^:/]+:(//[^/]*)?", "")
    parts = F.transform(F.split(plain, "/"), lambda part: F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B"))))
    depth = len(folder.toUri().getPath().split("/"))
    return found.select(parts.alias("parts"), "image.*").select(
        F.element_at("parts", -1).alias("file_name"), F.element_at("parts", depth + 1).alias("class_name"),
        "height", "width", F.col("nChannels").alias("n_channels"), "data").select(
        "file_name", "class_name", (F.array_position(F.lit(classes), F.col("class_name")) - 1).cast("int").alias("label"),
        "height", "width", "n_channels", "data")

"""Image folders and scoring with a supplied model; all images here are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F
from loomstat.operators.scoring import score_images, softmax
from loomstat.session import new_run_dir
from loomstat.sources.image_folders import read_image_folder, write_image_folder

IMAGES = "image_id long, class string, height int, width int, n_channels int, data binary"


def test_images_come_back_from_their_folders(spark):
    rng = np.random.default_rng(4)
    names = ["b c", "B", "_x+y", "a=1", "Körner", "50%", "b c", "B", "B"]
    shapes = [(3, 5, 3), (1, 1, 1), (4, 2, 4), (2, 2, 3), (7, 3, 3), (2, 3, 1), (2, 2, 3), (2, 2, 3), (2, 2, 3)]
    rows = [(i, name, *shape, rng.bytes(int(np.prod(shape)))) for i, (name, shape) in enumerate(zip(names, shapes))]
    rows[7] = (7, *rows[8][1:])  # the same bytes twice
    left_out = [(20, "B", 2, 2, 3, bytes(11)), (21, "", 1, 1, 1, b"a"), (22, None, 1, 1, 1, b"a"), (23, "..", 1, 1, 1, b"a")]
    path = new_run_dir(spark, "test-images")
    assert write_image_folder(spark.createDataFrame(rows + left_out, IMAGES), path, F.col("class")) == len(rows)
    order = sorted(set(names))
    got = sorted((int(r.file_name.split(".")[0]), r.class_name, r.label, r.height, r.width, r.n_channels, bytes(r.data))
                 for r in read_image_folder(spark, path).collect())
    assert got == [(r[0], r[1], order.index(r[1]), *r[2:]) for r in rows]


def test_a_task_reads_many_small_files(spark, tmp_path):
    images = spark.range(200).selectExpr("id image_id", "1 height", "1 width", "1 n_channels", "unhex('07') data", "'a' class")
    write_image_folder(images, str(tmp_path), F.col("class"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")  # a split for each file
    try:
        loaded = read_image_folder(spark, str(tmp_path))
        assert loaded.rdd.getNumPartitions() == min(200, 4 * spark.sparkContext.defaultParallelism)
        assert loaded.count() == 200
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_any_model_scores_images(spark):
    images = spark.createDataFrame([(i, i % 2, [float(i), 1.0, 0.0, -1.0]) for i in range(7)],
                                   "image_id long, label int, pixels array<float>")

    def load():
        return lambda x: np.stack([x[:, 0, 0], x.sum(axis=(1, 2)) * 0 + 3, x[:, 1, 1]], axis=1)

    for batch_rows in (2, 100):
        for row in score_images(images, load, 2, 2, batch_rows).collect():
            powers = np.exp([row.image_id, 3, -1])
            assert np.allclose(row.probabilities, powers / powers.sum())
            assert row.predicted == (0 if row.image_id >= 3 else 1)


def test_very_large_logits_give_probabilities():
    got = softmax(np.array([[1e308, -1e308, 0], [np.inf, 5, -np.inf], [-1e308, -1e308, -np.inf]]))
    assert np.allclose(got[:2], [[1, 0, 0], [1, 0, 0]]) and np.allclose(got.sum(axis=1), 1)

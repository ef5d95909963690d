"""Class probabilities of images by any model that the caller brings along."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Turns images (n x height x width) into logits (n x classes).
Model = Callable[[np.ndarray], np.ndarray]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities of each row; infinite logits count as the largest numbers there are."""
    bounded = np.nan_to_num(np.asarray(logits, dtype=float), nan=np.nan) / 2  # halved, so that differences stay finite
    powers = np.exp(2 * np.maximum(bounded - bounded.max(axis=1, keepdims=True), -1e3))
    return powers / powers.sum(axis=1, keepdims=True)


def score_images(images: DataFrame, load_model: Callable[[], Model], height: int, width: int,
                 batch_rows: int = 256) -> DataFrame:
    """image_id, label, probabilities and predicted, the first class of the largest probability.

    ``images`` holds image_id, label and pixels, row by row.  ``load_model`` is
    called once by each worker that scores, so a large model can be read from
    shared storage there instead of being sent with every task.
    """
    def predictor():
        model = load_model()
        return lambda pixels: softmax(model(pixels))

    score = predict_batch_udf(predictor, return_type=ArrayType(DoubleType()), batch_size=batch_rows,
                              input_tensor_shapes=[[height, width]])
    scored = images.select("image_id", "label", score("pixels").alias("probabilities"))
    return scored.withColumn("predicted", (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int"))

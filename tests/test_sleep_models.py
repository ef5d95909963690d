"""Sleep classifiers and imputation: quality on held-out rows, invariants."""

import inspect

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from loomstat.plans import sleep


@pytest.fixture(scope="module")
def scaled(spark):
    return sleep._scaled(spark, data_dir("sf0.01"))


def accuracy(df):
    return df.agg(F.avg((F.col("predicted") == F.col("target")).cast("double"))).first()[0]


@pytest.mark.parametrize("kind", ["svm", "boosted", "forest"])
def test_classifier_test_accuracy(scaled, kind):
    pred = sleep.classify(scaled, kind)
    assert accuracy(pred) >= 0.85
    test_ids = scaled.where("split = 'test' AND target IN (0, 1)").select("person_id")
    assert pred.select("person_id").exceptAll(test_ids).count() == 0
    assert pred.count() == test_ids.count()
    if kind != "svm":
        bad = pred.where(((F.col("probability") > 0.5).cast("int") != F.col("predicted"))
                         | (F.col("probability") < 0) | (F.col("probability") > 1))
        assert bad.count() == 0


def test_svm_score_sign_matches_prediction(scaled):
    pred = sleep.classify(scaled, "svm", {"kernel": "linear"})
    assert pred.where(((F.col("score") > 0).cast("int") != F.col("predicted"))).count() == 0


def test_minmax_scale_fits_on_train_only(spark):
    c = sleep._cleaned(spark, data_dir("sf0.01"))
    scaled = sleep.minmax_scale(sleep.one_hot(c), sleep.split(c))
    train = scaled.where("split = 'train'")
    row = train.agg(F.min("age"), F.max("age")).first()
    assert (row[0], row[1]) == (0.0, 1.0)


def test_forest_impute_keeps_observed_targets(spark):
    enc = sleep.one_hot(sleep._cleaned(spark, data_dir("sf0.01")))
    out = sleep.forest_impute(enc).join(enc.select("person_id", "target"), "person_id")
    assert out.where("NOT imputed AND target_filled <> target").count() == 0
    assert out.where("imputed <> (target IS NULL)").count() == 0
    assert out.where("target_filled IS NULL").count() == 0


def test_forest_impute_held_out_accuracy(spark):
    enc = sleep.one_hot(sleep._cleaned(spark, data_dir("sf0.01"))).where("target IS NOT NULL")
    held = enc.where(F.xxhash64("person_id") % 5 == 0)
    masked = enc.withColumn("target", F.when(F.xxhash64("person_id") % 5 == 0, F.lit(None)).otherwise(F.col("target")))
    out = sleep.forest_impute(masked).join(held.select("person_id", F.col("target").alias("truth")), "person_id")
    acc = out.agg(F.avg((F.col("target_filled") == F.col("truth")).cast("double"))).first()[0]
    assert acc >= 0.85


def test_cross_val_accuracy_means(scaled):
    out = sleep.cross_val_accuracy(scaled).toPandas()
    summary = out[out["fold"].isna()].set_index("model")
    assert set(summary.index) == {"svm", "boosted", "forest"}
    assert (summary["accuracy"] >= 0.85).all()
    per_fold = out[out["fold"].notna()]
    assert per_fold.groupby("model").size().eq(10).all()


def test_grid_search_scores_every_combination(scaled):
    out = sleep.grid_search(scaled).toPandas()
    assert out.groupby("model").size().to_dict() == {"svm": 100, "boosted": 240, "forest": 81}
    assert out["params"].groupby(out["model"]).nunique().sum() == 421
    assert out["mean_accuracy"].between(0.5, 1).all() and out["is_best"].sum() == 3
    best = out[out["is_best"]].set_index("model")["mean_accuracy"]
    assert (best >= 0.88).all()


def test_split_comparison_uses_ten_folds():
    assert inspect.signature(sleep.split_comparison).parameters["k"].default == 10


def test_folds_are_fitted_in_few_tasks(spark, monkeypatch):
    rows = spark.range(2000).selectExpr("id person_id", "'train' split", "rand(1) x", "cast(id % 2 as int) target")
    tasks = []

    class Perfect:
        def score(self, held_out):
            return held_out.withColumn("predicted", F.col("target"))

    def fit(kind, train, *rest):
        tasks.append(train.rdd.getNumPartitions())
        return Perfect()

    monkeypatch.setattr(sleep, "_fit", fit)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # stored rows come back in many splits
    try:
        out = sleep.cross_val_accuracy(rows, k=2)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks == [1] * 6 and {r.accuracy for r in out.collect()} == {1.0}


def test_encoded_correlation_matches_pandas(spark):
    enc = sleep.one_hot(sleep._cleaned(spark, data_dir("sf0.01")))
    got = {(r.x, r.y): r.r for r in sleep.encoded_correlation(enc).collect()}
    pdf = enc.drop("person_id").toPandas().astype(float)
    want = pdf.corr(min_periods=2)
    cols = list(pdf.columns)
    assert len(got) == len(cols) * (len(cols) - 1)
    for (x, y), r in got.items():
        w = want.loc[x, y]
        if pdf[x].std() == 0 or pdf[y].std() == 0:
            assert r is None
        else:
            assert abs(r - w) < 1e-9
            assert got[(y, x)] == r


def test_indicators_hold_the_classifiers_levels(spark):
    rows = [(1, "F", "b", "x", 0), (2, "M", "a", None, 1), (3, "M", "c", "y", 2), (4, "f", None, "x", None)]  # made up
    table = spark.createDataFrame(rows, "person_id long, gender string, occupation string, bmi_category string, target int")
    got = {r.person_id: tuple(r)[1:] for r in sleep.indicator_encode(table).collect()}
    assert got == {1: ([1, 0], [0, 1], [1]), 2: ([0, 1], [1, 0], [0]), 3: ([0, 1], [0, 0], [0]), 4: ([0, 0], [0, 0], [1])}
    assert sleep.indicator_encode(table.where("target is null")).first()[1:] == ([], [], [])


def test_chained_impute_on_held_out_values(spark):
    cleaned = sleep._cleaned(spark, data_dir("sf0.01"))
    out = F.xxhash64("person_id") % 5
    hidden = cleaned.withColumns({c: F.when(out != i, F.col(c)) for i, c in enumerate(["systolic", "diastolic", "target"])})
    got = sleep.chained_impute(hidden).toPandas().set_index("person_id")
    truth, given = (t.toPandas().set_index("person_id").loc[got.index] for t in (cleaned, hidden))
    for column in ("systolic", "diastolic", "target"):
        missing, tested = given[column].isna(), given[column].isna() & truth[column].notna()
        assert got[column].notna().all() and set(got[column]) <= set(given[column].dropna())
        assert (got[column][~missing] == given[column][~missing]).all()
        assert (got["imputed"].map(lambda names: column in names) == missing).all()
        error = (got[column] - truth[column])[tested].abs()
        if column == "target":
            assert (error == 0).mean() >= 0.85
        else:
            assert error.mean() < (truth[column][tested] - given[column].median()).abs().mean()


def test_chained_impute_leaves_a_column_without_values(spark):
    empty = sleep._cleaned(spark, data_dir("sf0.001")).withColumn("diastolic", F.lit(None).cast("int"))
    rows = sleep.chained_impute(empty, trees=5).collect()
    assert all(r.diastolic is None and r.systolic is not None and "diastolic" not in r.imputed for r in rows)

"""Statistics operators on small cases with known answers."""

import math

import numpy as np
import pytest
from loomstat.operators.ordinal import seeded_order, with_position
from loomstat.operators.quantiles import cunnane_fraction, exact_quantiles
from loomstat.plans import fuel


def ones_to_ten(spark, col="mpg"):
    return spark.createDataFrame([(float(i),) for i in range(1, 11)], f"{col} double")


def test_quantiles_linear_and_cunnane(spark):
    q = exact_quantiles(ones_to_ten(spark, "v"), "v", [0.25, 0.75], methods=("linear", "cunnane"))
    got = {r.p: (round(r.linear, 6), round(r.cunnane, 6)) for r in q.collect()}
    assert got == {0.25: (3.25, 2.95), 0.75: (7.75, 8.05)}
    assert abs(cunnane_fraction(0.25, 10) - (2.95 - 1) / 9) < 1e-12


def test_quantiles_with_ties_and_groups(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", 2.0), ("a", None), ("b", 5.0)]
    q = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "v", [0.5], by=["g"])
    got = {r.g: r.linear for r in q.collect()}
    assert got == {"a": 1.0, "b": 5.0}


def test_fd_histogram_one_to_ten(spark):
    h = fuel.fd_histogram(ones_to_ten(spark), ["mpg"]).orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r["count"], r.overflow) for r in h] == [
        (0, 1.0, 5.0, 4, False), (1, 5.0, 9.0, 5, False), (2, 9.0, 10.0, 1, True)]


def test_null_model_one_to_ten(spark):
    r = fuel.null_model(ones_to_ten(spark)).first()
    assert abs(r.pop_sd - 2.872281) < 1e-6 and abs(r.sample_sd - 3.027650) < 1e-6


def test_normal_probabilities_known_gaussian(spark):
    # a two-point sample with mean 23.446 and population deviation 7.795
    df = spark.createDataFrame([(70, 23.446 - 7.795), (70, 23.446 + 7.795)], "model_year int, mpg double")
    r = fuel.normal_probabilities(df).where("model_year IS NULL").first()
    assert (round(r.p_above_30, 4), round(r.p_15_20, 4), round(r.p_20_25, 4), round(r.q10, 3)) == \
        (0.2002, 0.1899, 0.2498, 13.456)


def test_positions_are_a_permutation_per_group(spark):
    rows = [(i % 3 if i % 5 else 0, i) for i in range(500)]  # group 0 holds most rows
    df = spark.createDataFrame(rows, "g int, k long")
    pos = with_position(df, ["k"], by=["g"], buckets=7).collect()
    for g in {r.g for r in pos}:
        ps = sorted(r.position for r in pos if r.g == g)
        assert ps == list(range(1, len(ps) + 1))
    by_k = {r.k: r.position for r in pos}
    zero = sorted(k for g, k in rows if g == 0)
    assert [by_k[k] for k in zero] == list(range(1, len(zero) + 1))


def test_kfold_sizes_392_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 393)], "line_id long")
    folds = fuel.kfold_assign(df, k=10, seed=3)
    sizes = sorted((r.fold, r["count"]) for r in folds.groupBy("fold").count().collect())
    assert [s for _, s in sizes] == [40, 40] + [39] * 8
    assert folds.select("line_id").distinct().count() == 392
    again = fuel.kfold_assign(df.repartition(5), k=10, seed=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, folds.collect()))


def test_seeded_order_ignores_partitioning(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "k long")
    a = sorted(tuple(r) for r in df.select("k", seeded_order(1, "k").alias("h")).collect())
    b = sorted(tuple(r) for r in df.repartition(7).select("k", seeded_order(1, "k").alias("h")).collect())
    assert a == b and math.isclose(len(a), 50)


def test_quantiles_of_many_values_and_ranks_with_ties(spark):
    values = [float((i * 7919) % 5003) for i in range(12_000)]
    q = exact_quantiles(spark.createDataFrame([(v,) for v in values], "v double").repartition(5), "v", [0.1, 0.5, 0.975])
    assert {r.p: r.linear for r in q.collect()} == pytest.approx(
        {p: float(np.quantile(values, p)) for p in (0.1, 0.5, 0.975)})
    assert q.first().n == 12_000


def test_correlations_are_null_for_a_constant_column(spark):
    rows = [(float(10 + i % 7), 4, float(i), float(i % 5), float(i * i), 9.0 + i % 3, 70 + i % 4, 1) for i in range(40)]
    cars = spark.createDataFrame(rows, "mpg double, cylinders int, displacement double, horsepower double, weight double, "
                                       "acceleration double, model_year int, origin int")
    got = {r.predictor: r for r in fuel.correlations(cars).collect()}
    assert got["origin"].pearson is None and got["origin"].spearman is None and got["cylinders"].spearman is None
    assert got["weight"].spearman == pytest.approx(got["displacement"].spearman)


def test_only_uncertain_terms_of_the_wrong_sign_are_dropped(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(10, 2, (300, len(fuel.PREDICTORS)))
    slopes = {"cylinders": 0.005, "displacement": 1.0, "horsepower": -0.005, "weight": -1.0, "acceleration": 1.0,
              "model_year": -0.005, "origin": 1.0}
    design = np.column_stack([np.ones(300), x])
    noise = rng.normal(size=300)
    noise -= design @ np.linalg.lstsq(design, noise, rcond=None)[0]  # so that the fit finds these very slopes
    mpg = 30 + x @ np.array([slopes[p] for p in fuel.PREDICTORS]) + noise
    rows = [(i, float(m), *map(float, r)) for i, (m, r) in enumerate(zip(mpg, x))]
    cars = spark.createDataFrame(rows, "line_id long, mpg double, " + ", ".join(f"{p} double" for p in fuel.PREDICTORS))
    got = {r.term: r for r in fuel.coefficient_decisions(cars, replicates=200).collect()}
    assert {t: r.estimate for t, r in got.items()} == pytest.approx(slopes, abs=1e-6)
    assert {t for t, r in got.items() if r.contains_zero} == {"cylinders", "horsepower", "model_year"}
    assert {t for t, r in got.items() if r["drop"]} == {"cylinders", "model_year"}

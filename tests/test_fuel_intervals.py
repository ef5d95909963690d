"""Resampling with exactly n draws, held-out bounds, and tables without cars."""

import numpy as np
import pytest

from conftest import data_dir
from loomstat.operators.regression import block_draws, bootstrap_moments, chunk_draws
from loomstat.plans import fuel
from loomstat.sources import landed
from loomstat.sources.cars import parse_car_lines


@pytest.fixture(scope="module")
def cars(spark):
    return fuel.complete(spark, data_dir("sf0.01")).cache()


def test_blocks_share_all_draws():
    sizes = np.array([700, 0, 50, 250, 1])
    draws = np.stack([block_draws(sizes, b, 4_000, seed=3) for b in range(len(sizes))])
    assert (draws.sum(0) == 1001).all() and (draws[1] == 0).all()
    assert np.allclose(draws.mean(1), sizes, atol=1.5)
    p = sizes / 1001
    assert np.allclose(draws.var(1), 1001 * p * (1 - p), rtol=0.15, atol=0.1)


def test_rows_of_a_block_share_its_draws():
    draws = np.array([5_000, 0, 4_321])
    counts = np.concatenate([w for _, w in chunk_draws(5_000, draws, np.random.default_rng(1))], axis=1)
    assert counts.shape == (3, 5_000) and counts.sum(1).tolist() == draws.tolist()
    assert np.bincount(counts[0].astype(int))[:3] / 5_000 == pytest.approx([0.368, 0.368, 0.184], abs=0.03)


def test_each_replicate_draws_n_rows_on_any_partitioning(spark, cars, monkeypatch):
    monkeypatch.setattr("loomstat.operators.regression._BLOCK_ROWS", 300)
    framed, scaler, p = fuel._prepare(cars, fuel.final_design())
    framed = framed.withColumnRenamed("line_id", "key")
    found = [bootstrap_moments(framed.repartition(n), scaler, p, 20, 4).orderBy("replicate").toPandas() for n in (1, 7)]
    assert (found[0]["m0_0"] == cars.count()).all()
    assert np.allclose(*(f.drop(columns=["replicate", "pick_v"]).to_numpy() for f in found))


def test_interval_comparison_against_plain_resampling(spark, cars):
    rows = cars.orderBy("line_id").limit(150)
    got = {r.approach: r for r in fuel.interval_comparison(rows, k=3, replicates=200).collect()}
    table = fuel.final_design().frame(rows, ("line_id",)).join(fuel.kfold_assign(rows, 3), "line_id").toPandas()
    x = np.c_[np.ones(len(table)), table[[c for c in table if c.startswith("x")]].to_numpy()]
    y, fold, rng = table["y"].to_numpy(), table["fold"].to_numpy(), np.random.default_rng(0)
    results = {"null": [], "linear": []}
    for f in range(3):
        own, held = fold != f, fold == f
        guess = np.linalg.lstsq(x[own], y[own], rcond=None)[0]
        sims = []
        for _ in range(600):
            drawn = rng.choice(np.flatnonzero(own), own.sum())
            fit = np.linalg.lstsq(x[drawn], y[drawn], rcond=None)[0]
            sims.append(x[held] @ fit + rng.choice(y[drawn] - x[drawn] @ fit))
        low, high = np.quantile(sims, [0.025, 0.975], axis=0)
        mean, spread = y[own].mean(), 1.96 * y[own].std()
        for name, point, a, b in (("linear", x[held] @ guess, low, high), ("null", mean, mean - spread, mean + spread)):
            results[name] += zip((a <= y[held]) & (y[held] <= b), b - a + 0 * y[held], np.abs(y[held] - point))
    for name, tolerance in (("null", 1e-9), ("linear", 0.06)):
        coverage, width, error = np.mean(results[name], axis=0)
        assert got[name].n == 150 and got[name].coverage == pytest.approx(coverage, abs=tolerance)
        assert got[name].mean_width == pytest.approx(width, rel=tolerance)
        assert got[name].mean_abs_error == pytest.approx(error, rel=1e-6)
    assert got["linear"].mean_width < got["null"].mean_width


def test_lognormal_density_covers_the_cars(cars):
    rows = fuel.lognormal_density(cars).orderBy("position").toPandas()
    low, high = cars.agg({"mpg": "min"}).first()[0], cars.agg({"mpg": "max"}).first()[0]
    assert len(rows) == 100 and (rows["x"].iloc[0], rows["x"].iloc[-1]) == pytest.approx((low, high))
    x, s, loc, scale = rows["x"], rows["shape"], rows["loc"], rows["scale"]
    want = np.exp(-np.log((x - loc) / scale)**2 / (2 * s**2)) / ((x - loc) * s * np.sqrt(2 * np.pi))
    assert np.allclose(rows["density"], want, rtol=1e-9)
    assert np.trapezoid(rows["density"], x) == pytest.approx(1, abs=0.1)


def test_tables_without_cars_or_spread(spark, cars):
    nothing = cars.limit(0)
    for job in (fuel.lognormal_fit, fuel.lognormal_density, fuel.ols_fit, fuel.ols_predict, fuel.interval_comparison):
        assert job(nothing).count() == 0, job.__name__
    same = cars.where(f"mpg = {cars.first().mpg}").limit(3)
    assert fuel.lognormal_density(same).count() == fuel.lognormal_fit(same).count() == 0
    histogram = fuel.equal_width_histogram(same).toPandas()
    assert not histogram.duplicated(["k", "bin"]).any() and histogram.groupby("k")["share"].sum().tolist() == pytest.approx([1, 1])


def test_grouped_grid_adds_up_to_the_whole(cars):
    grouped = fuel.grouped_pair_grid(cars).toPandas()
    key = ["x_var", "y_var", "x_bin", "y_bin"]
    whole = fuel.pair_grid(cars).where("x_var != 'cylinders' and y_var != 'cylinders'").toPandas().set_index(key)["n"]
    assert grouped.groupby(key)["n"].sum().sort_index().equals(whole.sort_index())
    assert np.allclose(grouped.groupby(key)["share"].sum(), 1) and len(grouped.groupby(["x_var", "y_var"])) == 21


def test_lines_are_cut_into_tokens_once(spark):
    plan = parse_car_lines(landed.car_lines(spark, data_dir("sf0.001"))).cars._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1

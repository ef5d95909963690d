"""Least squares, resampling and smoothing against brute-force NumPy versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from loomstat.operators.smoothing import lowess
from loomstat.plans import fuel


@pytest.fixture(scope="module")
def cars(spark):
    return fuel.complete(spark, data_dir("sf0.01")).cache()


@pytest.fixture(scope="module")
def cars_np(cars):
    return cars.toPandas().sort_values("line_id").reset_index(drop=True)


def design_np(pdf, terms):
    cols = [np.ones(len(pdf))]
    for t in terms:
        v = np.ones(len(pdf))
        for part in t.split(":"):
            v = v * pdf[part].to_numpy(float)
        cols.append(v)
    return np.column_stack(cols)


def lstsq_metrics(x, y):
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    sse = float(((y - x @ beta) ** 2).sum())
    sst = float(((y - y.mean()) ** 2).sum())
    return beta, sse, sst


def test_ols_fit_matches_lstsq(cars, cars_np):
    got = {r.term: r for r in fuel.ols_fit(cars).collect()}
    x = design_np(cars_np, fuel.FINAL_TERMS)
    y = cars_np["mpg"].to_numpy(float)
    beta, sse, sst = lstsq_metrics(x, y)
    n, k = len(y), x.shape[1]
    for term, b in zip(["intercept"] + fuel.FINAL_TERMS, beta):
        assert got[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-9)
    r = next(iter(got.values()))
    assert r.n == n and r.k == k
    assert r.sigma == pytest.approx(math.sqrt(sse / (n - k)), rel=1e-8)
    assert r.r_squared == pytest.approx(1 - sse / sst, rel=1e-8)
    assert r.adj_r_squared == pytest.approx(1 - (sse / sst) * (n - 1) / (n - k), rel=1e-8)
    assert r.rmse == pytest.approx(math.sqrt(sse / n), rel=1e-8)


def test_predictions_and_residuals(cars, cars_np):
    x = design_np(cars_np, fuel.FINAL_TERMS)
    y = cars_np["mpg"].to_numpy(float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = fuel.ols_predict(cars).toPandas().sort_values("line_id")
    assert np.allclose(got["predicted"].to_numpy(), x @ beta, rtol=1e-8, atol=1e-8)
    assert np.allclose(got["residual"].to_numpy(), y - x @ beta, rtol=1e-8, atol=1e-8)


def test_formula_comparison_matches_lstsq(cars, cars_np):
    pdf = cars_np.copy()
    pdf["y2"] = pdf["model_year"].astype(float) ** 2
    pdf["h2"] = pdf["horsepower"] ** 2
    pdf["hs"] = np.sqrt(pdf["horsepower"])
    names = dict(fuel.TERM_CODES, y2="y2", h2="h2", hs="hs")
    got = {r.formula_id: r for r in fuel.formula_comparison(cars).collect()}
    y = pdf["mpg"].to_numpy(float)
    for fid, codes in fuel.FORMULAS.items():
        terms = [":".join(names[p] for p in c.split(":")) for c in codes]
        x = design_np(pdf, terms)
        _, sse, sst = lstsq_metrics(x, y)
        assert got[fid].k == x.shape[1]
        assert got[fid].r_squared == pytest.approx(1 - sse / sst, rel=1e-7)
        assert got[fid].sigma == pytest.approx(math.sqrt(sse / (len(y) - x.shape[1])), rel=1e-7)


def test_repeated_cv_matches_brute_force(spark, cars, cars_np):
    got = fuel.repeated_cv(cars, rounds=3, k=10, seed=11).toPandas()
    folds = fuel._round_folds(cars, 3, 10, 11).toPandas()
    x_all = design_np(cars_np, fuel.FINAL_TERMS)
    y_all = cars_np["mpg"].to_numpy(float)
    index = {lid: i for i, lid in enumerate(cars_np["line_id"])}
    sig = []
    for (rnd, fold), part in folds.groupby(["round", "fold"]):
        test_idx = [index[i] for i in part["line_id"]]
        train_mask = np.ones(len(y_all), bool)
        train_mask[test_idx] = False
        beta = np.linalg.lstsq(x_all[train_mask], y_all[train_mask], rcond=None)[0]
        yt = y_all[test_idx]
        sse = float(((yt - x_all[test_idx] @ beta) ** 2).sum())
        row = got[(got["round"] == rnd) & (got["fold"] == fold)].iloc[0]
        assert row["sigma"] == pytest.approx(math.sqrt(sse / (len(yt) - 8)), rel=1e-7)
        assert row["r_squared"] == pytest.approx(1 - sse / float(((yt - yt.mean()) ** 2).sum()), rel=1e-7)
        sig.append(row["sigma"])
    overall = got[got["round"].isna()].iloc[0]
    assert overall["sigma"] == pytest.approx(np.mean(sig), rel=1e-9)
    assert overall["sigma_lo"] <= overall["sigma"] <= overall["sigma_hi"]
    assert len(got) == 30 + 3 + 1


def test_learning_curve_matches_brute_force(spark, cars, cars_np):
    got = fuel.learning_curve(cars, rounds=3, k=10, seed=11).toPandas().set_index("pct")
    folds = fuel._round_folds(cars, 3, 10, 11).toPandas()
    x_all = design_np(cars_np, fuel.FINAL_TERMS)
    y_all = cars_np["mpg"].to_numpy(float)
    index = {lid: i for i, lid in enumerate(cars_np["line_id"])}
    train_s = {p: [] for p in range(1, 101)}
    test_s = {p: [] for p in range(1, 101)}
    for (rnd, fold), _ in folds.groupby(["round", "fold"]):
        r = folds[folds["round"] == rnd].sort_values("position")
        tr = [index[i] for i in r[r["fold"] != fold]["line_id"]]
        te = [index[i] for i in r[r["fold"] == fold]["line_id"]]
        for p in range(1, 101):
            m = math.ceil(p / 100 * len(tr))
            xs, ys = x_all[tr[:m]], y_all[tr[:m]]
            beta = np.linalg.pinv(xs) @ ys
            if m > 8:
                train_s[p].append(math.sqrt(((ys - xs @ beta) ** 2).sum() / (m - 8)))
            test_s[p].append(math.sqrt(((y_all[te] - x_all[te] @ beta) ** 2).sum() / (len(te) - 8)))
    for p in (10, 25, 50, 100):
        assert got.loc[p, "train_mean"] == pytest.approx(np.mean(train_s[p]), rel=1e-5)
        assert got.loc[p, "test_mean"] == pytest.approx(np.mean(test_s[p]), rel=1e-5)
        assert got.loc[p, "test_hi"] == pytest.approx(np.mean(test_s[p]) + 2 * np.std(test_s[p]), rel=1e-5)


def planted(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 10, n)
    y = 2.0 + 3.0 * x + rng.normal(0, 1.0, n)
    return spark.createDataFrame([(i + 1, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                                 "line_id long, x double, mpg double")


def test_bootstrap_recovers_planted_coefficients(spark):
    d = fuel.Design.of("mpg", ["x"])
    got = {r.term: r for r in fuel.bootstrap_ols(planted(spark), d, replicates=400, seed=3).collect()}
    assert got["x"].lo < 3.0 < got["x"].hi
    assert got["intercept"].lo < 2.0 < got["intercept"].hi
    assert got["x"].hi - got["x"].lo < 0.2
    assert got["sigma"].lo < 1.0 * 1.15 and got["sigma"].hi > 1.0 * 0.85
    for r in got.values():
        assert r.lo <= r.estimate <= r.hi


def test_bootstrap_estimate_is_the_full_fit(cars):
    got = {r.term: r.estimate for r in fuel.bootstrap_ols(cars, replicates=50, seed=1).collect()}
    fit = {r.term: r.coefficient for r in fuel.ols_fit(cars).collect()}
    for t, b in fit.items():
        assert got[t] == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_prediction_interval_brackets_the_point(cars):
    rows = fuel.prediction_interval(cars, replicates=300, seed=5).collect()
    assert len(rows) == 3
    sigma = fuel.ols_fit(cars).first().sigma
    for r in rows:
        assert r.lo < r.predicted < r.hi
        assert 2 * sigma < r.hi - r.lo < 6 * sigma


def test_bootstrap_mean_ci_brackets_fold_mean(cars):
    got = {r.metric: r for r in fuel.bootstrap_mean_ci(cars, replicates=300).collect()}
    cv = fuel.repeated_cv(cars).where(F.col("fold").isNotNull()).toPandas()
    assert got["sigma"].mean == pytest.approx(cv["sigma"].mean(), rel=1e-12)
    for m in ("sigma", "r_squared"):
        assert got[m].lo <= got[m].mean <= got[m].hi


def test_ordered_residuals_positions(cars, cars_np):
    got = fuel.ordered_residuals(cars).toPandas()
    for p in fuel.ORDERED_PREDICTORS:
        part = got[got["predictor"] == p].sort_values("position")
        assert list(part["position"]) == list(range(1, len(cars_np) + 1))
        order = cars_np.sort_values([p, "line_id"])["line_id"].tolist()
        assert part["line_id"].tolist() == order
        assert part["max_abs_residual"].iloc[0] == pytest.approx(part["residual"].abs().max())


def lowess_brute(x, y, frac=2 / 3, iters=3):
    n = len(x)
    q = math.ceil(frac * n)
    delta = np.ones(n)
    xs = np.unique(x)
    for it in range(iters + 1):
        fit = {}
        for a in xs:
            d = np.abs(x - a)
            dmax = np.sort(d)[q - 1]
            w = np.where(d < dmax, (1 - (d / dmax) ** 3) ** 3, 0.0) if dmax > 0 else (d == 0).astype(float)
            w = w * delta
            sw = w.sum()
            mx = (w * x).sum() / sw
            my = (w * y).sum() / sw
            vxx = (w * (x - mx) ** 2).sum()
            slope = (w * (x - mx) * (y - my)).sum() / vxx if vxx > 1e-12 else 0.0
            fit[a] = my + slope * (a - mx)
        if it == iters:
            return fit
        e = y - np.array([fit[v] for v in x])
        s = np.median(np.abs(e))
        u = e / (6 * s)
        delta = np.where(np.abs(u) < 1, (1 - u ** 2) ** 2, 0.0)


def test_lowess_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.uniform(0, 20, 120), 0)  # many ties
    y = np.sin(x / 3) * 5 + rng.normal(0, 1, 120)
    y[::17] += 15  # outliers for the robustness passes
    df = spark.createDataFrame([("p", float(a), float(b)) for a, b in zip(x, y)], "predictor string, x double, y double")
    got = {r.x: r.fitted for r in lowess(df, by="predictor").collect()}
    want = lowess_brute(x, y)
    for a, v in want.items():
        assert got[a] == pytest.approx(v, rel=1e-6, abs=1e-6)


def test_lognormal_fit_is_the_likelihood_maximum(spark, cars, cars_np):
    r = fuel.lognormal_fit(cars).first()
    x = cars_np["mpg"].to_numpy(float)
    lo, hi = x.min(), x.max()

    def ll(loc):
        lx = np.log(x - loc)
        s = lx.std()
        return -len(x) * math.log(s) - lx.sum() - 0.5 * len(x) * math.log(2 * math.pi) - 0.5 * len(x)

    grid = lo - np.geomspace(hi - lo, (hi - lo) * 1e-6, 4000)
    best = max(ll(g) for g in grid)
    assert r.log_likelihood >= best - 1e-4 * abs(best)
    assert r.loc < lo and r.shape > 0 and r.scale > 0
    assert r.log_likelihood == pytest.approx(ll(r.loc), rel=1e-9)


def test_lowess_with_thousands_of_distinct_values_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.sort(rng.uniform(0, 20, 2500))
    y = 20 + np.sin(x / 3) * 5 + rng.normal(0, 1, len(x))
    df = spark.createDataFrame([("p", float(a), float(b)) for a, b in zip(x, y)], "predictor string, x double, y double")
    got = {r.x: r.fitted for r in lowess(df, by="predictor").collect()}
    want = lowess_brute(x, y)
    assert max(abs(got[a] / want[a] - 1) for a in want) < 0.01


def test_constant_columns_have_no_correlation(spark, cars):
    flat = cars.withColumn("cylinders", F.lit(4)).withColumn("weight", F.lit(0.1))
    rows = {r.predictor: r for r in fuel.correlations(flat).collect()}
    assert rows["cylinders"].pearson is None and rows["weight"].spearman is None and rows["weight"].strength is None
    assert rows["horsepower"].pearson < 0

"""Fuel-economy modelling: profiling, distribution fits, least squares, resampling.

Inputs are the landed text lines of ``car_lines``; :func:`cars` parses them
once.  Every statistic is a Spark aggregate over long-form (variable, value)
rows or over moment sums, so the work grows with the data while only small
result tables and model parameters reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.correlation import pearson
from loomstat.functions.labels import correlation_strength
from loomstat.functions.normal import normal_cdf
from loomstat.operators.histogram import equal_width_counts
from loomstat.operators.ordinal import seeded_order, seeded_uniform, with_position
from loomstat.operators.quantiles import cunnane_fraction, exact_quantiles
from loomstat.operators.regression import (
    Design,
    Scaler,
    bootstrap_moments,
    fit_metrics,
    moment_names,
    moments,
    predict_expr,
    solve,
)
from loomstat.operators.smoothing import lowess
from loomstat.session import materialize
from loomstat.sources import landed
from loomstat.sources.cars import CAR_COLUMNS, complete_cars, parse_car_lines, reject_report

PREDICTORS = ["cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin"]
CONTINUOUS = ["mpg", "displacement", "horsepower", "weight", "acceleration"]
QUANTILE_PROBS = [0.025, 0.1, 0.25, 0.5, 0.75, 0.9, 0.975]

# The final model: mpg on these terms plus an intercept (a:b is a product).
FINAL_TERMS = ["cylinders", "horsepower", "weight", "horsepower:weight", "model_year",
               "horsepower:model_year", "origin"]

# Candidate formulas compared by fit quality (term codes below).
TERM_CODES = {
    "c": "cylinders", "d": "displacement", "h": "horsepower", "w": "weight",
    "a": "acceleration", "y": "model_year", "o": "origin",
}
FORMULAS = {
    1: ["c", "d", "h", "w", "a", "y", "o"],
    2: ["c", "h", "w", "a", "y", "o"],
    3: ["c", "h", "w", "y", "o"],
    4: ["c", "h", "w", "y2", "o"],
    5: ["c", "h2", "w", "y", "o"],
    6: ["c", "hs", "w", "y", "o"],
    7: ["c", "h", "w", "h:w", "y", "o"],
    8: ["c", "h", "w", "h:w", "y", "h:y", "o"],
    9: ["c", "h", "w", "h:w", "y", "h:y", "o", "y:o"],
}

# Expected coefficient signs of the seven predictors.
EXPECTED_SIGNS = {
    "cylinders": "-", "displacement": "-", "horsepower": "-", "weight": "-",
    "acceleration": "+", "model_year": "+", "origin": "+",
}

Z_10 = -1.2815515655446004  # standard normal 10% quantile


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------

def cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_car_lines(landed.car_lines(spark, data_dir)).cars


def complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_cars(cars(spark, data_dir))


def to_long(df: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """(keep..., variable, value) rows, value as double."""
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(keep), columns, "variable", "value")


# ---------------------------------------------------------------------------
# Profiling
# ---------------------------------------------------------------------------

def linear_quantiles(long: DataFrame, names: dict[str, float]) -> DataFrame:
    """One row per variable of (variable, value) rows, with an exact linear quantile under each name."""
    found = exact_quantiles(long, "value", sorted(set(names.values())), by=["variable"])
    return found.groupBy("variable").agg(
        *[F.max(F.when(F.col("p") == p, F.col("linear"))).alias(name) for name, p in names.items()])


def describe(full: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact linear quartiles and max per column."""
    long = to_long(full, CAR_COLUMNS)
    stats = long.groupBy("variable").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.min("value").alias("min"), F.max("value").alias("max"))
    stats = stats.join(linear_quantiles(long, {"q25": 0.25, "q50": 0.5, "q75": 0.75}), "variable", "left")
    return stats.select(
        "variable", "n", "mean", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
        "min", "q25", "q50", "q75", "max")


def quantiles(full: DataFrame) -> DataFrame:
    q = exact_quantiles(full.select(F.col("mpg").alias("v")), "v", QUANTILE_PROBS,
                        methods=("linear", "cunnane"))
    return q.select("p", "linear", "cunnane")


def null_model(full: DataFrame) -> DataFrame:
    """Mean with 1.96 population-deviation bounds; exact linear percentiles."""
    stats = full.agg(
        F.count("mpg").alias("n"), F.avg("mpg").alias("mean"),
        F.stddev_pop("mpg").alias("pop_sd"), F.stddev_samp("mpg").alias("sample_sd"))
    ends = linear_quantiles(to_long(full, ["mpg"]), {"p2_5": 0.025, "p97_5": 0.975})
    return stats.withColumn("variable", F.lit("mpg")).join(ends, "variable", "left").select(
        "n", "mean", "pop_sd",
        (F.col("mean") - 1.96 * F.col("pop_sd")).alias("lower"),
        (F.col("mean") + 1.96 * F.col("pop_sd")).alias("upper"),
        "sample_sd", "p2_5", "p97_5")


def mid_ranks(long: DataFrame) -> DataFrame:
    """Each distinct value's mid-rank (ties averaged) less the mean rank, per variable."""
    counts = long.where("value is not null").groupBy("variable", "value").agg(F.count("*").alias("_c"))
    return with_position(counts, ["value"], ["variable"], "_hi", weight="_c", total="_n").select(
        "variable", "value", (F.col("_hi") - (F.col("_c") - 1) / 2.0 - (F.col("_n") + 1) / 2.0).alias("rank"))


def correlations(full: DataFrame) -> DataFrame:
    pear = full.select(*[F.col(c).cast("double").alias(c) for c in CAR_COLUMNS]).agg(
        *[pearson(F.col(c), F.col("mpg")).alias(c) for c in PREDICTORS])
    pear_long = pear.unpivot([], PREDICTORS, "predictor", "pearson")
    ranks = mid_ranks(to_long(full, CAR_COLUMNS))
    # equal pairs of values are counted first: few rows are left of a value that many cars share
    pairs = to_long(full.withColumn("y", F.col("mpg").cast("double")), PREDICTORS, keep=("y",)).groupBy(
        "variable", "value", "y").agg(F.count("*").alias("c"))
    y = ranks.where("variable = 'mpg'").select(F.col("value").alias("y"), F.col("rank").alias("ry"))
    ranked = pairs.join(ranks, ["variable", "value"]).join(y, "y")
    spread = F.sqrt(F.sum(F.expr("c * rank * rank"))) * F.sqrt(F.sum(F.expr("c * ry * ry")))
    spear = ranked.groupBy(F.col("variable").alias("predictor")).agg(
        (F.sum(F.expr("c * rank * ry")) / F.nullif(spread, F.lit(0.0))).alias("spearman"))
    return pear_long.join(spear, on="predictor").select(
        "predictor", "pearson", "spearman", correlation_strength(F.col("pearson")).alias("strength"))


def fd_histogram(full: DataFrame, variables: list[str] = CONTINUOUS) -> DataFrame:
    """Freedman-Diaconis bins with an overflow row past the last edge."""
    long = to_long(full, variables)
    q = exact_quantiles(long, "value", [0.25, 0.75], by=["variable"], methods=("cunnane",)) \
        .groupBy("variable").agg(F.max(F.when(F.col("p") == 0.25, F.col("cunnane"))).alias("q1"),
                                 F.max(F.when(F.col("p") == 0.75, F.col("cunnane"))).alias("q3"))
    base = long.groupBy("variable").agg(
        F.count("value").alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    spec = base.join(q, on="variable").select(
        "variable", "n", "vmax",
        F.floor("vmin").cast("double").alias("e0"),
        F.floor("vmax").cast("double").alias("top"),
        F.greatest(F.lit(1.0), F.floor(2 * (F.col("q3") - F.col("q1")) / F.pow(F.col("n"), 1.0 / 3.0))
                   .cast("double")).alias("h"))
    # number of edges: e0 + j h < floor(max); at least the first edge
    spec = spec.withColumn("edges", F.greatest(F.lit(1), F.ceil((F.col("top") - F.col("e0")) / F.col("h")).cast("int")))
    spec = spec.withColumn("bins", F.col("edges") - 1).withColumn(
        "last_edge", F.col("e0") + (F.col("edges") - 1) * F.col("h"))
    spec_b = F.broadcast(spec)
    j = F.floor((F.col("value") - F.col("e0")) / F.col("h")).cast("int")
    bin_of = (F.when(F.col("value") > F.col("last_edge"), F.col("bins"))
              .when(F.col("value") == F.col("last_edge"), F.greatest(F.col("bins") - 1, F.lit(0)))
              .otherwise(F.least(j, F.col("bins") - 1)))
    binned = long.where(F.col("value").isNotNull()).join(spec_b, on="variable").select(
        "variable", bin_of.alias("bin"))
    counts = binned.groupBy("variable", "bin").agg(F.count("*").alias("count"))
    grid = spec.select("variable", "n", "e0", "h", "bins", "last_edge", "vmax",
                       F.explode(F.sequence(F.lit(0), F.col("bins"))).alias("bin"))
    out = grid.join(counts, on=["variable", "bin"], how="left")
    is_over = F.col("bin") == F.col("bins")
    return out.select(
        "variable", F.col("bin").cast("int").alias("bin"),
        F.when(is_over, F.col("last_edge")).otherwise(F.col("e0") + F.col("bin") * F.col("h")).alias("lower"),
        F.when(is_over, F.col("vmax")).otherwise(F.col("e0") + (F.col("bin") + 1) * F.col("h")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / F.col("n")).alias("share"),
        is_over.alias("overflow"))


def mpg_edge_count(full: DataFrame) -> DataFrame:
    """Edge count of the mpg Freedman-Diaconis histogram (one row)."""
    h = fd_histogram(full, ["mpg"])
    return h.agg(F.count("*").alias("edges"))  # bins + overflow row = edges


def equal_width_histogram(full: DataFrame) -> DataFrame:
    e = mpg_edge_count(full)
    ks = e.select(F.explode(F.array_distinct(F.array(
        F.greatest(F.lit(1), F.floor(F.col("edges") / 2)).cast("int"),
        F.col("edges").cast("int"), (2 * F.col("edges")).cast("int")))).alias("k")) \
        .withColumn("variable", F.lit("mpg"))
    long = full.select(F.lit("mpg").alias("variable"), F.col("mpg").alias("value"))
    h = equal_width_counts(long, ks)
    share = F.col("count") / F.col("n")
    return h.select(F.col("k").cast("int").alias("k"), F.col("bin").cast("int").alias("bin"),
                    "lower", "upper", "count", share.alias("share"),
                    F.when(F.col("width") > 0, share / F.col("width")).alias("density"))


def box_stats(all_cars: DataFrame) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, outlier counts."""
    long = to_long(all_cars, CONTINUOUS).where(F.col("value").isNotNull())
    q = long.groupBy("variable").agg(F.count("*").alias("n")).join(
        linear_quantiles(long, {"q1": 0.25, "median": 0.5, "q3": 0.75}), "variable"
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # one row per variable: broadcast size is the number of columns
    joined = long.join(F.broadcast(q), on="variable")
    inside = (F.col("value") >= lo_fence) & (F.col("value") <= hi_fence)
    agg = joined.groupBy("variable", "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("low_whisker"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("high_whisker"),
        F.count_if(~inside).alias("n_outliers"))
    return agg.select(
        "variable", "n", "q1", "median", "q3", "iqr", "low_whisker", "high_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"))


def _pair_cells(full: DataFrame, columns: list[str], bins: int, by: list[str]) -> DataFrame:
    """Cars in each cell of each pair of columns, on equal-width bins over the range of all cars, within ``by``."""
    stats = full.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in columns],
                     *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in columns]).first()
    binc = {}
    for c in columns:
        lo_v, hi_v = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo_v is None or hi_v is None or hi_v <= lo_v:
            binc[c] = F.lit(0)
            continue
        w = (hi_v - lo_v) / bins
        raw = F.floor((F.col(c).cast("double") - F.lit(lo_v)) / F.lit(w)).cast("int")
        binc[c] = F.least(raw, F.lit(bins - 1))
    pairs = [(x, y) for i, x in enumerate(columns) for y in columns[i + 1:]]
    cells = full.select(*by, F.inline(F.array(*[
        F.struct(F.lit(x).alias("x_var"), F.lit(y).alias("y_var"),
                 binc[x].cast("int").alias("x_bin"), binc[y].cast("int").alias("y_bin")) for x, y in pairs])))
    return cells.groupBy(*by, "x_var", "y_var", "x_bin", "y_bin").agg(F.count("*").alias("n"))


def pair_grid(full: DataFrame, bins: int = 10) -> DataFrame:
    return _pair_cells(full, CAR_COLUMNS, bins, [])


def grouped_pair_grid(full: DataFrame, bins: int = 10) -> DataFrame:
    """The pair grid within each number of cylinders, with the group's share of all cars in the cell."""
    cells = _pair_cells(full, [c for c in CAR_COLUMNS if c != "cylinders"], bins, ["cylinders"])
    everyone = Window.partitionBy("x_var", "y_var", "x_bin", "y_bin")
    return cells.withColumn("share", F.col("n") / F.sum("n").over(everyone))


def _mpg_bins(full: DataFrame, k: int = 11) -> DataFrame:
    long = full.select(F.lit("mpg").alias("variable"), F.col("mpg").alias("value"))
    ks = full.sparkSession.range(1).select(F.lit("mpg").alias("variable"), F.lit(k).alias("k"))
    return equal_width_counts(long, ks)


def normal_fit_gap(full: DataFrame) -> DataFrame:
    fit = full.agg(F.avg("mpg").alias("mu"), F.stddev_pop("mpg").alias("sigma")).first()
    h = _mpg_bins(full).withColumns({"mu": F.lit(fit["mu"]), "sigma": F.lit(fit["sigma"])})
    run = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)  # 11 rows

    def z(c: Column) -> Column:
        return (c - F.col("mu")) / F.col("sigma")

    out = h.select(
        F.col("bin").cast("int").alias("bin"), "lower", "upper",
        (F.col("count") / F.col("n")).alias("observed"),
        (normal_cdf(z(F.col("upper"))) - normal_cdf(z(F.col("lower")))).alias("expected"),
        (normal_cdf(z(F.col("upper"))) - normal_cdf(z(F.col("min")))).alias("cum_model"),
    ).withColumn("cum_observed", F.sum("observed").over(run))
    out = out.withColumn("gap", F.col("cum_model") - F.col("cum_observed"))
    total = F.sum(F.abs("gap")).over(Window.partitionBy())
    return out.select("bin", "lower", "upper", "observed", "cum_observed", "expected", "cum_model", "gap",
                      total.alias("total_abs_gap"))


def uniform_gap(full: DataFrame, k: int = 11) -> DataFrame:
    h = _mpg_bins(full, k)
    share = F.col("count") / F.col("n")
    out = h.select(F.col("bin").cast("int").alias("bin"), share.alias("share"),
                   F.lit(1.0 / k).alias("uniform"), (share - F.lit(1.0 / k)).alias("gap"))
    return out.withColumn("total_abs_gap", F.sum(F.abs("gap")).over(Window.partitionBy()))


def _lognormal_profile(mpg: DataFrame, locs: list[float]) -> list[tuple[float, float, float, float]]:
    """(loc, loglik, shape, scale) for each candidate loc, in one aggregate."""
    cand = mpg.select("v", F.explode(F.array(*[F.lit(float(x)) for x in locs])).alias("loc"))
    lx = F.log(F.col("v") - F.col("loc"))
    agg = cand.groupBy("loc").agg(F.count("*").alias("n"), F.sum(lx).alias("s1"), F.sum(lx * lx).alias("s2"))
    out = []
    for r in agg.collect():  # one row per candidate location (bounded by the grid size)
        n, s1, s2 = r["n"], r["s1"], r["s2"]
        mu = s1 / n
        var = max(s2 / n - mu * mu, 1e-300)
        s = math.sqrt(var)
        ll = -n * math.log(s) - s1 - 0.5 * n * math.log(2 * math.pi) - 0.5 * n
        out.append((r["loc"], ll, s, math.exp(mu)))
    return out


@dataclass
class LogNormal:
    """A fitted three-parameter log-normal, with the range of the values it was fitted to."""

    shape: float
    loc: float
    scale: float
    log_likelihood: float
    low: float
    high: float


def search_lognormal(full: DataFrame, grid: int = 64, rounds: int = 4) -> LogNormal | None:
    """Log-normal of mpg by profile likelihood over loc; None without cars, or if all have the same mpg.

    For a fixed loc the maximum-likelihood shape and scale are the deviation
    and exp(mean) of log(x - loc); loc is searched on a log-spaced grid of
    distances below the minimum and refined around the best candidate.
    """
    # the search passes over one double column several times: keep it cached
    mpg = full.select(F.col("mpg").cast("double").alias("v")).where(F.col("v").isNotNull()).cache()
    mm = mpg.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = mm["lo"], mm["hi"]
    if lo is None or lo == hi:
        return None
    span = max(hi - lo, 1e-9)
    dists = list(np.geomspace(span, span * 1e-9, grid))
    best = None
    for _ in range(rounds):
        prof = _lognormal_profile(mpg, [lo - d for d in dists])
        prof.sort(key=lambda t: t[1], reverse=True)
        best = prof[0] if best is None or prof[0][1] > best[1] else best
        d0 = lo - best[0]
        dists = [d for d in np.geomspace(d0 * 4, d0 / 4, grid) if d <= span]
    mpg.unpersist()
    loc, ll, shape, scale = best
    return LogNormal(shape, loc, scale, ll, lo, hi)


def lognormal_fit(full: DataFrame) -> DataFrame:
    """Cumulative shares of mpg over equal bins against those of the fitted log-normal; no rows without a fit."""
    found, h = search_lognormal(full), _mpg_bins(full)
    if found is None:
        found, h = LogNormal(1.0, 0.0, 1.0, 0.0, 0.0, 0.0), h.limit(0)
    loc, ll, shape, scale = found.loc, found.log_likelihood, found.shape, found.scale
    run = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    cdf = normal_cdf((F.log(F.col("upper") - F.lit(loc)) - F.lit(math.log(scale))) / F.lit(shape))
    out = h.select(F.col("bin").cast("int").alias("bin"), "upper",
                   (F.col("count") / F.col("n")).alias("share"), cdf.alias("cum_model"))
    out = out.withColumn("cum_observed", F.sum("share").over(run)).withColumn(
        "gap", F.col("cum_model") - F.col("cum_observed"))
    out = out.withColumn("total_abs_gap", F.sum(F.abs("gap")).over(Window.partitionBy()))
    return out.select("bin", "upper", "cum_observed", "cum_model", "gap",
                      F.lit(shape).alias("shape"), F.lit(loc).alias("loc"), F.lit(scale).alias("scale"),
                      F.lit(ll).alias("log_likelihood"), "total_abs_gap")


def lognormal_density(full: DataFrame, points: int = 100) -> DataFrame:
    """Density of the fitted log-normal at evenly spaced mpg: position, x, density, shape, loc, scale.

    No rows without a fit.
    """
    found = search_lognormal(full)
    if found is None:
        points, found = 0, LogNormal(1.0, 0.0, 1.0, 0.0, 0.0, 0.0)
    shape, loc, scale = (F.lit(float(v)) for v in (found.shape, found.loc, found.scale))
    x = F.lit(found.low) + F.col("id") * (found.high - found.low) / (points - 1)
    above = F.col("x") - loc
    density = F.exp(-F.pow(F.log(above / scale) / shape, 2) / 2) / (above * shape * math.sqrt(2 * math.pi))
    return full.sparkSession.range(points).select(F.col("id").cast("int").alias("position"), x.alias("x")).select(
        "position", "x", density.alias("density"), shape.alias("shape"), loc.alias("loc"), scale.alias("scale"))


def normal_probabilities(full: DataFrame) -> DataFrame:
    g = full.rollup("model_year").agg(
        F.count("mpg").alias("n"), F.avg("mpg").alias("mu"), F.stddev_pop("mpg").alias("sigma"))
    ok = F.col("sigma") > 0

    def z(v: float) -> Column:
        return (F.lit(v) - F.col("mu")) / F.col("sigma")

    return g.select(
        F.col("model_year").cast("int"), "n", "mu", "sigma",
        F.when(ok, 1 - normal_cdf(z(30.0))).alias("p_above_30"),
        F.when(ok, normal_cdf(z(20.0)) - normal_cdf(z(15.0))).alias("p_15_20"),
        F.when(ok, normal_cdf(z(25.0)) - normal_cdf(z(20.0))).alias("p_20_25"),
        F.when(ok, F.col("mu") + F.col("sigma") * Z_10).alias("q10"))


# ---------------------------------------------------------------------------
# Least squares
# ---------------------------------------------------------------------------

def final_design() -> Design:
    return Design.of("mpg", FINAL_TERMS)


def _prepare(full: DataFrame, design: Design, keep=("line_id",)):
    framed = design.frame(full, keep)
    p = len(design.terms)
    return framed, Scaler.fit(framed, p), p


def ols_fit(full: DataFrame) -> DataFrame:
    d = final_design()
    framed, sc, p = _prepare(full, d)
    fit = solve(moments(framed, sc, p), sc, p)
    m = fit_metrics(F.col("n"), d.k, F.col("sse"), F.col("sst"))
    terms = ["intercept"] + d.terms
    return fit.select(
        F.posexplode("coef").alias("_i", "coefficient"),
        F.col("n").cast("long").alias("n"), F.lit(d.k).alias("k"),
        m["sigma"].alias("sigma"), m["r_squared"].alias("r_squared"),
        m["adj_r_squared"].alias("adj_r_squared"), m["rmse"].alias("rmse"),
    ).select(F.element_at(F.array(*[F.lit(t) for t in terms]), F.col("_i") + 1).alias("term"),
             "coefficient", "n", "k", "sigma", "r_squared", "adj_r_squared", "rmse")


def final_coefficients(full: DataFrame) -> list[float]:
    """Full-data coefficients of the final model (k numbers on the driver); zeros without rows."""
    d = final_design()
    framed, sc, p = _prepare(full, d)
    fit = solve(moments(framed, sc, p), sc, p).first()
    return list(fit["coef"]) if fit else [0.0] * d.k


def ols_predict(full: DataFrame) -> DataFrame:
    d = final_design()
    pred = predict_expr(d, final_coefficients(full))
    return full.select("line_id", "mpg", pred.alias("predicted")).withColumn(
        "residual", F.col("mpg") - F.col("predicted"))


def formula_comparison(full: DataFrame) -> DataFrame:
    extra = {
        "y2": F.col("model_year").cast("double") * F.col("model_year").cast("double"),
        "h2": F.col("horsepower") * F.col("horsepower"),
        "hs": F.sqrt("horsepower"),
    }
    codes = []
    for f in FORMULAS.values():
        for t in f:
            if t not in codes:
                codes.append(t)

    def expr(code: str) -> Column:
        if code in extra:
            return extra[code]
        return F.lit(1.0) * F.expr("*".join(f"`{TERM_CODES[c]}`" for c in code.split(":"))).cast("double")

    d = Design("mpg", codes, {c: expr(c) for c in codes})
    framed, sc, p = _prepare(full, d)
    mom = moments(framed, sc, p).checkpoint()
    parts = []
    for fid, terms in FORMULAS.items():
        idx = [0] + [codes.index(t) + 1 for t in terms]
        k = len(idx)
        fit = solve(mom, sc, p, index=idx)
        m = fit_metrics(F.col("n"), k, F.col("sse"), F.col("sst"))
        parts.append(fit.select(F.lit(fid).alias("formula_id"), F.col("n").cast("long").alias("n"),
                                F.lit(k).alias("k"), m["r_squared"].alias("r_squared"),
                                m["adj_r_squared"].alias("adj_r_squared"), m["sigma"].alias("sigma")))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def _replicate_fits(full: DataFrame, design: Design, replicates: int, seed: int):
    framed, sc, p = _prepare(full, design)
    framed = framed.withColumnRenamed("line_id", "key")
    bm = bootstrap_moments(framed, sc, p, replicates, seed).checkpoint()
    fits = solve(bm, sc, p, by=["replicate"])
    return framed, sc, p, bm, fits


def bootstrap_ols(full: DataFrame, design: Design | None = None, replicates: int = 1000,
                  seed: int = 2024) -> DataFrame:
    """Coefficient, sigma and R squared estimates with Cunnane 95% intervals."""
    d = design or final_design()
    framed, sc, p, _, fits = _replicate_fits(full, d, replicates, seed)
    terms = ["intercept"] + d.terms
    m = fit_metrics(F.col("n"), d.k, F.col("sse"), F.col("sst"))
    rep = fits.select(
        "replicate",
        F.explode(F.arrays_zip(
            F.array(*[F.lit(t) for t in terms] + [F.lit("sigma"), F.lit("r_squared")]).alias("term"),
            F.concat("coef", F.array(m["sigma"], m["r_squared"])).alias("value"))).alias("z"))
    rep = rep.select(F.col("z.term").alias("term"), F.col("z.value").alias("value"))
    lo_f, hi_f = cunnane_fraction(0.025, replicates), cunnane_fraction(0.975, replicates)
    ci = rep.groupBy("term").agg(F.percentile("value", lo_f).alias("lo"),
                                 F.percentile("value", hi_f).alias("hi"))
    full_fit = solve(moments(framed, sc, p), sc, p)
    fm = fit_metrics(F.col("n"), d.k, F.col("sse"), F.col("sst"))
    est = full_fit.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(t) for t in terms] + [F.lit("sigma"), F.lit("r_squared")]).alias("term"),
        F.concat("coef", F.array(fm["sigma"], fm["r_squared"])).alias("estimate"))).alias("z")) \
        .select(F.col("z.term").alias("term"), F.col("z.estimate").alias("estimate"))
    return est.join(ci, on="term").select("term", "estimate", "lo", "hi")


def coefficient_decisions(full: DataFrame, replicates: int = 1000, seed: int = 2024) -> DataFrame:
    d = Design.of("mpg", PREDICTORS)
    boot = bootstrap_ols(full, d, replicates, seed).where(F.col("term").isin(PREDICTORS))
    expected = F.create_map(*[x for k, v in EXPECTED_SIGNS.items() for x in (F.lit(k), F.lit(v))])
    sign = F.when(F.col("estimate") >= 0, F.lit("+")).otherwise(F.lit("-"))
    contains = (F.col("lo") <= 0) & (F.col("hi") >= 0)
    out = boot.select("term", "estimate", sign.alias("sign"),
                      F.element_at(expected, F.col("term")).alias("expected"), contains.alias("contains_zero"))
    return out.withColumn("drop", (F.col("sign") != F.col("expected")) & F.col("contains_zero"))


def kfold_assign(full: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """Seeded shuffle, then fold = (position - 1) mod k: sizes differ by at most one."""
    ordered = full.select("line_id", seeded_order(seed, "line_id").alias("_h"))
    pos = with_position(ordered, ["_h", "line_id"])
    return pos.select("line_id", ((F.col("position") - 1) % k).cast("int").alias("fold"))


def _round_folds(full: DataFrame, rounds: int, k: int, seed: int) -> DataFrame:
    """(round, line_id, position, fold) for each round's own shuffle."""
    rows = full.select("line_id", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"))
    rows = rows.withColumn("_h", seeded_order(seed, "round", "line_id"))
    pos = with_position(rows, ["_h", "line_id"], by=["round"])
    return pos.select("round", "line_id", "position", ((F.col("position") - 1) % k).cast("int").alias("fold"))


def _cv_fold_fits(full: DataFrame, rounds: int, k: int, seed: int):
    d = final_design()
    framed, sc, p = _prepare(full, d)
    folds = _round_folds(full, rounds, k, seed)
    data = framed.join(folds, on="line_id")
    names = moment_names(p)
    per_fold = moments(data, sc, p, by=["round", "fold"])
    totals = per_fold.groupBy("round").agg(*[F.sum(n).alias(f"t_{n}") for n in names])
    train = per_fold.join(totals, on="round").select(
        "round", "fold",
        *[(F.col(f"t_{n}") - F.col(n)).alias(n) for n in names],
        *[F.col(n).alias(f"test_{n}") for n in names])
    return solve(train, sc, p, by=["round", "fold"], test_prefix="test_"), d


def repeated_cv(full: DataFrame, rounds: int = 3, k: int = 10, seed: int = 11) -> DataFrame:
    fits, d = _cv_fold_fits(full, rounds, k, seed)
    folds = fits.select(
        F.col("round").cast("int"), F.col("fold").cast("int"),
        F.when(F.col("test_n") > d.k, F.sqrt(F.col("test_sse") / (F.col("test_n") - d.k))).alias("sigma"),
        F.when(F.col("test_sst") > 0, 1 - F.col("test_sse") / F.col("test_sst")).alias("r_squared"),
    ).checkpoint()
    per_round = folds.groupBy("round").agg(F.avg("sigma").alias("sigma"), F.avg("r_squared").alias("r_squared"))
    m = rounds * k
    lo, hi = cunnane_fraction(0.025, m), cunnane_fraction(0.975, m)
    overall = folds.agg(
        F.avg("sigma").alias("sigma"), F.avg("r_squared").alias("r_squared"),
        F.percentile("sigma", lo).alias("sigma_lo"), F.percentile("sigma", hi).alias("sigma_hi"),
        F.percentile("r_squared", lo).alias("r2_lo"), F.percentile("r_squared", hi).alias("r2_hi"))
    null_d = F.lit(None).cast("double")
    null_i = F.lit(None).cast("int")
    return (
        folds.select("round", "fold", "sigma", "r_squared", *[null_d.alias(c) for c in
                                                             ["sigma_lo", "sigma_hi", "r2_lo", "r2_hi"]])
        .unionByName(per_round.select("round", null_i.alias("fold"), "sigma", "r_squared",
                                      *[null_d.alias(c) for c in ["sigma_lo", "sigma_hi", "r2_lo", "r2_hi"]]))
        .unionByName(overall.select(null_i.alias("round"), null_i.alias("fold"), "sigma", "r_squared",
                                    "sigma_lo", "sigma_hi", "r2_lo", "r2_hi"))
    )


def bootstrap_mean_ci(full: DataFrame, replicates: int = 1000, seed: int = 5) -> DataFrame:
    """Resample the 30 fold metrics with replacement; Cunnane interval of the means."""
    cv = repeated_cv(full).where(F.col("fold").isNotNull())
    vals = cv.select(F.explode(F.array(
        F.struct(F.lit("sigma").alias("metric"), F.col("sigma").alias("value"), "round", "fold"),
        F.struct(F.lit("r_squared").alias("metric"), F.col("r_squared").alias("value"), "round", "fold"),
    )).alias("v")).select("v.*")
    indexed = with_position(vals, ["round", "fold"], by=["metric"], name="idx")
    m = indexed.groupBy("metric").agg(F.count("*").alias("m"), F.avg("value").alias("mean"))
    draws = m.select("metric", "m", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b"))
    draws = draws.select("metric", "b", F.explode(F.sequence(F.lit(1), F.col("m"))).alias("j"), "m")
    draws = draws.withColumn("idx", (F.floor(seeded_uniform(seed, "metric", "b", "j") * F.col("m")) + 1).cast("long"))
    means = draws.join(indexed.select("metric", "idx", "value"), on=["metric", "idx"]) \
        .groupBy("metric", "b").agg(F.avg("value").alias("bm"))
    lo, hi = cunnane_fraction(0.025, replicates), cunnane_fraction(0.975, replicates)
    ci = means.groupBy("metric").agg(F.percentile("bm", lo).alias("lo"), F.percentile("bm", hi).alias("hi"))
    return m.join(ci, on="metric").select("metric", "mean", "lo", "hi")


def learning_curve(full: DataFrame, rounds: int = 3, k: int = 10, seed: int = 11, steps: int = 100) -> DataFrame:
    """Train/test sigma when fitting on the first i% of each training set.

    Each training row's rank among its fold's training rows follows in closed
    form from its shuffle position, so one aggregate gives moments per
    (round, fold, step); running sums over steps give all rounds x folds x
    steps fits at once.
    """
    d = final_design()
    framed, sc, p = _prepare(full, d)
    n = full.count()
    folds = _round_folds(full, rounds, k, seed)
    data = framed.join(folds, on="line_id")
    names = moment_names(p)
    test = moments(data, sc, p, by=["round", "fold"])
    g = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("g")
    trained = data.select("*", g).where(F.col("g") != F.col("fold"))
    pos = F.col("position")
    before = F.floor((pos - 2 - F.col("g")) / k) + 1
    rank = pos - before
    size_g = F.lit(n // k) + F.when(F.col("g") < (n % k), 1).otherwise(0)
    n_train = F.lit(n) - size_g
    step = (F.floor(F.lit(float(steps)) * (rank - 1) / n_train) + 1).cast("int")
    trained = trained.withColumn("step", step).drop("fold").withColumnRenamed("g", "fold")
    per_step = moments(trained, sc, p, by=["round", "fold", "step"])
    grid = test.select("round", "fold").select(
        "round", "fold", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    filled = grid.join(per_step, on=["round", "fold", "step"], how="left").fillna(0.0, subset=names)
    run = Window.partitionBy("round", "fold").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    cum = filled.select("round", "fold", "step", *[F.sum(n_).over(run).alias(n_) for n_ in names])
    both = cum.join(test.select("round", "fold", *[F.col(c).alias(f"test_{c}") for c in names]),
                    on=["round", "fold"])
    fits = solve(both, sc, p, by=["round", "fold", "step"], test_prefix="test_")
    kk = d.k
    per = fits.select(
        "step",
        F.when(F.col("n") > kk, F.sqrt(F.col("sse") / (F.col("n") - kk))).alias("train"),
        F.when(F.col("test_n") > kk, F.sqrt(F.col("test_sse") / (F.col("test_n") - kk))).alias("test"))
    agg = per.groupBy("step").agg(
        F.avg("train").alias("train_mean"), F.stddev_pop("train").alias("train_sd"),
        F.avg("test").alias("test_mean"), F.stddev_pop("test").alias("test_sd"))
    return agg.select(
        F.col("step").cast("int").alias("pct"), "train_mean",
        (F.col("train_mean") - 2 * F.col("train_sd")).alias("train_lo"),
        (F.col("train_mean") + 2 * F.col("train_sd")).alias("train_hi"),
        "test_mean",
        (F.col("test_mean") - 2 * F.col("test_sd")).alias("test_lo"),
        (F.col("test_mean") + 2 * F.col("test_sd")).alias("test_hi"))


def _drawn_residuals(drawn: DataFrame, fits: DataFrame, sc: Scaler, p: int) -> DataFrame:
    """Coefficients of each replicate, and the residual that its drawn row has under them."""
    pick = drawn.select("replicate", "pick_v").join(fits.select("replicate", "coef", "beta_std"), on="replicate")
    resid = F.lit(float(sc.scale[-1])) * (F.element_at("pick_v", p + 2) - F.aggregate(
        F.zip_with(F.slice("pick_v", 1, p + 1), "beta_std", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x))
    return pick.select("replicate", "coef", resid.alias("resid"))


def prediction_interval(full: DataFrame, queries: DataFrame | None = None, replicates: int = 1000,
                        seed: int = 99) -> DataFrame:
    """Bootstrap prediction intervals: refit, predict, add a drawn residual."""
    d = final_design()
    q = queries if queries is not None else full.orderBy("line_id").limit(3)
    framed, sc, p, bm, fits = _replicate_fits(full, d, replicates, seed)
    sy = float(sc.scale[-1])
    per_rep = _drawn_residuals(bm, fits, sc, p)
    # the query cars are a handful of rows: their design vectors become literals
    qrows = d.frame(q, ("line_id",)).collect()
    sims = per_rep.select(F.explode(F.array(*[
        F.struct(F.lit(r["line_id"]).alias("line_id"),
                 (F.aggregate(F.zip_with(F.array(*[F.lit(1.0)] + [F.lit(float(r[f"x{i}"])) for i in range(p)]),
                                         "coef", lambda a, b: a * b), F.lit(0.0), lambda s_, x: s_ + x)
                  + F.col("resid")).alias("sim"))
        for r in qrows])).alias("s")).select("s.line_id", "s.sim")
    lo, hi = cunnane_fraction(0.025, replicates), cunnane_fraction(0.975, replicates)
    ci = sims.groupBy("line_id").agg(F.percentile("sim", lo).alias("lo"), F.percentile("sim", hi).alias("hi"))
    point = q.select("line_id", predict_expr(d, final_coefficients(full)).alias("predicted"))
    return point.join(ci, on="line_id").select("line_id", "predicted", "lo", "hi")


def interval_comparison(full: DataFrame, k: int = 10, replicates: int = 1000, seed: int = 31) -> DataFrame:
    """Held-out 95% bounds of mpg by the null model and the final model: approach, n, coverage, mean_width, mean_abs_error.

    Each car is judged by models of the cars in the other folds.  The
    replicates' coefficients and residuals, whose number doesn't depend on the
    data, go to the tasks, which take the quantiles of a car's simulated values
    in arrays.
    """
    d = final_design()
    rows = materialize(full.join(kfold_assign(full, k), on="line_id"), "interval-folds")
    framed, sc, p = _prepare(rows, d, ("line_id", "fold"))
    elsewhere = [F.when(F.col("fold") != f, F.col("y")) for f in range(k)]
    known = framed.agg(*[F.avg(y) for y in elsewhere], *[F.stddev_pop(y) for y in elsewhere]).first()
    means, deviations = np.array(known[:k], dtype=float), np.array(known[k:], dtype=float)
    models, simulated = np.full((k, p + 1), np.nan), np.full((k, replicates, p + 2), np.nan)

    def fit_others(f: int) -> None:
        others = framed.where(F.col("fold") != f).withColumnRenamed("line_id", "key")
        if fit := solve(moments(others, sc, p), sc, p).first():
            models[f] = fit["coef"]
            drawn = materialize(bootstrap_moments(others, sc, p, replicates, seed + f), "interval-replicates")
            for row in _drawn_residuals(drawn, solve(drawn, sc, p, by=["replicate"]), sc, p).collect():
                simulated[f, row["replicate"]] = [*row["coef"], row["resid"]]

    with ThreadPoolExecutor(max_workers=k) as pool:  # the folds' jobs don't depend on each other
        list(pool.map(fit_others, range(k)))
    shares = [cunnane_fraction(0.025, replicates), cunnane_fraction(0.975, replicates)]

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, cars_of in batch.groupby("fold"):
                for at in range(0, len(cars_of), 2_000):
                    part = cars_of.iloc[at:at + 2_000]
                    x = np.column_stack([np.ones(len(part)), part[[f"x{i}" for i in range(p)]].to_numpy(float), np.ones(len(part))])
                    low, high = np.quantile(x @ simulated[fold].T, shares, axis=1)
                    y, spread = part["y"].to_numpy(), 1.96 * deviations[fold]
                    for approach, guess, a, b in (("linear", x[:, :-1] @ models[fold], low, high),
                                                  ("null", means[fold], means[fold] - spread, means[fold] + spread)):
                        yield pd.DataFrame({"approach": approach, "inside": ((a <= y) & (y <= b)).astype(float),
                                            "width": b - a, "error": np.abs(y - guess)})

    return (framed.mapInPandas(judged, "approach string, inside double, width double, error double")
            .groupBy("approach").agg(F.count("*").alias("n"), F.avg("inside").alias("coverage"),
                                     F.avg("width").alias("mean_width"), F.avg("error").alias("mean_abs_error")))


ORDERED_PREDICTORS = ["cylinders", "horsepower", "weight", "model_year", "origin"]


def ordered_residuals(full: DataFrame) -> DataFrame:
    pred = ols_predict(full)
    rows = full.select("line_id", *ORDERED_PREDICTORS).join(pred.select("line_id", "residual"), on="line_id")
    long = to_long(rows, ORDERED_PREDICTORS, keep=("line_id", "residual")).withColumnRenamed("variable", "predictor")
    ranked = with_position(long, ["value", "line_id"], by=["predictor"])
    mx = long.groupBy("predictor").agg(F.max(F.abs("residual")).alias("max_abs_residual"))
    return ranked.join(F.broadcast(mx), on="predictor").select(
        "predictor", "position", "line_id", "value", "residual", "max_abs_residual")


LOWESS_PREDICTORS = ["displacement", "horsepower", "weight", "acceleration", "model_year"]


def lowess_smooth(full: DataFrame) -> DataFrame:
    long = to_long(full, LOWESS_PREDICTORS, keep=("mpg",)).select(
        F.col("variable").alias("predictor"), F.col("value").alias("x"), F.col("mpg").cast("double").alias("y"))
    return lowess(long, by="predictor").select("predictor", "x", "fitted")


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def car_records_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cars; lines that do not parse and missing cells are stored beside them with their reasons."""
    materialize(reject_report(landed.car_lines(spark, data_dir)), "car-rejects")
    return cars(spark, data_dir)


def car_quarantine_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the lines that do not parse and the missing cells, with reasons and their counts."""
    report = materialize(reject_report(landed.car_lines(spark, data_dir)), "car-quarantine")
    counts = report.groupBy("reason", "column_name").agg(F.count("*").alias("n")).select(
        F.col("reason").alias("_r"), F.col("column_name").alias("_c"), "n")
    return report.join(F.broadcast(counts), (F.col("reason") == F.col("_r")) & F.col("column_name").eqNullSafe(
        F.col("_c"))).select("line_id", "reason", "column_name", "line", "n")


def _on_complete(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_parsed_once(spark, data_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


def _ckpt(spark: SparkSession) -> None:
    from loomstat.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)


def _parsed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete cars parsed once and written below the shared folder.

    Jobs that pass over the cars several times (scaling, positions, moments)
    then read typed columns instead of re-parsing the text lines each time.
    """
    _ckpt(spark)
    return materialize(complete(spark, data_dir), "complete-cars")


def fuel_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(cars(spark, data_dir))


fuel_describe_job = _on_complete(describe)
fuel_quantiles_job = _on_complete(quantiles)
fuel_null_model_job = _on_complete(null_model)
fuel_correlations_job = _on_complete(correlations)
fuel_fd_histogram_job = _on_complete(fd_histogram)
fuel_equal_width_histogram_job = _on_complete(equal_width_histogram)
fuel_pair_grid_job = _on_complete(pair_grid)
fuel_grouped_pair_grid_job = _on_complete(grouped_pair_grid)
fuel_lognormal_density_job = _on_complete(lognormal_density)
fuel_interval_comparison_job = _on_complete(interval_comparison)
fuel_normal_fit_gap_job = _on_complete(normal_fit_gap)
fuel_uniform_gap_job = _on_complete(uniform_gap)
fuel_normal_probabilities_job = _on_complete(normal_probabilities)
fuel_ols_fit_job = _on_complete(ols_fit)
fuel_ols_predict_job = _on_complete(ols_predict)
fuel_kfold_assign_job = _on_complete(kfold_assign)
fuel_ordered_residuals_job = _on_complete(ordered_residuals)


def fuel_formula_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return formula_comparison(_parsed_once(spark, data_dir))


def fuel_bootstrap_ols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_ols(_parsed_once(spark, data_dir))


def fuel_coefficient_decisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coefficient_decisions(_parsed_once(spark, data_dir))


def fuel_repeated_cv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_cv(_parsed_once(spark, data_dir))


def fuel_bootstrap_mean_ci_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_mean_ci(_parsed_once(spark, data_dir))


def fuel_learning_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning_curve(_parsed_once(spark, data_dir))


def fuel_prediction_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_interval(_parsed_once(spark, data_dir))


def fuel_lognormal_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lognormal_fit(_parsed_once(spark, data_dir))


def fuel_lowess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lowess_smooth(_parsed_once(spark, data_dir))

"""Sleep-disorder classification: cleaning, profiling, encoding, models.

The landed survey is cleaned once (:func:`clean`), encoded with drop-first
indicator columns (:func:`one_hot`), split into exact train / validation /
test sets by a seeded order (:func:`split`), min-max scaled on the training
rows only (:func:`minmax_scale`) and fed to three MLlib classifiers.
Level lists are the only data collected to the driver (to name indicator
columns); everything else stays in Spark.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.correlation import pearson
from loomstat.functions.labels import correlation_strength
from loomstat.operators.classify import binary_counts, exact_split, fit_binary, in_few_tasks, stratified_folds
from loomstat.operators.kernel_search import svm_fold_hits
from loomstat.operators.ordinal import with_position
from loomstat.operators.tree_search import tree_fold_hits
from loomstat.session import materialize, new_run_dir
from loomstat.sources import landed, sinks

CATEGORICAL = ["gender", "occupation", "bmi_category"]
NUMERIC = ["age", "sleep_duration", "quality_of_sleep", "physical_activity_level", "stress_level",
           "systolic", "diastolic", "heart_rate", "daily_steps"]
# Target codes of the sleep_disorder text (exact match).
TARGET_CODES = {"Sleep Apnea": 0, "Insomnia": 1, "None": 2}
# BMI labels written two ways.
BMI_ALIASES = {"Normal Weight": "Normal"}
# Occupations with very few rows.
RARE_OCCUPATIONS = ["Software Engineer", "Scientist", "Sales Representative", "Manager"]
PRESSURE_PATTERN = r"^\s*(\d+)\s*/\s*(\d+)\s*$"

MODELS = ("svm", "boosted", "forest")
DEFAULT_PARAMS = {
    "svm": {"kernel": "rbf", "C": 10.0, "landmarks": 100},
    "boosted": {"trees": 30, "depth": 3, "step": 0.1},
    "forest": {"trees": 50, "depth": 8, "features": "sqrt"},
}
# Every combination is scored.
DEFAULT_GRIDS = {
    "svm": {"kernel": ["linear", "rbf", "poly", "sigmoid"], "C": [0.001, 0.01, 0.1, 1.0, 10.0],
            "gamma": [0.001, 0.01, 0.1, 1.0, 10.0]},
    "boosted": {"trees": [50, 100, 150, 200], "depth": [3, 5, 7, 9, 11], "step": [0.01, 0.1, 0.2],
                "l1": [0.0, 0.01, 0.1, 1.0]},
    "forest": {"trees": [100, 200, 300], "depth": [None, 10, 20], "min_split": [2, 5, 10], "min_leaf": [1, 2, 4]},
}
SEED = 123


# ---------------------------------------------------------------------------
# Cleaning and profiling
# ---------------------------------------------------------------------------

def clean(records: DataFrame) -> DataFrame:
    """Split blood pressure, unify BMI labels and encode the target."""
    bp = F.col("blood_pressure")
    sys_ = F.regexp_extract(bp, PRESSURE_PATTERN, 1)
    dia = F.regexp_extract(bp, PRESSURE_PATTERN, 2)
    ok = bp.rlike(PRESSURE_PATTERN)
    bmi_map = F.create_map(*[x for k, v in BMI_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    tmap = F.create_map(*[x for k, v in TARGET_CODES.items() for x in (F.lit(k), F.lit(v))])
    return records.select(
        "person_id", "gender", "age", "occupation", "sleep_duration", "quality_of_sleep",
        "physical_activity_level", "stress_level",
        F.coalesce(F.try_element_at(bmi_map, F.col("bmi_category")), F.col("bmi_category")).alias("bmi_category"),
        F.when(ok, sys_.try_cast("int")).alias("systolic"),
        F.when(ok, dia.try_cast("int")).alias("diastolic"),
        "heart_rate", "daily_steps",
        F.try_element_at(tmap, F.col("sleep_disorder")).cast("int").alias("target"),
    )


def bad_pressure(records: DataFrame) -> DataFrame:
    """Rows whose blood pressure is present but not two integers."""
    return records.where(F.col("blood_pressure").isNotNull() & ~F.col("blood_pressure").rlike(PRESSURE_PATTERN)) \
        .select("person_id", "blood_pressure")


def category_summary(records: DataFrame) -> DataFrame:
    cols = CATEGORICAL + ["sleep_disorder"]
    long = records.select(*cols).unpivot([], cols, "variable", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("variable", "value").agg(F.count("*").alias("count"))
    totals = long.groupBy("variable").agg(F.count("*").alias("_t"))
    return counts.join(F.broadcast(totals), on="variable").select(  # one row per column
        "variable", "value", "count", (F.col("count") / F.col("_t")).alias("share"))


def isin_share(records: DataFrame) -> DataFrame:
    agg = records.agg(F.count("*").alias("n_rows"),
                      F.count_if(F.col("occupation").isin(RARE_OCCUPATIONS)).alias("n_in"))
    return agg.select(F.col("n_rows").cast("long"), F.col("n_in").cast("long"),
                      F.try_divide(F.col("n_in"), F.col("n_rows")).cast("double").alias("share"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count("*").alias("_n"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cols)])
        types = {c: df.schema[c].dataType.simpleString() for c in cols}
        stack = ", ".join(f"'{c}', '{types[c]}', c{i}" for i, c in enumerate(cols))
        parts.append(agg.selectExpr(f"'{name}' AS table_name", "_n AS n_rows",
                                    f"stack({len(cols)}, {stack}) AS (column_name, data_type, non_null)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "data_type", F.col("n_rows").cast("long"),
                      F.col("non_null").cast("long"))


def levels(cleaned: DataFrame) -> DataFrame:
    """Code table: 0-based position of each value in code-point order."""
    long = cleaned.select(*CATEGORICAL).unpivot([], CATEGORICAL, "variable", "value") \
        .where(F.col("value").isNotNull()).distinct()
    ranked = with_position(long, ["value"], by=["variable"])
    return ranked.select("variable", "value", (F.col("position") - 1).cast("int").alias("code"))


def level_lists(cleaned: DataFrame) -> dict[str, list[str]]:
    """Sorted levels per categorical column: the names of the indicator columns.

    Distinct values are reduced on the executors; only the level lists reach
    the driver, sorted there in code-point order (as Spark orders strings).
    """
    long = cleaned.select(*CATEGORICAL).unpivot([], CATEGORICAL, "variable", "value") \
        .where(F.col("value").isNotNull()).distinct()
    out: dict[str, list[str]] = {c: [] for c in CATEGORICAL}
    for r in long.collect():
        out[r["variable"]].append(r["value"])
    return {c: sorted(v, key=lambda x: x.encode("utf-8")) for c, v in out.items()}


def dummy_name(col: str, value: str) -> str:
    return f"{col}_{value}"


def one_hot(cleaned: DataFrame, lv: dict[str, list[str]] | None = None) -> DataFrame:
    """Numeric columns, drop-first indicators ``<column>_<value>`` and the target."""
    lv = lv or level_lists(cleaned)
    dummies = []
    for c in CATEGORICAL:
        for v in lv[c][1:]:
            dummies.append(F.when(F.col(c).isNull(), F.lit(None)).otherwise(
                F.col(c).eqNullSafe(F.lit(v)).cast("int")).alias(dummy_name(c, v)))
    return cleaned.select("person_id", *NUMERIC, *dummies, "target")


def indicator_encode(cleaned: DataFrame) -> DataFrame:
    """Categories as 0/1 arrays with a place for every level: person_id and one array per column.

    Levels are those of the rows that the classifiers use, in code-point order.
    NULL and any other value give zeros.
    """
    known = level_lists(cleaned.where(F.col("target").isin(0, 1)))

    def places(column: str) -> Column:
        levels_of = F.array(*map(F.lit, known[column])).cast("array<string>")
        return F.transform(levels_of, lambda level: F.col(column).eqNullSafe(level).cast("int")).alias(column)

    return cleaned.select("person_id", *map(places, CATEGORICAL))


def feature_columns(encoded: DataFrame) -> list[str]:
    return [c for c in encoded.columns if c not in ("person_id", "target", "split")]


def encoded_correlation(encoded: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of encoded columns.

    Each row emits one (pair, x, y) entry per unordered pair where both values
    are present; ``corr`` per pair is a partial aggregate, so each task sends at
    most one small buffer per pair to the shuffle, however many rows it read.
    """
    cols = feature_columns(encoded) + ["target"]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    dbl = encoded.select(*[F.col(f"`{c}`").cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    idx = {c: i for i, c in enumerate(cols)}
    entries = F.array(*[F.struct(F.lit(t).alias("t"), F.col(f"v{idx[a]}").alias("a"), F.col(f"v{idx[b]}").alias("b"))
                        for t, (a, b) in enumerate(pairs)])
    long = dbl.select(F.explode(entries).alias("e")).select("e.t", "e.a", "e.b")
    r = long.groupBy("t").agg(pearson(F.col("a"), F.col("b")).alias("r"))
    names = F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y")) for a, b in pairs])
    named = r.select(F.element_at(names, F.col("t") + 1).alias("p"), "r")
    both = named.select(F.explode(F.array(
        F.struct(F.col("p.x").alias("x"), F.col("p.y").alias("y"), F.col("r").alias("r")),
        F.struct(F.col("p.y").alias("x"), F.col("p.x").alias("y"), F.col("r").alias("r")))).alias("o"))
    return both.select("o.x", "o.y", "o.r", correlation_strength(F.col("o.r")).alias("strength"))


# ---------------------------------------------------------------------------
# Splits, scaling, imputation
# ---------------------------------------------------------------------------

def split(cleaned: DataFrame, test: float = 0.2, validation: float = 0.1, seed: int = SEED) -> DataFrame:
    labelled = cleaned.where(F.col("target").isNotNull())
    return exact_split(labelled, "person_id", test, validation, seed)


def minmax_scale(encoded: DataFrame, splits: DataFrame) -> DataFrame:
    """Min-max scaling fitted on the training split; constant columns give 0.

    A missing feature (an unparsable blood pressure) takes the training mean,
    so every model sees complete rows.
    """
    rows = encoded.join(splits, on="person_id")
    feats = feature_columns(encoded)
    stats = rows.where(F.col("split") == "train").agg(
        *[F.min(F.col(f"`{c}`")).alias(f"lo{i}") for i, c in enumerate(feats)],
        *[F.max(F.col(f"`{c}`")).alias(f"hi{i}") for i, c in enumerate(feats)],
        *[F.avg(F.col(f"`{c}`")).alias(f"mu{i}") for i, c in enumerate(feats)]).first()
    scaled = []
    for i, c in enumerate(feats):
        lo, hi, mu = stats[f"lo{i}"], stats[f"hi{i}"], stats[f"mu{i}"]
        if lo is None or hi is None or hi == lo:
            scaled.append(F.lit(0.0).alias(c))
        else:
            x = F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float(mu)))
            scaled.append(((x - F.lit(float(lo))) / F.lit(float(hi - lo))).alias(c))
    return rows.select("person_id", "split", *scaled, "target")


def forest_impute(encoded: DataFrame, seed: int = SEED, trees: int = 50, depth: int = 8) -> DataFrame:
    """Fill missing targets with a forest trained on the labelled rows."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    feats = feature_columns(encoded)
    means = encoded.where(F.col("target").isNotNull()).agg(
        *[F.avg(F.col(f"`{c}`")).alias(f"mu{i}") for i, c in enumerate(feats)]).first()
    filled = [F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float(means[f"mu{i}"] or 0.0))).alias(c)
              for i, c in enumerate(feats)]
    asm = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep")
    base = asm.transform(encoded.select("person_id", *filled, F.col("target").cast("double").alias("label")))
    rf = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    model = rf.fit(base.where(F.col("label").isNotNull()))
    pred = model.transform(base).select("person_id", "label", F.col("prediction").cast("int").alias("p"))
    return pred.select("person_id", F.coalesce(F.col("label").cast("int"), F.col("p")).alias("target_filled"),
                       F.col("label").isNull().alias("imputed"))


def chained_impute(cleaned: DataFrame, columns: tuple[str, ...] = ("systolic", "diastolic", "target"), seed: int = SEED,
                   trees: int = 50, depth: int = 8) -> DataFrame:
    """Fill incomplete columns in turn; each filled one helps to predict the next: person_id, the columns, imputed.

    A forest learns each column from the rows that have it.  A number is filled
    with the median of the values that the forest finds likely, the target with
    the likeliest.  ``imputed`` names a row's filled columns.  A column without
    any value stays NULL, and plays no part in the others.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexerModel, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    encoded = one_hot(cleaned)
    features = [c for c in feature_columns(encoded) if c not in columns]
    plain = [f"x{i}" for i in range(len(features))]  # level names may hold any sign
    rows = encoded.select("person_id", *[F.col(f"`{c}`").cast("double").alias(x) for c, x in zip(features, plain)], *columns,
                          F.array().cast("array<string>").alias("imputed"))
    for column in columns:
        known = rows.where(F.col(column).isNotNull())
        values = sorted(r[0] for r in known.select(column).distinct().collect())
        if not values:
            continue
        indexer = StringIndexerModel.from_labels([str(v) for v in values], inputCol=column, outputCol="__class", handleInvalid="keep")
        assembler = VectorAssembler(inputCols=plain, outputCol="__features")
        forest = RandomForestClassifier(featuresCol="__features", labelCol="__class", numTrees=trees, maxDepth=depth, seed=seed)
        ready = assembler.transform(rows)
        chance = F.slice(vector_to_array("probability"), 1, len(values))
        if column == "target":
            place = F.array_position(chance, F.array_max(chance))
        else:
            half = F.aggregate(chance, F.lit(0.0), lambda total, x: total + x) / 2
            place = F.aggregate(chance, F.struct(F.lit(0.0).alias("sum"), F.lit(1).alias("at")), lambda seen, x: F.struct(
                (seen["sum"] + x).alias("sum"), (seen["at"] + (seen["sum"] + x < half).cast("int")).alias("at")))["at"]
        guess = F.array(*map(F.lit, values))[(F.least(place, F.lit(len(values))) - 1).cast("int")]
        scored = forest.fit(indexer.transform(ready.where(F.col(column).isNotNull()))).transform(ready)
        missing = F.col(column).isNull()
        rows = materialize(scored.select(
            "person_id", *plain, *[F.coalesce(c, guess).alias(c) if c == column else c for c in columns],
            F.when(missing, F.array_append("imputed", F.lit(column))).otherwise(F.col("imputed")).alias("imputed")), "sleep-filled")
        rows = rows.withColumn(f"x{len(plain)}", F.col(column).cast("double"))
        plain.append(f"x{len(plain)}")
    return rows.select("person_id", *columns, "imputed")


# ---------------------------------------------------------------------------
# Classification
# ---------------------------------------------------------------------------

def binary_rows(scaled: DataFrame) -> DataFrame:
    """Sleep apnea (0) versus insomnia (1); other targets left out."""
    return scaled.where(F.col("target").isin(0, 1))


def _fit(kind: str, train: DataFrame, feats: list[str], params: dict | None, seed: int = SEED):
    p = dict(DEFAULT_PARAMS[kind])
    p.update(params or {})
    return fit_binary(kind, train, feats, seed=seed, **p)


def classify(scaled: DataFrame, kind: str, params: dict | None = None) -> DataFrame:
    rows = binary_rows(scaled)
    feats = feature_columns(scaled)
    model = _fit(kind, rows.where(F.col("split") == "train"), feats, params)
    scored = model.score(rows.where(F.col("split") == "test").drop("split"))
    metric = "score" if kind == "svm" else "probability"
    return scored.select("person_id", "target", "predicted", metric)


def cross_val_accuracy(scaled: DataFrame, k: int = 10, seed: int = SEED,
                       params: dict[str, dict] | None = None, parallelism: int = 8) -> DataFrame:
    """Stratified k-fold accuracy of each model on the training split.

    The model x fold fits are independent Spark jobs, submitted from a thread
    pool so the cluster runs them side by side.
    """
    spark = scaled.sparkSession
    train = binary_rows(scaled).where(F.col("split") == "train").drop("split")
    feats = feature_columns(scaled)
    folds = stratified_folds(train, "person_id", "target", k, seed)
    data = in_few_tasks(materialize(train.join(folds, on="person_id"), "sleep-cv-folds"))

    def one(task: tuple[str, int]) -> tuple[str, int, float]:
        kind, f = task
        model = _fit(kind, data.where(F.col("fold") != f).drop("fold"), feats, (params or {}).get(kind))
        pred = model.score(data.where(F.col("fold") == f).drop("fold"))
        acc = pred.agg(F.avg((F.col("predicted") == F.col("target")).cast("double"))).first()[0]
        return kind, f, float(acc) if acc is not None else float("nan")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(one, [(kind, f) for kind in MODELS for f in range(k)]))
    per_fold = spark.createDataFrame(rows, "model string, fold int, accuracy double")
    summary = per_fold.groupBy("model").agg(F.avg("accuracy").alias("accuracy"),
                                            F.stddev_pop("accuracy").alias("deviation"))
    return per_fold.withColumn("deviation", F.lit(None).cast("double")).unionByName(
        summary.select("model", F.lit(None).cast("int").alias("fold"), "accuracy", "deviation"))


def grid_search(scaled: DataFrame, grids: dict[str, dict] | None = None, k: int = 10, seed: int = SEED) -> DataFrame:
    """Cross-validated accuracy of every parameter combination; the best of each model flagged.

    Each grid names all parameters of its model.  Ties go to the first
    combination in grid order.  A fold without rows does not count.
    """
    spark = scaled.sparkSession
    grids = grids or DEFAULT_GRIDS
    train = binary_rows(scaled).where(F.col("split") == "train").drop("split")
    feats = feature_columns(scaled)
    folds = stratified_folds(train, "person_id", "target", k, seed)
    data = materialize(train.join(folds, on="person_id"), "sleep-grid-folds")
    shares = defaultdict(dict)  # accuracy by fold of each combination
    if not data.isEmpty():
        if svm := grids.get("svm"):
            kernels = [(kernel, gamma) for kernel in svm["kernel"] for gamma in svm["gamma"][:1 if kernel == "linear" else None]]
            for row in svm_fold_hits(data, feats, kernels, svm["C"], k, seed).itertuples():
                kernel, gamma = kernels[row.kernel]
                for each in svm["gamma"] if kernel == "linear" else [gamma]:  # a linear kernel has no gamma
                    shares["svm", row.cost, each, kernel][row.fold] = row.hits / row.n if row.n else None
        if grids.get("boosted") or grids.get("forest"):
            found = tree_fold_hits(data, feats, grids.get("boosted", {}), grids.get("forest", {}), k, seed)
            for row in found.to_dict("records"):
                combination = tuple(row[x] for x in sorted(grids[row["model"]]))
                shares[(row["model"], *combination)][row["fold"]] = row["hits"] / row["n"]
    rows = []
    for kind, grid in grids.items():
        for number, values in enumerate(product(*[grid[x] for x in sorted(grid)])):
            accuracies = [a for _, a in sorted(shares[(kind, *values)].items()) if a is not None]
            rows.append((kind, number, ", ".join(f"{x}={v}" for x, v in zip(sorted(grid), values)),
                         fmean(accuracies) if accuracies else None, pstdev(accuracies) if accuracies else None))
    scores = spark.createDataFrame(rows, "model string, candidate int, params string, mean_accuracy double, "
                                         "std_accuracy double")
    w = Window.partitionBy("model").orderBy(F.desc("mean_accuracy"), "candidate")  # one row per candidate
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("is_best", F.col("rank") == 1)


def binary_metrics(scaled: DataFrame) -> DataFrame:
    preds = None
    for kind in MODELS:
        p = classify(scaled, kind).select(F.lit(kind).alias("model"), "target", "predicted")
        preds = p if preds is None else preds.unionByName(p)
    return binary_counts(preds, by=["model"])


SPLITS = [(0.4, 0.1), (0.3, 0.1), (0.2, 0.1), (0.1, 0.1)]  # (test, validation) shares


def split_comparison(cleaned: DataFrame, encoded: DataFrame, k: int = 10, seed: int = SEED,
                     parallelism: int = 6) -> DataFrame:
    """Models x splits x (cross-validation, validation, test) metrics.

    Each (split, model) pair is an independent set of Spark jobs; they are
    submitted from a thread pool.
    """
    spark = cleaned.sparkSession
    prepared = []
    for test, val in SPLITS:
        name = f"{round((1 - test - val) * 100)}/{round(val * 100)}/{round(test * 100)}"
        scaled = materialize(minmax_scale(encoded, split(cleaned, test, val, seed)), "sleep-split")
        rows = in_few_tasks(binary_rows(scaled))
        train = rows.where(F.col("split") == "train").drop("split")
        folds = stratified_folds(train, "person_id", "target", k, seed)
        cv_data = in_few_tasks(materialize(train.join(folds, on="person_id"), "sleep-split-folds"))
        prepared.append((name, feature_columns(scaled), rows, train, cv_data))

    def metrics(pred: DataFrame) -> tuple:
        m = binary_counts(pred.select("target", "predicted")).first()
        return (m.accuracy, m.precision, m.recall, m.f1)

    def one(task) -> list[tuple]:
        (name, feats, rows, train, cv_data), kind = task
        accs = []
        for f in range(k):
            model = _fit(kind, cv_data.where(F.col("fold") != f).drop("fold"), feats, None, seed)
            pred = model.score(cv_data.where(F.col("fold") == f).drop("fold"))
            accs.append(pred.agg(F.avg((F.col("predicted") == F.col("target")).cast("double"))).first()[0])
        out = [(kind, name, "cross_validation", float(sum(accs) / len(accs)), None, None, None)]
        model = _fit(kind, train, feats, None, seed)
        for phase in ("validation", "test"):
            out.append((kind, name, phase) + metrics(model.score(rows.where(F.col("split") == phase).drop("split"))))
        return out

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(one, [(p, kind) for p in prepared for kind in MODELS]))
    rows = [r for part in results for r in part]
    return spark.createDataFrame(rows, "model string, split string, phase string, accuracy double, "
                                       "precision double, recall double, f1 double")


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(landed.sleep_records(spark, data_dir))


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    from loomstat.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    c = _cleaned(spark, data_dir)
    return minmax_scale(one_hot(c), split(c)).checkpoint()


def sleep_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir)


def sleep_csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the survey as a headed CSV and read it back, with the usual tokens as missing values."""
    path = new_run_dir(spark, "sleep-csv")
    records = landed.sleep_records(spark, data_dir)
    sinks.write_csv(records, path)
    return sinks.read_csv_with_tokens(spark, path, records.schema)


def sleep_indicator_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicator_encode(_cleaned(spark, data_dir))


def sleep_chained_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chained_impute(_cleaned(spark, data_dir))


def sleep_pressure_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the records whose blood pressure cannot be read: person_id, blood_pressure."""
    return materialize(bad_pressure(landed.sleep_records(spark, data_dir)), "sleep-pressure-report")


def sleep_category_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_summary(landed.sleep_records(spark, data_dir))


def sleep_isin_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return isin_share(landed.sleep_records(spark, data_dir))


def sleep_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile({"sleep_records": landed.sleep_records(spark, data_dir),
                         "survey_responses": landed.survey_responses(spark, data_dir)})


def sleep_label_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels(_cleaned(spark, data_dir))


def sleep_one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot(_cleaned(spark, data_dir))


def sleep_encoded_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoded_correlation(one_hot(_cleaned(spark, data_dir)))


def sleep_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(_cleaned(spark, data_dir))


def sleep_minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir)


def sleep_forest_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest_impute(one_hot(_cleaned(spark, data_dir)))


def sleep_svm_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(_scaled(spark, data_dir), "svm")


def sleep_boosted_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(_scaled(spark, data_dir), "boosted")


def sleep_forest_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(_scaled(spark, data_dir), "forest")


def sleep_cross_val_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_val_accuracy(_scaled(spark, data_dir))


def sleep_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_search(_scaled(spark, data_dir))


def sleep_binary_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_metrics(_scaled(spark, data_dir))


def sleep_split_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from loomstat.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    c = _cleaned(spark, data_dir)
    return split_comparison(c, one_hot(c))

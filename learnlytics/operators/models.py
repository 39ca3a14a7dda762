"""At-risk models and geometry over the feature matrix: classifiers, regression, clustering,
neighbours, kernels and projections, with their metrics.

Models are MLlib estimators fitted on distributed rows. Neighbour searches block rows on a
grid over the first coordinates, which is exact for a radius, and collapse identical vectors
first, so a popular point costs one row and not its square.
"""

from __future__ import annotations

import functools
import math
import os

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import MinMaxScaler, PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.config import PREDICTION_AS_OF, materialize, new_run_dir
from learnlytics.operators.indicators import FEATURE_NAMES, feature_matrix, stored_feature_matrix
from learnlytics.operators.nearest import nearest_rows
from learnlytics.operators.ordering import with_positions
from learnlytics.operators.stats import global_median, pearson
from learnlytics.operators.timesplit import split_ranges
from learnlytics.sources.tables import Tables

KEYS = ["sample_id", "range_index"]


def labelled_sets(t: Tables, as_of: int = PREDICTION_AS_OF):
    """Feature rows of finished courses (training) and of the others (to predict)."""
    fm = feature_matrix(t).withColumn("vec", array_to_vector("features"))
    ends = t.course.select(F.col("id").alias("course_id"), "enddate")
    done = (F.col("enddate") > 0) & (F.col("enddate") <= as_of)
    fm = materialize(fm.join(ends, "course_id").withColumn("_done", done).drop("enddate"))
    return fm.filter("_done").drop("_done"), fm.filter("NOT _done").drop("_done")


def holdout(train: DataFrame, share: float = 0.3, seed: int = 7):
    """Disjoint train and test rows of finished courses, by a seeded hash of the course id."""
    h = F.pmod(F.xxhash64("course_id", F.lit(seed)), F.lit(1000)) < int(share * 1000)
    return train.filter(~h), train.filter(h)


def _accuracy(pred: DataFrame) -> float:
    r = pred.agg(F.avg((F.col("prediction").cast("int") == F.col("label")).cast("double"))).collect()[0][0]
    return float(r) if r is not None else float("nan")


#: How much of a classifier's deviation from the share of class 1 in the training rows may be kept.
KEPT = (0.25, 0.5, 0.75, 1.0)


def trust(fit, train: DataFrame, folds: int = 2) -> tuple[float, float]:
    """(share of class 1, how much of a classifier's deviation from it to keep), by cross-validation over whole courses.

    ``fit`` takes rows and returns a function that adds ``p``, the probability of class 1, to others. Students of a course
    resemble each other, so a classifier that learned the courses by heart looks better than it is. One counts only
    if its gain over always naming the larger class exceeds twice the standard error of that gain between unseen courses;
    otherwise so little is kept that probabilities still rank students, but none crosses one half.
    """
    base = train.agg(F.avg("label")).first()[0]
    if base is None:
        raise ValueError("there are no labelled rows of finished courses to learn from")
    base = float(base)
    # At abs(0.5 - base) / max(base, 1 - base), a student whom the classifier is sure of would reach one half.
    least = 0.99 * abs(0.5 - base) / max(base, 1 - base)
    fold, seen = F.pmod(F.xxhash64("course_id", F.lit(5)), F.lit(folds)), []
    for k in range(folds):
        rest, held = train.filter(fold != k), train.filter(fold == k)
        if not held.isEmpty() and rest.select("label").distinct().count() == 2:
            seen.append(fit(rest)(held).select("course_id", "label", "p"))
    if not seen:
        return base, least

    def right(kept: float) -> Column:
        return ((F.lit(base) + kept * (F.col("p") - base) >= 0.5).cast("int") == F.col("label")).cast("int")

    courses = functools.reduce(DataFrame.union, seen).groupBy("course_id").agg(
        *[F.sum(right(kept) - (F.col("label") == int(base >= 0.5)).cast("int")).alias(f"g{i}") for i, kept in enumerate(KEPT)])
    gains = courses.agg(*[(F.sum(f"g{i}") - 2 * F.sqrt(F.sum(F.col(f"g{i}") * F.col(f"g{i}")))).alias(f"g{i}") for i in range(len(KEPT))]).first()
    gain, kept = max(zip(gains, KEPT))
    return base, kept if gain > 0 else least


def predict_cautiously(fit, train: DataFrame, rows: DataFrame) -> DataFrame:
    """Adds ``p``, the probability of class 1, and ``prediction`` to the rows, deviating from the base rate as far as :func:`trust` allows."""
    base, kept = trust(fit, train)
    return _toward(fit(train)(rows), base, kept)


def _toward(scored: DataFrame, base: float, kept: float) -> DataFrame:
    p = F.lit(base) + kept * (F.col("p") - base)
    return scored.withColumn("p", p).withColumn("prediction", (F.col("p") >= 0.5).cast("int"))


def _with_probability(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("p", vector_to_array("probability").getItem(1))


def fit_logistic(train: DataFrame):
    model = logistic_model(train)
    return lambda rows: _with_probability(model, rows)


def logistic_model(train: DataFrame) -> PipelineModel:
    lr = LogisticRegression(featuresCol="vec", labelCol="label", maxIter=100)
    return Pipeline(stages=[lr]).fit(train)


def train_and_predict_at_risk(spark: SparkSession, t: Tables, as_of: int = PREDICTION_AS_OF,
                              model_dir: str | None = None) -> DataFrame:
    """Fit on finished courses, save the model, and predict the latest closed range of other courses."""
    train, other = labelled_sets(t, as_of)
    base, kept = trust(fit_logistic, train)
    model = logistic_model(train)
    if model_dir:
        model.write().overwrite().save(os.path.join(model_dir, "classifier"))
        spark.createDataFrame([(base, kept)], "base double, kept double").write.mode("overwrite").parquet(os.path.join(model_dir, "trust"))
        model = PipelineModel.load(os.path.join(model_dir, "classifier"))
        base, kept = spark.read.parquet(os.path.join(model_dir, "trust")).first()
    ranges = split_ranges(t.course).select("course_id", "range_index", "range_end").filter(F.col("range_end") <= as_of)
    last = ranges.groupBy("course_id").agg(F.max("range_index").alias("range_index"))
    rows = other.join(last, ["course_id", "range_index"])
    return _toward(_with_probability(model, rows), base, kept).select(*KEYS, "prediction", F.col("p").alias("probability"))


def train_and_predict_at_risk_job(spark: SparkSession, root: str, as_of: int = PREDICTION_AS_OF) -> DataFrame:
    wd = new_run_dir(spark, "at-risk-model")
    out = train_and_predict_at_risk(spark, Tables(spark, root), as_of, os.path.join(wd, "model"))
    out.write.parquet(os.path.join(wd, "predictions"))
    return spark.read.parquet(os.path.join(wd, "predictions"))


def evaluate_model(spark: SparkSession, t: Tables, iterations: int = 10, share: float = 0.3,
                   max_deviation: float = 0.02, as_of: int = PREDICTION_AS_OF) -> DataFrame:
    """Repeated hold-out accuracy of the plain logistic classifier: mean, deviation and an instability flag."""
    train, _ = labelled_sets(t, as_of)
    scores = []
    for i in range(iterations):
        tr, te = holdout(train, share, seed=i)
        if tr.isEmpty() or te.isEmpty():
            continue
        scores.append(_accuracy(logistic_model(tr).transform(te)))
    mean = float(np.mean(scores)) if scores else None
    dev = float(np.std(scores)) if scores else None
    return spark.createDataFrame([(iterations, mean, dev, bool(dev is not None and dev > max_deviation))],
                                 "iterations int, mean_score double, deviation double, unstable boolean")


def evaluate_model_job(spark: SparkSession, root: str, iterations: int = 10) -> DataFrame:
    return evaluate_model(spark, Tables(spark, root), iterations)


def adaline(train: DataFrame, max_iter: int = 1000, normalize: bool = True) -> PipelineModel:
    """Squared-loss linear classifier on standardised inputs, labels as -1 and +1."""
    stages = [StandardScaler(inputCol="vec", outputCol="_z", withMean=True, withStd=True)] if normalize else []
    lin = LinearRegression(featuresCol="_z" if normalize else "vec", labelCol="_pm", predictionCol="_score",
                           maxIter=max_iter, regParam=0.0)
    return Pipeline(stages=stages + [lin]).fit(train.withColumn("_pm", F.col("label") * 2.0 - 1.0))


def fit_adaline(train: DataFrame, max_iter: int = 1000, normalize: bool = True):
    model = adaline(train, max_iter, normalize)
    return lambda rows: model.transform(rows).withColumn("p", F.least(F.greatest((F.col("_score") + 1) / 2, F.lit(0.0)), F.lit(1.0)))


def adaline_classify_job(spark: SparkSession, root: str, max_iter: int = 1000, normalize: bool = True) -> DataFrame:
    train, test = labelled_sets(Tables(spark, root))
    return predict_cautiously(lambda rows: fit_adaline(rows, max_iter, normalize), train, test).select(*KEYS, "prediction")


def random_fourier(vec_array: Column, width: int, components: int = 64, gamma: float | None = None,
                   seed: int = 11) -> Column:
    """Explicit feature map approximating the RBF kernel ``exp(-gamma ||x - y||^2)``."""
    gamma = gamma if gamma is not None else 1.0 / width
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(components, width))
    b = rng.uniform(0, 2 * math.pi, size=components)
    scale = math.sqrt(2.0 / components)
    comps = []
    for k in range(components):
        dot = sum((vec_array.getItem(j) * float(w[k, j]) for j in range(width)), F.lit(float(b[k])))
        comps.append(F.cos(dot) * scale)
    return F.array(*comps)


def fit_svm(train: DataFrame, cost: float = 1.0, kernel: str = "rbf"):
    """A support-vector machine; the logistic function of a row's distance from the border stands for its probability."""
    def mapped(rows):
        if kernel != "rbf":
            return rows
        return rows.withColumn("_k", array_to_vector(random_fourier(F.col("features"), len(FEATURE_NAMES))))

    rows = materialize(mapped(train))
    svc = LinearSVC(featuresCol="_k" if kernel == "rbf" else "vec", labelCol="label", regParam=1.0 / (cost * max(rows.count(), 1)), maxIter=100)
    model = svc.fit(rows)
    return lambda rows: model.transform(mapped(rows)).withColumn("p", 1 / (1 + F.exp(-vector_to_array("rawPrediction").getItem(1))))


def svm_classify_job(spark: SparkSession, root: str, cost: float = 1.0, kernel: str = "rbf") -> DataFrame:
    train, test = labelled_sets(Tables(spark, root))
    return predict_cautiously(lambda rows: fit_svm(rows, cost, kernel), train, test).select(*KEYS, "prediction")


def fit_mlp(train: DataFrame, hidden=(8,)):
    layers = [len(FEATURE_NAMES), *hidden, 2]
    model = MultilayerPerceptronClassifier(featuresCol="vec", labelCol="label", layers=layers, seed=3, maxIter=200).fit(train)
    return lambda rows: _with_probability(model, rows)


def mlp_classify_job(spark: SparkSession, root: str, hidden=(8,)) -> DataFrame:
    train, test = labelled_sets(Tables(spark, root))
    return predict_cautiously(lambda rows: fit_mlp(rows, hidden), train, test).select(*KEYS, "prediction")


def transformer_chain(train: DataFrame, stages=None) -> Pipeline:
    """A chain of transformers ending in an estimator; by default scale, project, classify."""
    stages = stages or [StandardScaler(inputCol="vec", outputCol="_z", withMean=True, withStd=True),
                        PCA(inputCol="_z", outputCol="_p", k=5),
                        LogisticRegression(featuresCol="_p", labelCol="label")]
    return Pipeline(stages=stages)


def transformer_chain_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the chain on finished courses, save it, load it back and predict the other rows."""
    train, test = labelled_sets(Tables(spark, root))
    path = os.path.join(new_run_dir(spark, "transformer-chain"), "model")
    transformer_chain(train).fit(train).write().overwrite().save(path)
    model = PipelineModel.load(path)
    p = model.transform(test)
    return p.select(*KEYS, F.col("prediction").cast("int").alias("prediction"),
                    vector_to_array("probability").getItem(1).alias("probability"))


def feature_union(df: DataFrame, pipelines=None) -> DataFrame:
    """Several transformations of the same rows placed side by side in one vector (no join)."""
    pipelines = pipelines or [[StandardScaler(inputCol="vec", outputCol="_std", withMean=True, withStd=True)],
                              [MinMaxScaler(inputCol="vec", outputCol="_mm")]]
    outs = [p[-1].getOutputCol() for p in pipelines]
    stages = [s for p in pipelines for s in p] + [VectorAssembler(inputCols=outs, outputCol="_union")]
    return Pipeline(stages=stages).fit(df).transform(df)


def feature_union_job(spark: SparkSession, root: str) -> DataFrame:
    fm = stored_feature_matrix(Tables(spark, root)).withColumn("vec", array_to_vector("features"))
    return feature_union(fm).select(*KEYS, vector_to_array("_union").alias("features"))


def least_squares(df: DataFrame, target: str = "label", features: str = "features", width: int | None = None):
    """OLS with an intercept by normal equations: the Gram matrix is one distributed aggregate,
    and the least-norm solution of the small system is taken with a pseudo-inverse."""
    width = width or len(df.select(features).first()[0])
    xs = [F.lit(1.0)] + [F.col(features).getItem(j) for j in range(width)]
    y = F.col(target).cast("double")
    aggs = [F.sum(xs[i] * xs[j]).alias(f"g{i}_{j}") for i in range(width + 1) for j in range(i, width + 1)]
    aggs += [F.sum(xs[i] * y).alias(f"b{i}") for i in range(width + 1)]
    row = df.agg(*aggs).collect()[0]
    g = np.zeros((width + 1, width + 1))
    for i in range(width + 1):
        for j in range(i, width + 1):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"] or 0.0
    b = np.array([row[f"b{i}"] or 0.0 for i in range(width + 1)])
    return np.linalg.pinv(g) @ b


def least_squares_job(spark: SparkSession, root: str) -> DataFrame:
    coef = least_squares(stored_feature_matrix(Tables(spark, root)))
    rows = [("intercept", float(coef[0]))] + [(str(j), float(v)) for j, v in enumerate(coef[1:])]
    return spark.createDataFrame(rows, "term string, value double")


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """MSE, MSLE (NULL if any value is at most -1), MAE, median and maximum error, R² as squared correlation."""
    y, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    e = df.select(y.alias("y"), p.alias("p"), F.abs(y - p).alias("ae"))
    m = e.agg(F.avg(F.pow(F.col("y") - F.col("p"), 2)).alias("mse"),
              F.when(F.min(F.least("y", "p")) > -1, F.avg(F.pow(F.log1p("y") - F.log1p("p"), 2))).alias("msle"),
              F.avg("ae").alias("mae"), F.max("ae").alias("max_error"),
              F.pow(pearson(F.col("y"), F.col("p")), 2).alias("r2"))
    median_ae = global_median(e, "ae")
    return m.select("mse", "msle", "mae", F.lit(median_ae).cast("double").alias("median_ae"), "max_error", "r2")


def regression_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    fm = stored_feature_matrix(Tables(spark, root))
    coef = least_squares(fm)
    pred = sum((F.col("features").getItem(j) * float(c) for j, c in enumerate(coef[1:])), F.lit(float(coef[0])))
    return regression_metrics(fm.withColumn("_pred", pred), "label", "_pred")


# ---------------------------------------------------------------- neighbours on a grid

def _distance(a: Column, b: Column, metric: str = "euclidean", p: float = 3.0, width: int | None = None) -> Column:
    """Distance of two equal-length arrays; unrolled into plain arithmetic when ``width`` is known."""
    if width is not None:
        diffs = [a.getItem(j) - b.getItem(j) for j in range(width)]
        if metric in ("euclidean", "squared"):
            sq = sum((d * d for d in diffs[1:]), diffs[0] * diffs[0])
            return F.sqrt(sq) if metric == "euclidean" else sq
        if metric == "manhattan":
            return sum((F.abs(d) for d in diffs[1:]), F.abs(diffs[0]))
        if metric == "chebyshev":
            return F.greatest(*[F.abs(d) for d in diffs]) if width > 1 else F.abs(diffs[0])
        if metric == "minkowski":
            return F.pow(sum((F.pow(F.abs(d), p) for d in diffs[1:]), F.pow(F.abs(diffs[0]), p)), 1.0 / p)
        raise ValueError(metric)
    d = F.zip_with(a, b, lambda x, y: x - y)
    if metric == "euclidean":
        return F.sqrt(F.aggregate(d, F.lit(0.0), lambda acc, v: acc + v * v))
    if metric == "squared":
        return F.aggregate(d, F.lit(0.0), lambda acc, v: acc + v * v)
    if metric == "manhattan":
        return F.aggregate(d, F.lit(0.0), lambda acc, v: acc + F.abs(v))
    if metric == "chebyshev":
        return F.aggregate(d, F.lit(0.0), lambda acc, v: F.greatest(acc, F.abs(v)))
    if metric == "minkowski":
        return F.pow(F.aggregate(d, F.lit(0.0), lambda acc, v: acc + F.pow(F.abs(v), p)), 1.0 / p)
    raise ValueError(metric)


def _cells(vec: Column, dims: int, size: float) -> list[Column]:
    return [F.floor(vec.getItem(j) / size).cast("long") for j in range(dims)]


def _neighbour_keys(dims: int, reach: int):
    offs = [[]]
    for _ in range(dims):
        offs = [o + [d] for o in offs for d in range(-reach, reach + 1)]
    return offs


def radius_pairs(left: DataFrame, right: DataFrame, vec: str, radius: float, metric: str = "euclidean",
                 dims: int = 6, strict: bool = False) -> DataFrame:
    """Pairs ``(l_*, r_*)`` with distance within ``radius``, found through grid cells. Exact.

    Any of the supported metrics is at least the largest coordinate difference, so two rows
    within the radius always sit in the same or adjacent cells of side ``radius`` on the first
    ``dims`` coordinates. Adjacent non-empty cells are paired first, on the distinct cells only,
    so the 3^dims neighbour offsets are expanded per cell rather than per row; rows then meet
    only rows of adjacent cells.
    """
    size = math.sqrt(radius) if metric == "squared" else radius
    size = size if size > 0 else 1e-9
    first = left.select(vec).first()
    width = len(first[0]) if first is not None else None
    dims = max(1, min(dims, width or 1))
    lc = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    rc = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    lv, rv = F.col(f"l_{vec}"), F.col(f"r_{vec}")
    lc = lc.withColumn("_lcell", F.array(*_cells(lv, dims, size)))
    rc = rc.withColumn("_rcell", F.array(*_cells(rv, dims, size)))
    offs = F.array(*[F.array(*[F.lit(x) for x in o]) for o in _neighbour_keys(dims, 1)])
    near = (lc.select("_lcell").distinct().select("_lcell", F.explode(offs).alias("_off"))
            .select("_lcell", F.array(*[F.col("_lcell").getItem(j) + F.col("_off").getItem(j)
                                        for j in range(dims)]).alias("_rcell"))
            .join(rc.select("_rcell").distinct(), "_rcell"))
    j = lc.join(near, "_lcell").join(rc, "_rcell").drop("_lcell", "_rcell")
    size_check = F.when(F.size(lv) != F.size(rv), F.raise_error(F.lit("vectors of unequal length")))
    dist = _distance(lv, rv, metric, width=width)
    j = j.withColumn("distance", F.coalesce(size_check.cast("double"), dist))
    return j.filter(F.col("distance") < radius) if strict else j.filter(F.col("distance") <= radius)


def similar_students_job(spark: SparkSession, root: str, radius: float = 0.25, metric: str = "euclidean",
                         range_index: int = 3) -> DataFrame:
    fm = stored_feature_matrix(Tables(spark, root)).filter(F.col("range_index") == range_index).select("sample_id", "features")
    pairs = radius_pairs(fm, fm, "features", radius, metric)
    return pairs.filter(F.col("l_sample_id") != F.col("r_sample_id")).select(
        F.col("l_sample_id").alias("left_id"), F.col("r_sample_id").alias("right_id"), "distance")


def kernel_features(df: DataFrame, landmarks: list[tuple[str, list[float]]], gamma: float | None = None) -> DataFrame:
    """Dot product and RBF value of every row against each landmark (a small, given list)."""
    width = len(landmarks[0][1]) if landmarks else 0
    gamma = gamma if gamma is not None else 1.0 / max(width, 1)
    lm = F.array(*[F.struct(F.lit(n).alias("name"), F.array(*[F.lit(float(v)) for v in vec]).alias("v"))
                   for n, vec in landmarks])
    x = df.select(*KEYS, "features", F.explode(lm).alias("_lm"))
    dot = F.aggregate(F.zip_with("features", F.col("_lm.v"), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    sq = _distance(F.col("features"), F.col("_lm.v"), "squared")
    return x.select(*KEYS, F.col("_lm.name").alias("landmark"), dot.alias("dot"), F.exp(-gamma * sq).alias("rbf"))


def kernel_features_job(spark: SparkSession, root: str, landmarks=None, gamma: float | None = None) -> DataFrame:
    fm = stored_feature_matrix(Tables(spark, root))
    if landmarks is None:
        picked = fm.filter(F.col("range_index") == 3).orderBy("sample_id").limit(3).collect()
        landmarks = [(f"{r.sample_id}/{r.range_index}", list(r.features)) for r in picked]
    return kernel_features(fm, landmarks, gamma)


def knn_classify(train: DataFrame, test: DataFrame, k: int = 3, metric: str = "euclidean") -> DataFrame:
    """Unweighted vote of the k nearest training rows (ties: earlier training row, then the
    label seen first in training order).

    Identical vectors are searched once, and of identical training vectors only the first k rows can count.
    """
    tr = with_positions(train.select(*KEYS, "features", "label"), KEYS, name="_order")
    first_label = tr.groupBy("label").agg(F.min("_order").alias("_lab_first"))
    w = Window.partitionBy("features").orderBy("_order")
    rows = tr.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).select("features", "_order", "label")
    near = nearest_rows(rows, test.select("features").distinct(), k, metric)
    votes = near.select("features", F.explode("near.label").alias("label")).groupBy("features", "label").agg(F.count("*").alias("_v"))
    votes = votes.join(first_label, "label")
    best = votes.groupBy("features").agg(
        F.min_by("label", F.struct((-F.col("_v")).alias("v"), "_lab_first")).cast("int").alias("prediction"))
    return test.join(best.hint("merge"), "features").select(*KEYS, "prediction")


def knn_classify_job(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    train, test = labelled_sets(Tables(spark, root))
    return knn_classify(train, test, k)


def classification_metrics(pairs: DataFrame, labels=None) -> DataFrame:
    """Zero-filled confusion counts over the label list, and accuracy over all pairs."""
    spark = pairs.sparkSession
    counts = materialize(pairs.groupBy("actual", "predicted").agg(F.count("*").alias("_n")))
    if labels is None:
        labels = sorted(r[0] for r in counts.select("actual").distinct().collect())
    right = F.col("actual") == F.col("predicted")
    acc = counts.agg(F.try_divide(F.sum(F.when(right, F.col("_n")).otherwise(0)), F.sum(F.when(right.isNotNull(), F.col("_n"))))).first()[0]
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual int, predicted int")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("_n", F.lit(0)).cast("long").alias("count"), F.lit(acc).cast("double").alias("accuracy"))


def classification_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    train, test = labelled_sets(t)
    pred = knn_classify(train, test)
    pairs = pred.join(test.select(*KEYS, "label"), KEYS).select(F.col("label").cast("int").alias("actual"),
                                                              F.col("prediction").cast("int").alias("predicted"))
    return classification_metrics(pairs)


def kmeans_clusters(df: DataFrame, k: int = 3, init: str = "k-means++", seed: int = 1, max_iter: int = 100,
                    starts: int = 3) -> DataFrame:
    """Lloyd's k-means to convergence from several starts; the lowest within-cluster sum is kept."""
    mode = "k-means||" if init == "k-means++" else "random"
    best = None
    for s in range(starts):
        m = KMeans(featuresCol="vec", k=k, initMode=mode, seed=seed + s, maxIter=max_iter, tol=0.0).fit(df)
        cost = m.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, m)
    model = best[1]
    centers = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    out = model.transform(df)
    return out.select(*KEYS, F.col("prediction").cast("int").alias("cluster"),
                      F.element_at(centers, F.col("prediction") + 1).alias("centroid"))


def kmeans_students_job(spark: SparkSession, root: str, k: int = 3, init: str = "k-means++", seed: int = 1) -> DataFrame:
    fm = stored_feature_matrix(Tables(spark, root)).withColumn("vec", array_to_vector("features"))
    return kmeans_clusters(fm, k, init, seed)


def _linked(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, comp)``: each node with the least node that it is linked to. ``edges`` has ``src`` and ``dst``, both ways.

    Least labels spread with pointer jumping (each node also takes its label's label), so the number of rounds
    grows with the log of a component's diameter; every round is checkpointed.
    """
    edges, labels = materialize(edges), nodes.select("node", F.col("node").alias("comp"))
    while True:
        prop = edges.join(labels, F.col("src") == F.col("node")).groupBy("dst").agg(F.min("comp").alias("_new"))
        step = labels.join(prop.withColumnRenamed("dst", "node"), "node", "left").select("node", F.least("comp", "_new").alias("comp"))
        up = step.select(F.col("node").alias("comp"), F.col("comp").alias("_up"))
        nxt = materialize(step.join(up, "comp", "left").select("node", F.least("comp", "_up").alias("comp")))
        changed = not nxt.join(labels.withColumnRenamed("comp", "_old"), "node").filter(F.col("comp") != F.col("_old")).isEmpty()
        labels = nxt
        if not changed:
            return labels


def _cell_pairs(cells: DataFrame, eps: float, reach: int, width: int) -> DataFrame:
    """``(l_cell, r_cell, r_weight, whole)`` for cells that may hold neighbours of each other, each cell with itself included.

    ``whole`` tells that all their points are neighbours, so that no distances are needed.
    """
    pairs = radius_pairs(cells, cells, "index", reach, "chebyshev")

    def length(coordinate):
        return F.sqrt(sum((coordinate(j) * coordinate(j) for j in range(1, width)), coordinate(0) * coordinate(0)))

    def beyond(j):
        return F.col("l_low")[j] - F.col("r_high")[j], F.col("r_low")[j] - F.col("l_high")[j]

    same = F.col("l_cell") == F.col("r_cell")
    gap, span = length(lambda j: F.greatest(*beyond(j), F.lit(0.0))), length(lambda j: F.least(*beyond(j)))
    return pairs.filter(same | (gap < eps)).select("l_cell", "r_cell", "r_weight", (same | (span < eps)).alias("whole"))


def dbscan(df: DataFrame, eps: float = 0.5, min_samples: int = 3) -> DataFrame:
    """Density clusters numbered by their first core point in sample order; noise left out.

    Identical vectors are one weighted point. Points are put into cells so small that all points of a cell are neighbours
    (strictly within ``eps``). Where whole cells are near enough, counts and links follow from the cells alone. Distances
    are taken only for points whose cells leave it open whether they are core points, and between cells not linked yet;
    no pairs of points are stored.
    """
    rows = with_positions(df.select(*KEYS, "features"), KEYS, name="_order")
    first = rows.select("features").first()
    if first is None or eps <= 0:
        return rows.select(*KEYS, F.lit(0).alias("cluster")).limit(0)
    width = len(first[0])
    side = eps / math.sqrt(width) * (1 - 1e-9)  # the margin covers rounding
    pts = rows.groupBy("features").agg(F.count("*").alias("weight"), F.min("_order").alias("_pid"))
    pts = materialize(pts.withColumn("index", F.transform("features", lambda v: F.floor(v / side).cast("double"))))
    cells = materialize(pts.groupBy("index").agg(
        F.min("_pid").alias("cell"), F.sum("weight").alias("weight"),
        *[F.array(*[f(F.col("features")[j]) for j in range(width)]).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]))
    pairs = materialize(_cell_pairs(cells, eps, math.ceil(eps / side), width))
    sure = pairs.filter("whole").groupBy(F.col("l_cell").alias("cell")).agg(F.sum("r_weight").alias("sure"))
    pts = materialize(pts.join(cells.select("index", "cell"), "index").join(sure, "cell").drop("index"))

    def neighbours(left: DataFrame, right: DataFrame, between: DataFrame) -> DataFrame:
        """Columns l_* and r_* of neighbouring points in the given pairs of cells."""
        left, right = (df.select(*[F.col(c).alias(f"{prefix}_{c}") for c in df.columns]) for df, prefix in ((left, "l"), (right, "r")))
        distance = _distance(F.col("l_features"), F.col("r_features"), width=width)
        return left.join(between, "l_cell").join(right, "r_cell").filter(F.col("whole") | (distance < eps))

    between = pairs.select("l_cell", "r_cell", "whole")
    open_ = pts.filter(F.col("sure") < min_samples)
    more = (neighbours(open_, pts, between.filter("not whole")).groupBy(F.col("l__pid").alias("_pid")).agg(F.sum("r_weight").alias("more")))
    counted = open_.join(more, "_pid", "left").withColumn("core", F.col("sure") + F.coalesce("more", F.lit(0)) >= min_samples)
    counted = materialize(counted.select("_pid", "cell", "features", "core"))
    columns = ["_pid", "cell", "features"]
    core = materialize(pts.filter(F.col("sure") >= min_samples).select(columns).union(counted.filter("core").select(columns)))

    # All core points of a cell are in one cluster, so cells are linked first, and then the groups of cells found so far.
    nodes = materialize(core.groupBy(F.col("cell").alias("node")).agg(F.min("_pid").alias("_first")))
    both = (between.filter("l_cell <> r_cell").join(nodes.select(F.col("node").alias("l_cell")), "l_cell", "left_semi")
            .join(nodes.select(F.col("node").alias("r_cell")), "r_cell", "left_semi"))
    groups = _linked(nodes, both.filter("whole").select(F.col("l_cell").alias("src"), F.col("r_cell").alias("dst")))
    apart = (both.filter("not whole and l_cell < r_cell").join(groups.toDF("l_cell", "src"), "l_cell")
             .join(groups.toDF("r_cell", "dst"), "r_cell").filter("src <> dst"))
    links = materialize(neighbours(core, core, apart).select("src", "dst").distinct())
    joined = _linked(groups.select(F.col("comp").alias("node")).distinct(), links.union(links.select("dst", "src")))
    of_cell = materialize(groups.withColumnRenamed("comp", "group").join(joined.withColumnRenamed("node", "group"), "group").select("node", "comp"))
    firsts = of_cell.join(nodes, "node").groupBy("comp").agg(F.min("_first").alias("_first"))
    numbering = with_positions(firsts, ["_first"], name="_n").select("comp", (F.col("_n") - 1).cast("int").alias("cluster"))
    clusters = of_cell.join(numbering, "comp").select(F.col("node").alias("cell"), "cluster")
    border = (neighbours(counted.filter("not core").select(columns), core, between)
              .join(clusters.withColumnRenamed("cell", "r_cell"), "r_cell")
              .groupBy(F.col("l__pid").alias("_pid")).agg(F.min("cluster").alias("cluster")))
    assigned = core.join(clusters, "cell").select("_pid", "cluster").unionByName(border)
    return rows.join(pts.select("features", "_pid"), "features").join(assigned, "_pid").select(*KEYS, "cluster")


def dbscan_students_job(spark: SparkSession, root: str, eps: float = 0.5, min_samples: int = 3) -> DataFrame:
    return dbscan(stored_feature_matrix(Tables(spark, root)), eps, min_samples)


def pca_projection(df: DataFrame, n_features: int | None = None, total_variance: float = 0.9) -> DataFrame:
    """Centred rows projected on the leading eigenvectors of the covariance matrix."""
    width = len(df.select("features").first()[0])
    centred = StandardScaler(inputCol="vec", outputCol="_c", withMean=True, withStd=False).fit(df).transform(df)
    full = PCA(inputCol="_c", outputCol="_p", k=width).fit(centred)
    if n_features is None:
        ev = list(full.explainedVariance)
        run, n_features = 0.0, width
        for i, v in enumerate(ev):
            run += v
            if run >= total_variance - 1e-12:
                n_features = i + 1
                break
    model = PCA(inputCol="_c", outputCol="_p", k=n_features).fit(centred)
    return model.transform(centred).select(*KEYS, vector_to_array("_p").alias("components"))


def pca_features_job(spark: SparkSession, root: str, n_features: int | None = None, total_variance: float = 0.9) -> DataFrame:
    fm = stored_feature_matrix(Tables(spark, root)).withColumn("vec", array_to_vector("features"))
    return pca_projection(fm, n_features, total_variance)

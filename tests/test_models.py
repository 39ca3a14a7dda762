import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Row
from pyspark.sql import functions as F
from learnlytics.operators import models as md
from tests.conftest import data_root


def samples(spark, rows):
    return spark.createDataFrame([Row(sample_id=f"s{i:03d}", range_index=0, features=[float(v) for v in f], label=l)
                                  for i, (f, l) in enumerate(rows)])


def test_least_squares_and_metrics(spark):
    rows = [([x, 2 * x], 3 + 2 * x) for x in range(6)]
    df = spark.createDataFrame([Row(features=[float(a) for a in f], label=float(y)) for f, y in rows])
    coef = md.least_squares(df)
    assert math.isclose(coef[0], 3, abs_tol=1e-8)
    assert math.isclose(coef[1] * 1 + coef[2] * 2, 2, abs_tol=1e-8) and math.isclose(coef[1], 0.4, abs_tol=1e-8)
    p = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (4.0, 5.0)], "y double, p double")
    m = md.regression_metrics(p, "y", "p").collect()[0]
    assert math.isclose(m.mse, (0.25 + 0 + 1 + 1) / 4) and math.isclose(m.median_ae, 0.75) and m.max_error == 1.0


def test_knn_answers_far_from_the_usual_range(spark):
    train = samples(spark, [([0.0] * 7, 0), ([100.0] * 7, 1)])
    test = samples(spark, [([90.0] * 7, 0), ([-500.0] * 7, 0)])
    assert {r.sample_id: r.prediction for r in md.knn_classify(train, test, k=1).collect()} == {"s000": 1, "s001": 0}


def test_knn_splits_one_stored_table(spark):
    both = md.materialize(samples(spark, [([float(i)] * 7, i // 3) for i in range(6)]))
    known, asked = both.filter("sample_id <> 's001'"), both.filter("sample_id = 's001'")
    pairs = md.knn_classify(known, asked, k=1).join(asked.select(*md.KEYS, "label"), md.KEYS)
    assert [(r.sample_id, r.prediction, r.label) for r in pairs.collect()] == [("s001", 0, 0)]


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    train_rows = [(list(np.round(rng.uniform(-1, 1, 7), 1)), int(rng.integers(0, 2))) for _ in range(60)]
    train_rows += [(train_rows[0][0], 1 - train_rows[0][1])] * 2
    test_rows = [(list(np.round(rng.uniform(-1, 1, 7), 1)), 0) for _ in range(25)]
    train = samples(spark, train_rows)
    test = samples(spark, test_rows).withColumn("sample_id", F.concat(F.lit("t"), "sample_id"))
    got = {r.sample_id: r.prediction for r in md.knn_classify(train, test, k=3).collect()}
    order = sorted(range(len(train_rows)), key=lambda i: f"s{i:03d}")
    first = {}
    for i in order:
        first.setdefault(train_rows[i][1], len(first))
    for j, (q, _) in enumerate(test_rows):
        d = sorted((float(np.sqrt(np.sum((np.array(q) - np.array(train_rows[i][0])) ** 2))), f"s{i:03d}", train_rows[i][1])
                   for i in range(len(train_rows)))[:3]
        votes = {}
        for _, _, lab in d:
            votes[lab] = votes.get(lab, 0) + 1
        want = sorted(votes, key=lambda lab: (-votes[lab], first[lab]))[0]
        assert got[f"ts{j:03d}"] == want


def test_radius_pairs_match_brute_force(spark):
    rng = np.random.default_rng(4)
    pts = [list(np.round(rng.uniform(-1, 1, 4), 2)) for _ in range(40)]
    df = samples(spark, [(p, 0) for p in pts]).select("sample_id", "features")
    for metric in ("euclidean", "manhattan", "chebyshev", "squared"):
        got = {(r.l_sample_id, r.r_sample_id) for r in md.radius_pairs(df, df, "features", 0.4, metric).collect()}
        want = set()
        for i, a in enumerate(pts):
            for j, b in enumerate(pts):
                d = np.array(a) - np.array(b)
                dist = {"euclidean": np.sqrt((d ** 2).sum()), "manhattan": np.abs(d).sum(),
                        "chebyshev": np.abs(d).max(), "squared": (d ** 2).sum()}[metric]
                if dist <= 0.4:
                    want.add((f"s{i:03d}", f"s{j:03d}"))
        assert got == want, metric


def test_dbscan_two_blobs(spark):
    a = [([0.0 + 0.01 * i, 0.0], 0) for i in range(5)]
    b = [([0.8 + 0.01 * i, 0.8], 0) for i in range(4)]
    noise = [([-0.9, 0.9], 0)]
    df = samples(spark, a + b + noise)
    got = {r.sample_id: r.cluster for r in md.dbscan(df, eps=0.1, min_samples=3).collect()}
    assert {got[f"s{i:03d}"] for i in range(5)} == {0}
    assert {got[f"s{i:03d}"] for i in range(5, 9)} == {1}
    assert "s009" not in got


def _brute_dbscan(points, eps, min_samples):
    near = np.sqrt(((points[:, None] - points[None]) ** 2).sum(-1)) < eps
    core, cluster, number = near.sum(1) >= min_samples, {}, 0
    for start in np.flatnonzero(core):
        if start not in cluster:
            todo = [start]
            while todo:
                i = todo.pop()
                if cluster.setdefault(i, number) == number and core[i]:
                    todo += [j for j in np.flatnonzero(near[i]) if j not in cluster]
            number += 1
    return cluster


@pytest.mark.parametrize("width, eps, min_samples", [(2, 0.12, 4), (3, 0.3, 6), (1, 0.01, 3)])
def test_dbscan_equals_all_distances(spark, width, eps, min_samples):
    points = np.random.default_rng(width).uniform(-1, 1, (150, width)).round(2)
    df = samples(spark, [(p, 0) for p in points.tolist()])
    got = {int(r.sample_id[1:]): r.cluster for r in md.dbscan(df, eps, min_samples).collect()}
    assert got == _brute_dbscan(points, eps, min_samples)


def test_dbscan_stores_no_pairs_of_points(spark, monkeypatch):
    stored, store = [], md.materialize
    monkeypatch.setattr(md, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    points = np.random.default_rng(3).uniform(0, 1, (400, 2)).tolist()
    assert md.dbscan(samples(spark, [(p, 0) for p in points]), eps=0.5).count() == 400
    assert max(df.count() for df in stored) <= 1000


def test_classifiers_beat_majority(spark):
    t = md.Tables(spark, data_root("sf0.01"))
    train, _ = md.labelled_sets(t)
    tr, te = md.holdout(train, 0.3, seed=1)
    base = te.agg(F.avg("label")).collect()[0][0]
    majority = max(base, 1 - base)
    acc = md._accuracy(md.logistic_model(tr).transform(te))
    assert acc >= majority - 1e-9


def test_kmeans_consistent(spark):
    rng = np.random.default_rng(5)
    pts = [list(rng.normal(c, 0.05, 2)) for c in (0.0, 1.0, -1.0) for _ in range(10)]
    df = samples(spark, [(p, 0) for p in pts]).withColumn("vec", array_to_vector("features"))
    out = md.kmeans_clusters(df, k=3).collect()
    feats = {f"s{i:03d}": p for i, p in enumerate(pts)}
    centroids = {x.cluster: x.centroid for x in out}
    assert len(centroids) == 3
    for r in out:
        x = feats[r.sample_id]
        d = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centroids.values()]
        assert sum((a - b) ** 2 for a, b in zip(x, r.centroid)) <= min(d) + 1e-9


def test_a_classifier_counts_only_if_it_gains_on_unseen_courses(spark):
    # Class 1 is rarer. In every course the signal is right for all students, or, as noise, in half of the courses only.
    rows = [(c, i, int(i % 3 == 0), float(i % 3 == 0), float((i % 3 == 0) == (c % 2 == 0))) for c in range(20) for i in range(9)]
    train = spark.createDataFrame(rows, "course_id long, student long, label int, signal double, noise double")

    def reads(name):
        return lambda _: lambda rows: rows.withColumn("p", F.col(name))

    base, kept = md.trust(reads("signal"), train)
    assert base == pytest.approx(1 / 3) and kept > 0.25
    assert md._accuracy(md.predict_cautiously(reads("signal"), train, train)) == 1
    assert md.trust(reads("noise"), train)[1] < 0.25
    cautious = md.predict_cautiously(reads("noise"), train, train)
    assert md._accuracy(cautious) == pytest.approx(2 / 3) and cautious.select("p").distinct().count() == 2


@pytest.mark.parametrize("fit", [md.fit_logistic, md.fit_adaline, md.fit_svm, md.fit_mlp])
def test_probabilities_tell_separate_classes_apart(spark, fit):
    rng = np.random.default_rng(3)
    width = len(md.FEATURE_NAMES)
    rows = [([float(x) for x in rng.normal(0.8 if k % 2 else -0.8, 0.1, width)], k % 2) for k in range(60)]
    train = spark.createDataFrame(rows, "features array<double>, label int").withColumn("vec", array_to_vector("features"))
    scored = fit(train)(train)
    assert scored.filter("(p >= 0.5) = (label = 1) and p between 0 and 1").count() == 60


def test_at_risk_model_is_no_worse_than_the_larger_class(spark):
    train, _ = md.labelled_sets(md.Tables(spark, data_root("sf0.1")))
    for seed in (1, 7):
        known, held = md.holdout(train, 0.3, seed)
        share = held.agg(F.avg("label")).first()[0]
        assert md._accuracy(md.predict_cautiously(md.fit_logistic, known, held)) >= max(share, 1 - share) - 1e-9


def test_metrics_compute_predictions_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def predict(actual):
        seen.add(1)
        return min(actual, 1)

    pairs = spark.range(6).select((F.col("id") % 3).cast("int").alias("actual")).withColumn("predicted", predict("actual"))
    got = {(r.actual, r.predicted): (r["count"], r.accuracy) for r in md.classification_metrics(pairs).collect()}
    assert len(got) == 9 and got[2, 1] == (2, pytest.approx(2 / 3)) and got[2, 2][0] == 0
    assert seen.value == 6

"""Movement features, baselines and classifiers."""

from __future__ import annotations

import math
import random

import pytest

from rankscope.operators import classify, features
from rankscope.plans import movement_reports as mr
from tests.conftest import assert_same_as_sql

CASES = [
    (mr.movement_training_set, mr.MOVEMENT_TRAINING_SET_SQL),
    (mr.category_indexes, mr.CATEGORY_INDEXES_SQL),
    (mr.feature_correlations, mr.FEATURE_CORRELATIONS_SQL),
    (mr.one_hot_features, mr.ONE_HOT_FEATURES_SQL),
    (mr.standardized_features, mr.STANDARDIZED_FEATURES_SQL),
    (mr.baseline_classification_metrics, mr.BASELINE_CLASSIFICATION_METRICS_SQL),
    (mr.baseline_roc_curve, mr.BASELINE_ROC_CURVE_SQL),
    (mr.baseline_roc_auc, mr.BASELINE_ROC_AUC_SQL),
    (mr.baseline_confusion_matrix, mr.BASELINE_CONFUSION_MATRIX_SQL),
    (mr.screen_text_columns, mr.SCREEN_TEXT_COLUMNS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_movement_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_as_sql(query(spark, tables), tables, sql)


def test_split_is_stable_and_near_twenty_percent(spark, sf001):
    a = {(r[0], r[1]): r[2] for r in mr.train_test_split(spark, sf001).collect()}
    b = {(r[0], r[1]): r[2] for r in mr.train_test_split(spark, sf001).repartition(3).collect()}
    assert a == b
    n = len(a)
    tests = sum(1 for v in a.values() if v == "test")
    assert abs(tests - 0.2 * n) <= 3 * math.sqrt(0.16 * n) + 1


def test_classifiers_report_valid_scores(spark, sf001):
    job = mr.MovementJob.prepare(spark, sf001)
    rows = {r["model"]: r for r in job.reports().collect()}
    assert set(rows) == set(mr.MODEL_NAMES)
    n_rows = job.table.count()
    for name, r in rows.items():
        assert r["n_train"] + r["n_test"] <= n_rows
        for m in ("accuracy", "precision", "recall", "f1"):
            assert 0.0 <= r[m] <= 1.0
        assert abs(r["recall"] - r["accuracy"]) < 1e-12
        assert (r["auc"] is not None) == (name == "logistic")
    scored = job.scored("forest_tuned").collect()
    for s in scored:
        assert 0.0 <= s["p_up"] <= 1.0
        if s["p_up"] != 0.5:
            assert s["prediction"] == (1 if s["p_up"] > 0.5 else 0)
    imp = mr.classify.feature_importances(job.fit("tree_tuned"))
    total = sum(v for _, v in imp)
    assert all(v >= 0 for _, v in imp) and (abs(total - 1.0) < 1e-9 or total == 0.0)


def planted(spark, n: int = 4000):
    """Movement rows made up for the test: shows climb from ranks over 100 if explicit, else from 'us'; a tenth goes the other way."""
    draw = random.Random(4)
    rows = []
    for k in range(n):
        prev, explicit, region = draw.randint(1, 201), draw.random() < 0.5, draw.choice(["us", "de", "fr"])
        up = prev > 100 if explicit else region == "us"
        rows.append((f"s{k}", "e", int(up != (draw.random() < 0.1)), prev, explicit, region, "audio", draw.choice(["en", None]), False,
                     *[float(draw.randint(0, 99)) for _ in features.NUMERIC_FEATURES]))
    return spark.createDataFrame(rows, "show_name string, episode_name string, rank_movement int, prev_rank int, explicit boolean, "
                                       "region string, show_media_type string, base_language string, show_explicit boolean, "
                                       + ", ".join(f"{c} double" for c in features.NUMERIC_FEATURES))


def test_classifiers_find_a_planted_rule(spark):
    rows = planted(spark).withColumn("split", features.split_side()).persist()
    job = mr.MovementJob(rows, rows.where("split = 'train'"), rows.where("split = 'test'"), 32)
    scores = {r["model"]: r["accuracy"] for r in job.reports(("logistic", "tree_base", "forest_tuned")).collect()}
    # A linear model can't join the two halves of the rule; the trees can.
    assert 0.6 < scores["logistic"] < 0.85 < min(scores["tree_base"], scores["forest_tuned"]) <= 0.95
    importance = dict(classify.feature_importances(job.fit("tree_base")))
    assert set(sorted(importance, key=importance.get)[-3:]) == {"prev_rank", "explicit", "region"}


def test_one_deep_tree_scores_like_separate_ones(spark, tmp_path):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rows = classify.numeric_inputs(planted(spark, 1500))
    encode = Pipeline(stages=classify.tree_pipeline("tree", {}, 32).getStages()[:-1]).fit(rows)
    rows = encode.transform(rows).selectExpr("features", "rank_movement", "cast(substring(show_name, 2) AS int) % 2 AS fold").persist()
    scores = classify.cross_validated_trees(rows, 32, str(tmp_path), folds=2)
    assert len(scores) == 108
    judge = MulticlassClassificationEvaluator(labelCol="rank_movement", metricName="accuracy")
    for depth, bins, per_node, gain in [(3, 32, 1, 0.0), (5, 64, 5, 0.0), (10, 128, 10, 0.0), (15, 32, 1, 0.0), (10, 64, 1, 0.01), (5, 32, 5, 0.1)]:
        tree = DecisionTreeClassifier(labelCol="rank_movement", seed=classify.SEED, maxDepth=depth, maxBins=bins,
                                      minInstancesPerNode=per_node, minInfoGain=gain)
        own = [judge.evaluate(tree.fit(rows.where(f"fold <> {f}")).transform(rows.where(f"fold = {f}"))) for f in (0, 1)]
        assert abs(scores[depth, bins, per_node, gain] - sum(own) / 2) < 1e-12


def test_models_are_fitted_at_once(monkeypatch):
    from threading import Barrier

    together = Barrier(len(mr.MODEL_NAMES))
    monkeypatch.setattr(mr.classify, "fit", lambda pipeline, train: together.wait(timeout=30))
    monkeypatch.setattr(mr.MovementJob, "pipeline", lambda job, name: name)
    monkeypatch.setattr(mr.MovementJob, "report", lambda job, name: None)
    job = mr.MovementJob(None, None, None, 32)
    job.reports()
    assert set(job.models) == set(mr.MODEL_NAMES)

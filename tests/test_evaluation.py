import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator

from cohortlab.operators import metrics as M
from cohortlab.plans import evaluation as ev
from tests.oracle_check import assert_same

CASES = [
    (ev.rule_scored_teams, ev.RULE_SCORED_TEAMS_SQL),
    (ev.rule_confusion_matrix, ev.RULE_CONFUSION_MATRIX_SQL),
    (ev.rule_classification_metrics, ev.RULE_CLASSIFICATION_METRICS_SQL),
    (ev.rule_weighted_f1, ev.RULE_WEIGHTED_F1_SQL),
    (ev.rule_roc_auc, ev.RULE_ROC_AUC_SQL),
    (ev.rule_model_comparison, ev.RULE_MODEL_COMPARISON_SQL),
    (ev.stored_rule_predictions, ev.STORED_RULE_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert assert_same(job(spark, base), base, sql) > 0


def _scored_from_counts(spark, tp, fp, tn, fn):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(0, 0)] * tn + [(1, 0)] * fn
    return spark.createDataFrame([("m", y, p, float(p)) for y, p in rows],
                                 "model string, label int, prediction int, score double")


def test_published_counts_give_published_scores(spark):
    scored = _scored_from_counts(spark, 34, 4, 88, 7)
    counts = M.confusion_counts(scored, ["model"])
    m = M.classification_metrics(counts, ["model"]).head()
    assert m["f05"] == pytest.approx(0.880829, abs=1e-6)
    w = M.weighted_f1(counts, ["model"]).head()
    assert w["weighted_f1"] == pytest.approx(0.916386, abs=1e-6)


def test_no_predicted_positives_gives_zero(spark):
    scored = _scored_from_counts(spark, 0, 0, 10, 5)
    m = M.classification_metrics(M.confusion_counts(scored, ["model"]), ["model"]).head()
    assert m["precision"] == 0.0 and m["f05"] == 0.0 and m["f1"] == 0.0


def test_metrics_agree_with_spark_evaluators(spark):
    scored = spark.createDataFrame(
        [("m", y, int(s >= 0.5), s) for y, s in
         [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.4), (0, 0.3), (0, 0.3), (1, 0.3), (0, 0.1), (0, 0.6)]],
        "model string, label int, prediction int, score double")
    counts = M.confusion_counts(scored, ["model"])
    wf1 = M.weighted_f1(counts, ["model"]).head()["weighted_f1"]
    cast = scored.selectExpr("cast(label as double) label", "cast(prediction as double) prediction", "score")
    assert wf1 == pytest.approx(MulticlassClassificationEvaluator(metricName="f1").evaluate(cast))
    auc = M.area_under_roc(scored, "model", "score").head()["auc"]
    spark_auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(cast)
    assert auc == pytest.approx(spark_auc)


def test_auc_null_when_one_class_missing(spark):
    scored = spark.createDataFrame([("m", 1, 1, 0.2), ("m", 1, 1, 0.7)],
                                   "model string, label int, prediction int, score double")
    assert M.area_under_roc(scored, "model", "score").head()["auc"] is None

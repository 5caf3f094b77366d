"""Evaluation of fixed rule scorers over the season feature table.

Three transparent rules stand in for trained models: each gives every
team-season a score and a 0/1 prediction.  Because their output is a pure
function of the feature table, every metric here (confusion matrix,
accuracy, precision, recall, F1, F0.5, weighted F1, ROC AUC, the train/test
comparison) can be checked exactly, and the same metric operators then serve
the trained classifiers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import metrics as M
from cohortlab.operators.features import train_test_split
from cohortlab.plans import baseball as B
from cohortlab.plans.feature_build import build_season_feature_table
from cohortlab.plans.listings import Listings
from cohortlab.plans.oracle import define, with_ctes
from cohortlab.plans.profile import SPLIT_SEED, TEST_SHARE
from cohortlab.sources.tables import overwrite_table, table_name_for

RULE_PREDICTIONS_TABLE = "rule_predictions"


@dataclass(frozen=True)
class RuleScorer:
    """A named score (a SQL expression over feature-table columns) and its cut-off."""

    name: str
    score_sql: str
    threshold: float


# The three rule scorers: run margin, payroll and the number of star players.
SCORERS = [
    RuleScorer("run_margin", "bR - pR", 50),
    RuleScorer("payroll", "Payroll", 150000000),
    RuleScorer("stars", "qbR + qpW", 5),
]


def score_rules(features: DataFrame, scorers: list[RuleScorer] = SCORERS) -> DataFrame:
    """One row per feature row and scorer: season, Abb, scorer, Post, score, prediction.

    ``stack`` emits the scorers' rows from a single scan of the feature table.
    """
    args = ", ".join(f"'{s.name}', CAST({s.score_sql} AS DOUBLE), CAST({s.threshold} AS DOUBLE)"
                     for s in scorers)
    stacked = features.selectExpr(B.SEASON, B.CODE, B.LABEL,
                                  f"stack({len(scorers)}, {args}) AS (scorer, score, threshold)")
    return stacked.select(B.SEASON, B.CODE, "scorer", B.LABEL, "score",
                          F.when(F.col("score") >= F.col("threshold"), 1).otherwise(0).alias("prediction"))


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_rules(build_season_feature_table(Listings.from_dir(spark, base_dir)))


def rule_scored_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every team-season scored by the three rule scorers."""
    return _scored(spark, base_dir)


def rule_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-seasons per (scorer, actual, predicted), empty cells as 0."""
    return M.confusion_matrix(_scored(spark, base_dir), ["scorer"], B.LABEL)


def rule_classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and F0.5 of each rule scorer."""
    counts = M.confusion_counts(_scored(spark, base_dir), ["scorer"], B.LABEL)
    return M.classification_metrics(counts, ["scorer"])


def rule_weighted_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-size-weighted F1 of each rule scorer."""
    counts = M.confusion_counts(_scored(spark, base_dir), ["scorer"], B.LABEL)
    return M.weighted_f1(counts, ["scorer"])


def rule_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of each scorer's score against the label, ties counted half."""
    return M.area_under_roc(_scored(spark, base_dir), "scorer", "score", B.LABEL)


def rule_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train/test accuracy and F0.5, the gap, test errors and the winner of the scorers."""
    scored = train_test_split(_scored(spark, base_dir), [B.SEASON, B.CODE], TEST_SHARE, SPLIT_SEED)
    return M.split_comparison(scored, "scorer", "split", B.LABEL)


def stored_rule_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrite the rule-predictions table with the scored rows and read it back."""
    return overwrite_table(_scored(spark, base_dir), table_name_for(RULE_PREDICTIONS_TABLE, base_dir))


# ------------------------------------------------------------ oracle SQL

define("rule_scored",
       "\nUNION ALL\n".join(
           f"SELECT season, Abb, '{s.name}' AS scorer, Post, ({s.score_sql})::DOUBLE AS score, "
           f"CASE WHEN ({s.score_sql})::DOUBLE >= {s.threshold} THEN 1 ELSE 0 END AS prediction "
           f"FROM feature_table" for s in SCORERS),
       ("feature_table",))
define("rule_counts",
       "SELECT scorer, count(*) FILTER (WHERE Post = 1 AND prediction = 1)::BIGINT AS tp, "
       "count(*) FILTER (WHERE Post = 0 AND prediction = 1)::BIGINT AS fp, "
       "count(*) FILTER (WHERE Post = 0 AND prediction = 0)::BIGINT AS tn, "
       "count(*) FILTER (WHERE Post = 1 AND prediction = 0)::BIGINT AS fn FROM rule_scored GROUP BY scorer",
       ("rule_scored",))


def _r(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num})::DOUBLE / ({den}) END)"


_P = _r("tp", "tp + fp")
_R = _r("tp", "tp + fn")

RULE_SCORED_TEAMS_SQL = with_ctes(["rule_scored"], "SELECT * FROM rule_scored")
RULE_CONFUSION_MATRIX_SQL = with_ctes(
    ["rule_counts"],
    "SELECT scorer, 0 AS actual, 0 AS predicted, tn AS n FROM rule_counts UNION ALL "
    "SELECT scorer, 0, 1, fp FROM rule_counts UNION ALL "
    "SELECT scorer, 1, 0, fn FROM rule_counts UNION ALL "
    "SELECT scorer, 1, 1, tp FROM rule_counts")
RULE_CLASSIFICATION_METRICS_SQL = with_ctes(
    ["rule_counts"],
    f"SELECT scorer, {_r('tp + tn', 'tp + fp + tn + fn')} AS accuracy, {_P} AS precision, {_R} AS recall, "
    f"{_r(f'2 * {_P} * {_R}', f'{_P} + {_R}')} AS f1, "
    f"{_r(f'1.25 * {_P} * {_R}', f'0.25 * {_P} + {_R}')} AS f05 FROM rule_counts")
RULE_WEIGHTED_F1_SQL = with_ctes(
    ["rule_counts"],
    f"SELECT scorer, {_r(f'(tp + fn) * {_r('2 * tp', '2 * tp + fp + fn')} + (tn + fp) * {_r('2 * tn', '2 * tn + fn + fp')}', 'tp + fp + tn + fn')} "
    "AS weighted_f1 FROM rule_counts")
RULE_ROC_AUC_SQL = with_ctes(
    ["rule_scored"],
    "SELECT p.scorer, CASE WHEN count(*) = 0 THEN NULL ELSE "
    "sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) / count(*) END AS auc "
    "FROM (SELECT scorer, score FROM rule_scored WHERE Post = 1) p "
    "JOIN (SELECT scorer, score FROM rule_scored WHERE Post = 0) n ON p.scorer = n.scorer GROUP BY p.scorer")
STORED_RULE_PREDICTIONS_SQL = RULE_SCORED_TEAMS_SQL


def _split_f05(s: str) -> str:
    tp, fp, fn = f"{s}_tp", f"{s}_fp", f"{s}_fn"
    p, r = _r(tp, f"{tp} + {fp}"), _r(tp, f"{tp} + {fn}")
    return _r(f"1.25 * {p} * {r}", f"0.25 * {p} + {r}")


_HASH = ("(('0x' || substr(md5(concat_ws('|', '4321', season::VARCHAR, Abb)), 1, 8))::BIGINT"
         "::DOUBLE / 4294967296.0)")
RULE_MODEL_COMPARISON_SQL = with_ctes(
    ["rule_scored"],
    "SELECT scorer, train_accuracy, test_accuracy, train_f05, test_f05, f05_gap, test_tp, test_fp, test_tn, test_fn, "
    "row_number() OVER (ORDER BY test_f05 DESC, test_fp ASC, f05_gap ASC, scorer ASC) = 1 AS winner FROM ("
    "SELECT *, train_f05 - test_f05 AS f05_gap FROM ("
    "SELECT scorer, " + _r("train_tp + train_tn", "train_tp + train_fp + train_tn + train_fn") + " AS train_accuracy, "
    + _r("test_tp + test_tn", "test_tp + test_fp + test_tn + test_fn") + " AS test_accuracy, "
    + _split_f05("train") + " AS train_f05, " + _split_f05("test") + " AS test_f05, "
    "test_tp, test_fp, test_tn, test_fn FROM ("
    "SELECT scorer, " + ", ".join(
        f"count(*) FILTER (WHERE split = '{s}' AND Post {a} AND prediction {b})::BIGINT AS {s}_{n}"
        for s in ("train", "test") for n, a, b in
        (("tp", "= 1", "= 1"), ("fp", "= 0", "= 1"), ("tn", "= 0", "= 0"), ("fn", "= 1", "= 0")))
    + f" FROM (SELECT *, CASE WHEN {_HASH} < 0.3 THEN 'test' ELSE 'train' END AS split FROM rule_scored) "
      "GROUP BY scorer)))")

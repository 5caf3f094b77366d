"""Binary-classification metrics as DataFrame aggregates.

A scored table (label, prediction, optional score) is reduced once to the four
confusion counts per model, and every ratio is a column expression over those
counts.  A ratio whose denominator is zero is 0, never an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import quote
from cohortlab.operators.profiling import running_total

COUNTS = ("tp", "fp", "tn", "fn")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def f_beta(precision: Column, recall: Column, beta: float) -> Column:
    b2 = beta * beta
    return ratio((1 + b2) * precision * recall, b2 * precision + recall)


def confusion_counts(scored: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction", prefix: str = "") -> DataFrame:
    """Per group: true/false positives/negatives of class 1, in one aggregate."""
    y, p = quote(label) == 1, quote(prediction) == 1
    return scored.groupBy(*[quote(b) for b in by]).agg(
        F.count_if(y & p).alias(prefix + "tp"), F.count_if(~y & p).alias(prefix + "fp"),
        F.count_if(~y & ~p).alias(prefix + "tn"), F.count_if(y & ~p).alias(prefix + "fn"))


def confusion_matrix(scored: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Four rows per group: (actual, predicted, n), empty cells as 0."""
    counts = confusion_counts(scored, by, label, prediction)
    cells = counts.selectExpr(*[f"`{b}`" for b in by],
                              "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)")
    return cells.select(*by, F.col("actual").cast("int"), F.col("predicted").cast("int"), "n")


def accuracy(prefix: str = "") -> Column:
    tp, fp, tn, fn = (F.col(prefix + c) for c in COUNTS)
    return ratio(tp + tn, tp + fp + tn + fn)


def precision(prefix: str = "") -> Column:
    return ratio(F.col(prefix + "tp"), F.col(prefix + "tp") + F.col(prefix + "fp"))


def recall(prefix: str = "") -> Column:
    return ratio(F.col(prefix + "tp"), F.col(prefix + "tp") + F.col(prefix + "fn"))


def classification_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Accuracy, and precision, recall, F1 and F0.5 of class 1, from confusion counts."""
    p, r = precision(), recall()
    return counts.select(*by, accuracy().alias("accuracy"), p.alias("precision"), r.alias("recall"),
                         f_beta(p, r, 1.0).alias("f1"), f_beta(p, r, 0.5).alias("f05"))


def weighted_f1(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """F1 of each class (0 when undefined), weighted by the class's share of rows."""
    tp, fp, tn, fn = (F.col(c) for c in COUNTS)
    f1_pos = ratio(2 * tp, 2 * tp + fp + fn)
    f1_neg = ratio(2 * tn, 2 * tn + fn + fp)
    n = tp + fp + tn + fn
    w = ratio((tp + fn) * f1_pos + (tn + fp) * f1_neg, n)
    return counts.select(*by, w.alias("weighted_f1"))


def area_under_roc(scored: DataFrame, by: str, score: str, label: str = "label") -> DataFrame:
    """Exact ROC AUC per group: P(score of a positive > score of a negative), ties count half.

    Rows are reduced to (group, score) with positive and negative counts; a
    distributed running total gives, for each score, the negatives at or
    below it.  Null when a group lacks either class.
    """
    y = quote(label) == 1
    per_score = (scored.where(quote(score).isNotNull())
                 .groupBy(quote(by), quote(score).cast("double").alias("__s"))
                 .agg(F.count_if(y).alias("__pos"), F.count_if(~y).alias("__neg")))
    ranked = running_total(per_score, by, "__s", "__neg", "__neg_le")
    wins = (F.col("__pos").cast("double")
            * (F.col("__neg_le") - F.col("__neg") + F.col("__neg") * F.lit(0.5)).cast("double"))
    agg = ranked.groupBy(by).agg(F.sum(wins).alias("__w"), F.sum("__pos").alias("__p"),
                                 F.sum("__neg").alias("__n"))
    return agg.select(by, F.when((F.col("__p") > 0) & (F.col("__n") > 0),
                                 F.col("__w") / (F.col("__p").cast("double") * F.col("__n")))
                          .alias("auc"))


def split_comparison(scored: DataFrame, by: str, split: str = "split", label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Per model: train/test accuracy and F0.5, the F0.5 gap, test confusion counts, the winner.

    Ranking: highest test F0.5, then fewer test false positives, then the
    smaller gap, then the name.  The result has one row per model, so the
    ranking window is bounded by the number of models.
    """
    y, p = quote(label) == 1, quote(prediction) == 1
    aggs = []
    for s in ("train", "test"):
        in_s = quote(split) == s
        aggs += [F.count_if(in_s & y & p).alias(f"{s}_tp"), F.count_if(in_s & ~y & p).alias(f"{s}_fp"),
                 F.count_if(in_s & ~y & ~p).alias(f"{s}_tn"), F.count_if(in_s & y & ~p).alias(f"{s}_fn")]
    counts = scored.groupBy(quote(by)).agg(*aggs)
    tr_f = f_beta(precision("train_"), recall("train_"), 0.5)
    te_f = f_beta(precision("test_"), recall("test_"), 0.5)
    out = counts.select(by, accuracy("train_").alias("train_accuracy"), accuracy("test_").alias("test_accuracy"),
                        tr_f.alias("train_f05"), te_f.alias("test_f05"),
                        "test_tp", "test_fp", "test_tn", "test_fn")
    out = out.withColumn("f05_gap", F.col("train_f05") - F.col("test_f05"))
    rank = F.row_number().over(Window.orderBy(F.col("test_f05").desc(), F.col("test_fp").asc(),
                                              F.col("f05_gap").asc(), F.col(by).asc()))
    return out.select(by, "train_accuracy", "test_accuracy", "train_f05", "test_f05", "f05_gap",
                      "test_tp", "test_fp", "test_tn", "test_fn", (rank == 1).alias("winner"))

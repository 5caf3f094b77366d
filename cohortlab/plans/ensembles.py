"""Do balanced training rows, or several classifiers at once, predict the postseason better?"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import metrics as M
from cohortlab.operators.combine import join_null_safe
from cohortlab.operators.features import assemble_features
from cohortlab.operators.models import FEATURES, FOLD, LABEL, ModelSpec, forest_spec, layout, model_input, score
from cohortlab.operators.perceptron import ALL, PerceptronClassifier
from cohortlab.operators.profiling import running_total
from cohortlab.plans import baseball as B
from cohortlab.plans.feature_build import build_season_feature_table
from cohortlab.plans.listings import Listings
from cohortlab.plans.profile import build_split
from cohortlab.plans.seasons import KEYS, predictions_of
from cohortlab.plans.training import Trainer
from cohortlab.session import reliable_checkpoint
from cohortlab.sources.tables import overwrite_table, table_name_for


def _store_scores(predicted: DataFrame, name: str, base_dir: str, measures: list[str]) -> None:
    """Store the measures of each ``model`` on the test rows of (model, split, Post, prediction)."""
    counts = M.confusion_counts(predicted.where("split = 'test'"), ["model"], B.LABEL)
    scores = M.classification_metrics(counts, ["model"]).join(counts, "model")
    overwrite_table(scores.select("model", *measures), table_name_for(name, base_dir))


# ------------------------------------------------------------- oversampling

def oversampling_copies(rows: DataFrame, keys: list[str], label: str = LABEL, seed: int = 2022) -> DataFrame:
    """Add ``copies``, with which both classes have equally many rows: 1 in the larger class, 1 or more in the other.

    Copies differ by at most one within a class.  Which rows get one more is
    drawn by a hash of the key, so it does not depend on partitioning.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}  # two rows
    if len(set(sizes.values())) < 2:
        return rows.withColumn("copies", F.lit(1).cast("bigint"))
    rarer, larger = min(sizes, key=sizes.get), max(sizes.values())
    drawn = rows.withColumns({"_draw": F.md5(F.concat_ws("|", F.lit(str(seed)), *keys)), "_one": F.lit(1).cast("bigint")})
    ranked = running_total(drawn, label, "_draw", "_one", "_rank")
    extra = (F.col("_rank") <= larger % sizes[rarer]).cast("bigint")
    return ranked.withColumn("copies", F.when(F.col(label) == rarer, larger // sizes[rarer] + extra).otherwise(1).cast("bigint")).drop(
        "_draw", "_one", "_rank")


def build_oversampling_effect(features: DataFrame, spec: ModelSpec | None = None) -> DataFrame:
    """Every row's probability from a forest of the training rows as they are, and from one of oversampled rows."""
    spec, keys = spec or forest_spec(), [*KEYS, "split"]
    rows = model_input(build_split(features), keys, B.FEATURES, B.LABEL)
    train = reliable_checkpoint(oversampling_copies(rows.where("split = 'train'"), KEYS))
    repeated = train.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).drop("_copy")
    with ThreadPoolExecutor(2) as pool:
        plain, balanced = pool.map(lambda learned: predictions_of(learned, rows, spec), [train, repeated])
    out = rows.select(*KEYS, "split", F.col(LABEL).cast("int").alias(B.LABEL))
    out = join_null_safe(out, train.select(*KEYS, "copies"), KEYS, "left").fillna(0, ["copies"])
    out = join_null_safe(out, plain.select(*KEYS, F.col("probability").alias("plain_probability")), KEYS)
    return join_null_safe(out, balanced.select(*KEYS, "probability"), KEYS)


def oversampling_effect(spark: SparkSession, base_dir: str, spec: ModelSpec | None = None) -> DataFrame:
    """The random forest with and without oversampling the rarer class.

    Accuracy, F0.5 and false positives of both on the test rows go to the stored table ``oversampling_scores``.
    """
    features = reliable_checkpoint(build_season_feature_table(Listings.from_dir(spark, base_dir)))
    both = reliable_checkpoint(build_oversampling_effect(features, spec))
    long = [both.select(F.lit(model).alias("model"), "split", B.LABEL, F.when(F.col(column) > 0.5, 1).otherwise(0).alias("prediction"))
            for model, column in (("plain", "plain_probability"), ("oversampled", "probability"))]
    _store_scores(reduce(DataFrame.unionByName, long), "oversampling_scores", base_dir, ["accuracy", "f05", "fp"])
    return both


# ----------------------------------------------------------------- stacking

def held_out_probabilities(trainer: Trainer, name: str, folds: int = 4, at_once: int = 5) -> DataFrame:
    """(season, Abb, probability) of every row by models that did not learn from it.

    Each fold of the training rows is scored by a model of the other folds, and
    the test rows by a model of all training rows.
    """
    spec, train = trainer.specs[name], trainer.train
    tasks = [(train.where(F.col(FOLD) != f), train.where(F.col(FOLD) == f)) for f in range(folds)]
    tasks.append((train, trainer.rows.where("split = 'test'")))
    est = spec.build()
    if isinstance(est, PerceptronClassifier) and est.learns_in_tasks(train):
        models = est.fit_folds(layout(train, [*KEYS, "split"], spec.rows_per_partition, spec.spread), FOLD, folds)
        parts = [score(models[left], rows, KEYS) for left, (_, rows) in zip([*range(folds), ALL], tasks)]
        return reduce(DataFrame.unionByName, parts).select(*KEYS, "probability")
    with ThreadPoolExecutor(at_once) as pool:
        parts = list(pool.map(lambda task: predictions_of(*task, spec), tasks))
    return reduce(DataFrame.unionByName, parts).select(*KEYS, "probability")


def build_stacked_classifier(trainer: Trainer) -> DataFrame:
    """Every row's probability from each single classifier, and from one that learned how far to trust each."""
    out = trainer.rows.select(*KEYS, "split", F.col(LABEL).cast("int").alias(B.LABEL))
    names = list(trainer.specs)
    with ThreadPoolExecutor(len(names)) as pool:
        found = list(pool.map(lambda name: held_out_probabilities(trainer, name), names))
    for name, single in zip(names, found):
        out = join_null_safe(out, single.withColumnRenamed("probability", name), KEYS)
    singles = reliable_checkpoint(out)
    rows = assemble_features(singles.withColumn(LABEL, F.col(B.LABEL).cast("double")), names, FEATURES, keep=[*KEYS, LABEL, "split"])
    trust = ModelSpec("stacked", lambda: LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=0.01), "", lambda: None)
    stacked = predictions_of(rows.where("split = 'train'"), rows, trust)
    return join_null_safe(singles, stacked.select(*KEYS, "probability", "prediction"), KEYS)


def stacked_classifier(spark: SparkSession, base_dir: str, specs: dict[str, ModelSpec] | None = None) -> DataFrame:
    """The three postseason classifiers combined into one.

    Accuracy and F0.5 of all four on the test rows go to the stored table ``stacked_classifier_scores``.
    """
    trainer = Trainer(spark, base_dir, specs)
    combined = reliable_checkpoint(build_stacked_classifier(trainer))
    long = [combined.select(F.lit(model).alias("model"), "split", B.LABEL, F.when(F.col(column) > 0.5, 1).otherwise(0).alias("prediction"))
            for model, column in [*[(n, n) for n in trainer.specs], ("stacked", "probability")]]
    _store_scores(reduce(DataFrame.unionByName, long), "stacked_classifier_scores", base_dir, ["accuracy", "f05"])
    return combined

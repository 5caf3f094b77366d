"""Does the past still describe the present?  Jobs that compare seasons.

They measure how far each season's features have moved from the latest one's,
which features tell postseason teams apart, and how well a forest trained on
earlier seasons predicts the next.  What reaches the driver has one entry per
season or per pair of features, never per row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import metrics as M
from cohortlab.operators.features import correlation_pairs
from cohortlab.operators.models import LABEL, ModelSpec, forest_spec, layout, model_input, score
from cohortlab.operators.profiling import running_total, unpivot_columns
from cohortlab.plans import baseball as B
from cohortlab.plans.feature_build import build_postseason_labels, build_season_feature_table
from cohortlab.plans.listings import Listings
from cohortlab.plans.oracle import define, with_ctes
from cohortlab.session import reliable_checkpoint
from cohortlab.sources.tables import overwrite_table, table_name_for

KEYS = [B.SEASON, B.CODE]


def _stored_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return reliable_checkpoint(build_season_feature_table(Listings.from_dir(spark, base_dir)))


def rows_per_season(features: DataFrame) -> dict[int, int]:
    """Feature rows of each season, in order of the seasons."""
    return dict(sorted((r[0], r[1]) for r in features.where(F.col(B.SEASON).isNotNull()).groupBy(B.SEASON).count().collect()))


# ------------------------------------------------------------------- drift

def build_season_feature_drift(features: DataFrame) -> DataFrame:
    """Per feature and season: rows, distance and outside, against the latest season.

    distance is the greatest difference between the shares of both seasons'
    values up to any x.  outside is the share of the season's values beyond the
    latest season's range.  Equal values are counted first, per season, and
    running totals of these counts give all shares without sorting a feature in
    one task.
    """
    sizes = rows_per_season(features)
    if not sizes:
        return features.sparkSession.createDataFrame([], "feature string, season int, rows bigint, distance double, outside double")
    latest = max(sizes)
    long = unpivot_columns(features, [B.SEASON], B.FEATURES)
    counted = long.groupBy("feature", "value").agg(*[F.count_if(F.col(B.SEASON) == s).alias(f"n{s}") for s in sizes])
    summed = running_total(counted, "feature", "value", [f"n{s}" for s in sizes], [f"to{s}" for s in sizes])
    share = lambda s: F.col(f"to{s}") / F.lit(sizes[s])
    beyond = (F.col(f"to{latest}") == 0) | ((F.col(f"to{latest}") == sizes[latest]) & (F.col(f"n{latest}") == 0))
    wide = summed.groupBy("feature").agg(*[e for s in sizes for e in (
        F.max(F.abs(share(s) - share(latest))).alias(f"d{s}"),
        (F.sum(F.when(beyond, F.col(f"n{s}")).otherwise(0)) / F.lit(sizes[s])).alias(f"o{s}"))])
    return wide.select("feature", F.inline(F.array(*[F.struct(
        F.lit(s).cast("int").alias(B.SEASON), F.lit(n).cast("bigint").alias("rows"), F.col(f"d{s}").alias("distance"),
        F.col(f"o{s}").alias("outside")) for s, n in sizes.items()])))


def season_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each season's feature values lie from the latest season's."""
    return build_season_feature_drift(_stored_features(spark, base_dir))


# --------------------------------------------------------------- selection

def predictions_of(train: DataFrame, test: DataFrame, spec: ModelSpec) -> DataFrame:
    """season, Abb, Post, probability and prediction of ``test``, from a classifier fitted on ``train``.

    Both hold (keys, label, features).  If ``train`` has one class only, that is
    the prediction; without any rows the probability is null.
    """
    low, high = train.agg(F.min(LABEL), F.max(LABEL)).head()
    if low == high:
        scored = test.select(*KEYS, LABEL, F.lit(low).cast("double").alias("probability"), F.lit(low).cast("int").alias("prediction"))
    else:
        scored = score(spec.build().fit(layout(train, KEYS, spec.rows_per_partition, spec.spread)), test, [*KEYS, LABEL])
    return scored.select(*KEYS, F.col(LABEL).cast("int").alias(B.LABEL), "probability", "prediction")


def select_features(r: dict[tuple[str, str], float | None], label: str, features: list[str], most: int = 20,
                    redundant_at: float = 0.9) -> list[tuple[str, float | None, int, bool, str | None]]:
    """(feature, r, rank, selected, redundant_with) from the correlations of all pairs.

    Features rank by their absolute correlation with the label, ties by name.
    Going down the ranks, up to ``most`` are selected; one that correlates with a
    selected one by ``redundant_at`` or more is not.
    """
    with_label = {f: r.get((f, label)) for f in features}
    order = sorted(features, key=lambda f: (with_label[f] is None, -abs(with_label[f] or 0.0), f))
    out, chosen = [], []
    for rank, f in enumerate(order, 1):
        twin = next((c for c in chosen if abs(r.get((f, c)) or 0.0) >= redundant_at), None)
        picked = with_label[f] is not None and len(chosen) < most and twin is None
        if picked:
            chosen.append(f)
        out.append((f, with_label[f], rank, picked, twin))
    return out


def build_feature_selection(features: DataFrame) -> DataFrame:
    """Choose features on all seasons but the latest."""
    sizes = rows_per_season(features)
    past = features.where(F.col(B.SEASON) < max(sizes, default=0))
    known = sum(sizes.values()) - sizes[max(sizes)] if sizes else 0
    pairs = correlation_pairs(past, [*B.FEATURES, B.LABEL]).collect() if known > 1 else []  # one row per pair of columns
    r = {(p.feature_a, p.feature_b): None if p.r is None else round(p.r, 6) for p in pairs}
    return features.sparkSession.createDataFrame(
        select_features(r, B.LABEL, B.FEATURES),
        "feature string, r double, rank int, selected boolean, redundant_with string")


def feature_selection(spark: SparkSession, base_dir: str, spec: ModelSpec | None = None) -> DataFrame:
    """The features that tell postseason teams apart, without redundant ones.

    A forest on the selected and one on all features predict the latest season;
    their accuracy and F0.5 go to the stored table ``feature_selection_scores``.
    """
    features = _stored_features(spark, base_dir)
    chosen = reliable_checkpoint(build_feature_selection(features))
    sizes = rows_per_season(features)
    names = [r.feature for r in chosen.where("selected").orderBy("rank").collect()]  # at most 20
    scored = []
    for label, columns in (("selected", names), ("all", B.FEATURES)):
        if len(sizes) > 1 and columns:
            rows = model_input(features, KEYS, columns, B.LABEL)
            scored.append(predictions_of(rows.where(F.col(B.SEASON) < max(sizes)), rows.where(F.col(B.SEASON) == max(sizes)),
                                             spec or forest_spec()).withColumn("features", F.lit(label)))
    if scored:
        counts = M.confusion_counts(reduce(DataFrame.unionByName, scored), ["features"], B.LABEL)
        overwrite_table(M.classification_metrics(counts, ["features"]).select("features", "accuracy", "f05"),
                        table_name_for("feature_selection_scores", base_dir))
    return chosen


# ---------------------------------------------------------------- backtest

def build_season_backtest(features: DataFrame, spec: ModelSpec | None = None, at_once: int = 4) -> DataFrame:
    """Every season but the first, predicted by a forest that saw all earlier seasons.

    Each forest's input is laid out from its own seasons alone, so later ones
    can't change it.  ``at_once`` forests are trained at the same time.
    """
    spec = spec or forest_spec()
    sizes = rows_per_season(features)
    rows = model_input(features, KEYS, B.FEATURES, B.LABEL)

    def predict(season: int) -> DataFrame:
        found = predictions_of(rows.where(F.col(B.SEASON) < season), rows.where(F.col(B.SEASON) == season), spec)
        earlier = sum(n for s, n in sizes.items() if s < season)
        return found.select(*KEYS, F.lit(earlier).cast("bigint").alias("train_rows"), B.LABEL, "probability", "prediction")
    with ThreadPoolExecutor(at_once) as pool:
        parts = list(pool.map(predict, list(sizes)[1:]))
    if not parts:
        return features.sparkSession.createDataFrame(
            [], "season int, Abb string, train_rows bigint, Post int, probability double, prediction int")
    return reduce(DataFrame.unionByName, parts)


def season_backtest(spark: SparkSession, base_dir: str, spec: ModelSpec | None = None) -> DataFrame:
    """Each season's postseason teams as predicted from earlier seasons only.

    Accuracy and F0.5 of every season go to the stored table ``season_backtest_scores``.
    """
    predicted = reliable_checkpoint(build_season_backtest(_stored_features(spark, base_dir), spec))
    counts = M.confusion_counts(predicted, [B.SEASON], B.LABEL)
    overwrite_table(M.classification_metrics(counts, [B.SEASON]).select(B.SEASON, "accuracy", "f05"),
                    table_name_for("season_backtest_scores", base_dir))
    return predicted


# ---------------------------------------------------------------- forecast

def with_next_season(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``next_season``, the next that has feature rows, and ``next_post``, the same team's label in it.

    Both are null where they aren't known.  Of several labels the greatest counts.
    """
    seasons = list(rows_per_season(features))
    follows = features.sparkSession.createDataFrame(list(zip(seasons, seasons[1:])), "season int, next_season int")
    outcome = labels.groupBy(F.col(B.SEASON).alias("next_season"), B.CODE).agg(F.max(B.LABEL).alias("next_post"))
    return features.join(follows, B.SEASON, "left").join(outcome, ["next_season", B.CODE], "left")


def build_next_season_forecast(features: DataFrame, labels: DataFrame, spec: ModelSpec | None = None, at_once: int = 4) -> DataFrame:
    """For every season but the first: who reaches the postseason a season later.

    A season's forest learns from all rows whose outcome was known by then.
    """
    spec, keys = spec or forest_spec(), [*KEYS, "next_season"]
    rows = model_input(with_next_season(features, labels), keys, B.FEATURES, "next_post")
    known = rows.where(F.col(LABEL).isNotNull())
    outcomes = {r[0]: r[1] for r in known.groupBy("next_season").count().collect()}  # one row per season

    def predict(season: int) -> DataFrame:
        found = predictions_of(known.where(F.col("next_season") <= season), rows.where(F.col(B.SEASON) == season), spec)
        learned = sum(n for s, n in outcomes.items() if s <= season)
        return found.withColumn("train_rows", F.lit(learned).cast("bigint"))
    seasons = list(rows_per_season(features))
    with ThreadPoolExecutor(at_once) as pool:
        parts = list(pool.map(predict, seasons[1:]))
    columns = "season int, Abb string, next_season int, next_post int, train_rows bigint, probability double, prediction int"
    if not parts:
        return features.sparkSession.createDataFrame([], columns)
    after = F.create_map(*[F.lit(s) for pair in zip(seasons, seasons[1:]) for s in pair])
    return reduce(DataFrame.unionByName, parts).select(
        *KEYS, F.try_element_at(after, F.col(B.SEASON)).alias("next_season"), F.col(B.LABEL).alias("next_post"), "train_rows",
        "probability", "prediction")


def next_season_forecast(spark: SparkSession, base_dir: str, spec: ModelSpec | None = None) -> DataFrame:
    """Forecasts of the postseason a season ahead, the coming one included.

    Accuracy and F0.5 of every season whose outcome is known go to the stored table ``next_season_forecast_scores``.
    """
    labels = build_postseason_labels(Listings.from_dir(spark, base_dir))
    forecast = reliable_checkpoint(build_next_season_forecast(_stored_features(spark, base_dir), labels, spec))
    counts = M.confusion_counts(forecast.where("next_post IS NOT NULL AND prediction IS NOT NULL"), [B.SEASON], "next_post")
    overwrite_table(M.classification_metrics(counts, [B.SEASON]).select(B.SEASON, "accuracy", "f05"),
                    table_name_for("next_season_forecast_scores", base_dir))
    return forecast


# ------------------------------------------------------------ reference SQL

define("feature_values",
       "SELECT season, feature, value FROM (SELECT season, " + ", ".join(f"{c}::DOUBLE AS {c}" for c in B.FEATURES)
       + f" FROM feature_table) UNPIVOT (value FOR feature IN ({', '.join(B.FEATURES)}))", ("feature_table",))
define("value_shares",
       "SELECT p.feature, p.value AS x, v.season, avg((v.value <= p.value)::INT) AS share "
       "FROM (SELECT DISTINCT feature, value FROM feature_values) p JOIN feature_values v ON p.feature = v.feature "
       "GROUP BY p.feature, p.value, v.season", ("feature_values",))
SEASON_FEATURE_DRIFT_SQL = with_ctes(["value_shares"], """
SELECT a.feature, a.season, o.rows, max(abs(a.share - b.share)) AS distance, o.outside
FROM value_shares a
JOIN value_shares b ON a.feature = b.feature AND a.x = b.x AND b.season = (SELECT max(season) FROM feature_table)
JOIN (SELECT v.feature, v.season, count(*)::BIGINT AS rows, avg((v.value < e.low OR v.value > e.high)::INT) AS outside
      FROM feature_values v JOIN (SELECT feature, min(value) AS low, max(value) AS high FROM feature_values
                                  WHERE season = (SELECT max(season) FROM feature_table) GROUP BY feature) e
      ON v.feature = e.feature GROUP BY v.feature, v.season) o ON a.feature = o.feature AND a.season = o.season
GROUP BY a.feature, a.season, o.rows, o.outside""")

"""Command-line runner: run named jobs over a folder of listings and write each result.

    python -m cohortlab.cli --listings /data/listings --out /data/results \
        season_feature_table feature_summary model_comparison

(or ``spark-submit cohortlab/cli.py ...`` with the package on the Python path).

Each job's result is written as Parquet to ``<out>/<job>`` (replacing an
earlier result of the same job).  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import sys
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlab.plans import (attributes, batches, ensembles, evaluation, feature_build, players, profile, quality, seasons,
                             training)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job, by name: (spark, listings folder) -> DataFrame."""
    out: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module, names in (
        (feature_build, ["season_feature_table", "eligible_batters", "eligible_pitchers",
                         "batting_threshold_counts", "pitching_threshold_counts", "member_counts_joined",
                         "home_run_hitters_per_team", "team_counts_with_label", "postseason_labels",
                         "team_batting_features", "team_pitching_features", "team_money", "team_stat_join",
                         "team_left_fold"]),
        (quality, ["current_player_batting", "current_player_pitching", "current_team_misc", "season_row_counts",
                   "raw_input_validation", "raw_missing_values", "distinct_players", "approx_distinct_players",
                   "eligibility_summary", "orphan_team_codes", "traded_totals_check", "postseason_history_wide"]),
        (profile, ["class_balance", "feature_summary", "approx_feature_quartiles", "missing_value_audit",
                   "feature_histograms", "feature_correlations", "feature_long_form", "feature_vectors",
                   "scaler_bounds", "modelling_table", "modelling_summary", "train_test_assignment",
                   "split_class_balance", "train_fitted_scaling"]),
        (evaluation, ["rule_scored_teams", "rule_confusion_matrix", "rule_classification_metrics",
                      "rule_weighted_f1", "rule_roc_auc", "rule_model_comparison", "stored_rule_predictions"]),
        (training, ["mlp_postseason_classifier", "forest_postseason_classifier", "boosted_postseason_classifier",
                    "cross_validated_grid", "model_comparison", "stored_model_predictions",
                    "train_evaluate_publish"]),
        (batches, ["multi_season_dataset", "stacked_modelling_table"]),
        (seasons, ["season_feature_drift", "feature_selection", "season_backtest", "next_season_forecast"]),
        (ensembles, ["oversampling_effect", "stacked_classifier"]),
        (players, ["batter_careers", "team_totals_check"]),
        (attributes, ["unused_attributes"]),
    ):
        for name in names:
            out[name] = getattr(module, name)
    return out


def run(spark: SparkSession, listings: str, out: str, names: list[str]) -> dict[str, float]:
    """Run ``names`` in order, write each result to ``<out>/<name>``, return seconds per job."""
    registry = jobs()
    unknown = [n for n in names if n not in registry]
    if unknown:
        raise KeyError(f"unknown jobs: {', '.join(unknown)}")
    seconds = {}
    for name in names:
        start = time.perf_counter()
        registry[name](spark, listings).write.mode("overwrite").parquet(f"{out.rstrip('/')}/{name}")
        seconds[name] = round(time.perf_counter() - start, 3)
    return seconds


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__.split("\n\n")[0])
    parser.add_argument("--listings", help="folder holding one <listing>.parquet per listing")
    parser.add_argument("--out", help="folder that receives one Parquet result per job")
    parser.add_argument("--list", action="store_true", help="print the available jobs and exit")
    parser.add_argument("jobs", nargs="*", help="jobs to run, in order")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(jobs())))
        return 0
    if not args.listings or not args.out or not args.jobs:
        parser.error("--listings, --out and at least one job are required")
    spark = SparkSession.builder.appName("cohortlab").getOrCreate()
    for name, sec in run(spark, args.listings, args.out, args.jobs).items():
        print(f"{name}\t{sec:.3f}s")
    return 0


if __name__ == "__main__":
    sys.exit(main())

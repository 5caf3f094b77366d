import pytest

from cohortlab.plans import baseball as B
from cohortlab.plans import feature_build as fb
from tests.oracle_check import assert_same

CASES = [
    (fb.eligible_batters, fb.ELIGIBLE_BATTERS_SQL),
    (fb.eligible_pitchers, fb.ELIGIBLE_PITCHERS_SQL),
    (fb.batting_threshold_counts, fb.BATTING_THRESHOLD_COUNTS_SQL),
    (fb.pitching_threshold_counts, fb.PITCHING_THRESHOLD_COUNTS_SQL),
    (fb.member_counts_joined, fb.MEMBER_COUNTS_JOINED_SQL),
    (fb.home_run_hitters_per_team, fb.HOME_RUN_HITTERS_SQL),
    (fb.postseason_labels, fb.POSTSEASON_LABELS_SQL),
    (fb.team_batting_features, fb.TEAM_BATTING_FEATURES_SQL),
    (fb.team_pitching_features, fb.TEAM_PITCHING_FEATURES_SQL),
    (fb.team_money, fb.TEAM_MONEY_SQL),
    (fb.team_stat_join, fb.TEAM_STAT_JOIN_SQL),
    (fb.team_left_fold, fb.TEAM_LEFT_FOLD_SQL),
    (fb.team_counts_with_label, fb.TEAM_COUNTS_WITH_LABEL_SQL),
    (fb.season_feature_table, fb.SEASON_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_feature_table_shape(spark, sf001):
    ft = fb.season_feature_table(spark, sf001)
    assert ft.columns == B.FEATURE_TABLE_COLUMNS
    assert len(ft.columns) == 64 and len(B.FEATURES) == 60
    types = dict(ft.dtypes)
    assert types["season"] == "int" and types["Post"] == "int" and types["qbH"] == "bigint"
    assert types["Payroll"] == "double"
    keys = ft.groupBy("season", "Abb").count().where("count > 1").count()
    assert keys == 0

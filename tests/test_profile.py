import math

import pytest

from cohortlab.plans import baseball as B
from cohortlab.plans import profile as pr
from tests.oracle_check import assert_same, duck

CASES = [
    (pr.class_balance, pr.CLASS_BALANCE_SQL),
    (pr.feature_summary, pr.FEATURE_SUMMARY_SQL),
    (pr.missing_value_audit, pr.MISSING_VALUE_AUDIT_SQL),
    (pr.feature_histograms, pr.FEATURE_HISTOGRAMS_SQL),
    (pr.feature_correlations, pr.FEATURE_CORRELATIONS_SQL),
    (pr.feature_long_form, pr.FEATURE_LONG_FORM_SQL),
    (pr.feature_vectors, pr.FEATURE_VECTORS_SQL),
    (pr.scaler_bounds, pr.SCALER_BOUNDS_SQL),
    (pr.modelling_table, pr.MODELLING_TABLE_SQL),
    (pr.modelling_summary, pr.MODELLING_SUMMARY_SQL),
    (pr.train_test_assignment, pr.TRAIN_TEST_SPLIT_SQL),
    (pr.split_class_balance, pr.SPLIT_CLASS_BALANCE_SQL),
    (pr.train_fitted_scaling, pr.TRAIN_FITTED_SCALING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert assert_same(job(spark, base), base, sql) > 0


def test_approx_quartiles_within_rank_tolerance(spark, sf001):
    long = duck(sf001, pr.FEATURE_LONG_FORM_SQL)
    got = pr.approx_feature_quartiles(spark, sf001).toPandas().set_index("feature")
    assert sorted(got.index) == sorted(B.FEATURES)
    for feature, grp in long.groupby("feature"):
        values = sorted(grp["value"].dropna())
        n = len(values)
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = got.loc[feature, col]
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (feature, col, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_split_is_near_thirty_percent(spark, sf001):
    rows = pr.train_test_assignment(spark, sf001).groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in rows}
    n = sum(counts.values())
    assert abs(counts["test"] - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1

import numpy as np
import pytest
from cohortlab.plans import seasons as s
from cohortlab.plans.feature_build import season_feature_table
from tests.oracle_check import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_equals_its_statement(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert assert_same(s.season_feature_drift(spark, base), base, s.SEASON_FEATURE_DRIFT_SQL) > 0


def test_selection_follows_the_ranks():
    r = {("a", "y"): 0.5, ("b", "y"): -0.7, ("c", "y"): 0.5, ("d", "y"): None, ("e", "y"): 0.1, ("a", "b"): -0.9, ("c", "b"): 0.2,
         ("e", "c"): 0.95, ("e", "b"): 0.1}
    assert s.select_features(r, "y", list("abcde"), most=2) == [
        ("b", -0.7, 1, True, None), ("a", 0.5, 2, False, "b"), ("c", 0.5, 3, True, None), ("e", 0.1, 4, False, "c"),
        ("d", None, 5, False, None)]

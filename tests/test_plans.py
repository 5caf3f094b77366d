"""Plan checks: native expressions only, no joins inside the rule counts, a plan whose size
does not grow with the number of seasons, and pushdown and pruning at the scan."""

import re

from pyspark.sql import functions as F

from cohortlab.plans import feature_build as fb
from cohortlab.plans import quality as q
from cohortlab.plans.listings import Listings
from cohortlab.sources.listings import LISTINGS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def joins(plan: str) -> int:
    return len(re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin|BroadcastNestedLoopJoin"
                          r"|CartesianProduct)", plan))


def test_feature_build_runs_without_python(spark, sf001):
    plan = plan_of(fb.season_feature_table(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_threshold_counts_are_one_aggregate_without_joins(spark, sf001):
    plan = plan_of(fb.batting_threshold_counts(spark, sf001))
    assert joins(plan) == 0
    # partial and final, of the current rows and of the one count aggregate
    assert plan.count("HashAggregate") == 4 and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_home_run_count_reads_only_its_columns(spark, sf001):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", fb.home_run_hitters_per_team(spark, sf001)._jdf.queryExecution()
                         .explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert [{c.split(":")[0] for c in s.split(",")} for s in schemas] == [
        {"season", "Tm", "Name_additional", "PA", "HR", "fetched_at"}]


def test_join_count_does_not_grow_with_seasons(spark, sf001):
    full = Listings.from_dir(spark, sf001)
    few = Listings.from_frames({n: full.raw(n).where(F.col("season").isin(2006, 2007)) for n in LISTINGS})
    many = joins(plan_of(fb.build_season_feature_table(full)))
    assert many == joins(plan_of(fb.build_season_feature_table(few)))
    assert many == 6


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = fb.eligible_batters(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "Not(EqualTo(Tm,TOT))" in formatted
    scan = [line for line in formatted.splitlines() if line.startswith("ReadSchema")][0]
    assert "Age" not in scan and "Pos_Summary" not in scan and "PA:bigint" in scan


def test_row_counts_read_only_keys(spark, sf001):
    formatted = plan_of(q.season_row_counts(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", formatted)
    assert schemas and all(set(s.split(",")) <= {"season:int", "Tm:string", "Name_additional:string"}
                           for s in schemas)

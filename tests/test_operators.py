"""Unit scenarios for the operators on small hand-built rows, including odd rows.

Team names, codes and statistics below are made up for the tests.
"""

import math

import numpy as np
import pytest

from cohortlab.functions.columns import (binary_label, drop_columns, fill_numeric_nulls, parse_currency,
                                         parse_grouped_number, rename_columns, select_columns)
from cohortlab.functions.rules import Rule, filter_rule, keep_rows
from cohortlab.operators import profiling as P
from cohortlab.operators.combine import (join_inner_many, join_many, join_outer_many_fill, preview_rows,
                                         sort_by_key, union_many)
from cohortlab.operators.counting import count_members_where, threshold_counts
from cohortlab.operators.current import current_rows
from cohortlab.operators.metrics import area_under_roc
from cohortlab.operators.features import correlation_pairs
from cohortlab.operators.features import (apply_min_max, assemble_features, fit_min_max, train_test_split,
                                          vector_to_columns)

PLAYERS = [(1, "Ann Ash", "AAA01", 30, 90), (2, "Bo Birch", "AAA01", 20, 120), (3, "Cy Cedar", "BBB02", 10, 100),
           (4, "Di Dogwood", "TOT", 25, 80), (4, "Di Dogwood", "BBB02", 15, 50), (4, "Di Dogwood", "CCC03", 10, 30),
           (5, "Ed Elm", "DDD04", 26, 140)]
PLAYER_SCHEMA = "ID long, Name string, Tm string, HR long, SO long"


@pytest.fixture
def players(spark):
    return spark.createDataFrame(PLAYERS, PLAYER_SCHEMA)


def test_binary_label(spark):
    df = spark.createDataFrame([("Alpha Owls", "AAA01", "Y"), ("Beta Elks", "BBB02", "N"),
                                ("Gamma Jays", "CCC03", None), ("Delta Rams", "DDD04", "y")],
                               "Tm string, Abb string, Postseason string")
    out = binary_label(df, "Postseason", "Post")
    assert out.columns == ["Tm", "Abb", "Post"]
    assert [r.Post for r in out.orderBy("Abb").collect()] == [1, 0, 0, 0]
    assert dict(out.dtypes)["Post"] == "int"


def test_filters_at_least_at_most_not_equal(players):
    assert filter_rule(players, "HR", ">=", 20).count() == 4
    assert filter_rule(players, "SO", "<=", 100).count() == 5
    assert filter_rule(players, "Tm", "!=", "TOT").count() == 6


def test_rule_edges(spark):
    df = spark.createDataFrame([(1, 100.0), (2, None), (3, float("nan")), (4, 99.9)], "id int, x double")
    assert sorted(r.id for r in filter_rule(df, "x", ">=", 100).collect()) == [1, 3]
    assert sorted(r.id for r in filter_rule(df, "x", "<=", 100).collect()) == [1, 4]
    with pytest.raises(ValueError):
        Rule("x", ">", 1)


def test_innings_threshold_compares_stored_value(spark):
    df = spark.createDataFrame([("AAA01", 69.2, 1.19), ("AAA01", 70.0, 1.2)], "Tm string, IP double, WHIP double")
    assert keep_rows(df, [Rule("IP", ">=", 70)]).count() == 1
    assert filter_rule(df, "WHIP", ">=", 1.2).head().IP == 70.0


def test_join_inner_many_five_tables(spark):
    keys = ["AAA01", "BBB02", "CCC03", "DDD04"]
    tabs = [spark.createDataFrame([(k, i, i + 1) for i, k in enumerate(keys)], f"Tm string, a{j} long, b{j} long")
            for j in range(5)]
    out = sort_by_key(join_inner_many(tabs, ["Tm"]), ["Tm"])
    assert out.count() == 4 and len(out.columns) == 11
    assert [r.Tm for r in out.collect()] == keys


def test_join_inner_loses_missing_key(spark):
    a = spark.createDataFrame([("AAA01", 1), ("BBB02", 2)], "Tm string, x long")
    b = spark.createDataFrame([("AAA01", 3)], "Tm string, y long")
    assert join_inner_many([a, b], ["Tm"]).count() == 1


def test_outer_pair_fill_keeps_keys_and_text(spark):
    bat = spark.createDataFrame([("AAA01", 1, 2), ("BBB02", 3, 4), ("CCC03", 5, 6), ("DDD04", 7, 8)],
                                "Abb string, qbHR long, qbSO long")
    pit = spark.createDataFrame([("AAA01", 1, 2), ("BBB02", 3, 4), ("CCC03", 5, 6), ("EEE05", 7, 8)],
                                "Abb string, qpERA long, qpSO long")
    out = join_outer_many_fill([bat, pit], ["Abb"]).orderBy("Abb").collect()
    assert len(out) == 5
    assert (out[3].qpERA, out[3].qpSO) == (0, 0) and (out[4].qbHR, out[4].qbSO) == (0, 0)


def test_fill_never_touches_keys(spark):
    df = spark.createDataFrame([(None, "AAA01", None, None), (2010, None, 3, "x")],
                               "season int, Abb string, n long, t string")
    out = fill_numeric_nulls(df, keys=["season"]).orderBy("n").collect()
    assert out[0].season is None and out[0].n == 0 and out[0].t is None


def test_join_many_three_tables_left_fold(spark):
    a = spark.createDataFrame([("AAA01", 1), ("BBB02", 2)], "Tm string, x long")
    b = spark.createDataFrame([("AAA01", 3)], "Tm string, y long")
    c = spark.createDataFrame([("BBB02", 4)], "Tm string, z long")
    out = join_many([a, b, c], ["Tm"], "left", fill_zero=True).orderBy("Tm").collect()
    assert [(r.Tm, r.x, r.y, r.z) for r in out] == [("AAA01", 1, 3, 0), ("BBB02", 2, 0, 4)]
    assert join_many([a], ["Tm"]).count() == 2
    with pytest.raises(ValueError):
        join_many([a, b], ["Tm"], "sideways")


def test_count_players_at_least_and_at_most(spark):
    df = spark.createDataFrame([(1, "a", "AAA01", 30, 90), (2, "b", "BBB02", 26, 120), (3, "c", "BBB02", 25, 100),
                                (4, "d", "CCC03", 10, 60), (5, "e", "DDD04", 5, 101), (6, "f", "EEE05", 1, 110),
                                (7, "g", "CCC03", 2, 20)], PLAYER_SCHEMA)
    hr = count_members_where(df, ["Tm"], Rule("HR", ">=", 25, "qbHR")).orderBy("Tm").collect()
    assert [(r.Tm, r.qbHR) for r in hr] == [("AAA01", 1), ("BBB02", 2)]
    so = count_members_where(df, ["Tm"], Rule("SO", "<=", 100, "qbSO")).orderBy("Tm").collect()
    assert [(r.Tm, r.qbSO) for r in so] == [("AAA01", 1), ("BBB02", 1), ("CCC03", 2)]


def test_threshold_counts_equal_single_counts_joined(spark, players):
    rules = [Rule("HR", ">=", 20, "qHR"), Rule("SO", "<=", 100, "qSO")]
    one = threshold_counts(players, ["Tm"], rules)
    parts = [count_members_where(players, ["Tm"], r) for r in rules]
    joined = join_outer_many_fill(parts, ["Tm"]).select(*one.columns)
    assert one.exceptAll(joined).count() == 0 and joined.exceptAll(one).count() == 0


def test_member_passing_no_rule_makes_no_row(spark):
    df = spark.createDataFrame([("AAA01", 1, None), ("BBB02", 30, 200)], "Tm string, HR long, SO long")
    out = threshold_counts(df, ["Tm"], [Rule("HR", ">=", 25, "qHR"), Rule("SO", "<=", 100, "qSO")])
    assert [(r.Tm, r.qHR, r.qSO) for r in out.collect()] == [("BBB02", 1, 0)]


def test_union_keeps_repeats_and_aligns_by_name(spark):
    a = spark.createDataFrame([("AAA01", 1, 2, 3, 4)] * 2 + [("BBB02", 0, 0, 0, 0)] * 3,
                              "Tm string, qbHR long, qbSO long, qpERA long, qpSO long")
    b = spark.createDataFrame([(4, 3, 2, 1, "AAA01")] + [(0, 0, 0, 0, "CCC03")] * 4,
                              "qpSO long, qpERA long, qbSO long, qbHR long, Tm string")
    out = union_many([a, b])
    assert out.count() == 10 and out.columns == a.columns
    assert out.where("Tm = 'AAA01' AND qbHR = 1 AND qpSO = 4").count() == 3


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "`R/G` long, `Est. Payroll` double, Tm string")
    assert drop_columns(df, ["Tm", "absent"]).columns == ["R/G", "Est. Payroll"]
    assert select_columns(df, {"R/G": "RpG", "Tm": "Tm"}).columns == ["RpG", "Tm"]
    assert rename_columns(df, {"R/G": "RpG", "nope": "x"}).columns == ["RpG", "Est. Payroll", "Tm"]


def test_number_parsing(spark):
    df = spark.createDataFrame([("$123,456,789", "2,345,678"), ("", ""), ("n/a", None), (None, "1,0")],
                               "pay string, att string")
    out = df.select(parse_currency("pay").alias("p"), parse_grouped_number("att").alias("a")).collect()
    assert out[0].p == 123456789.0 and out[0].a == 2345678.0
    assert all(r.p is None for r in out[1:]) and out[1].a is None and out[2].a is None and out[3].a == 10.0


def test_current_rows_latest_version_and_repeats(spark):
    from datetime import datetime
    df = spark.createDataFrame([
        (2010, "AAA01", "p1", 10, datetime(2011, 1, 1)), (2010, "AAA01", "p1", 10, datetime(2011, 1, 1)),
        (2010, "AAA01", "p1", 12, datetime(2012, 3, 1)), (2010, "TOT", "p1", 22, datetime(2011, 1, 1)),
        (2010, "AAA01", "p2", 5, datetime(2011, 1, 1))],
        "season int, Tm string, Name_additional string, H long, fetched_at timestamp")
    out = current_rows(df, ["season", "Tm", "Name_additional"])
    assert out.columns == df.columns
    got = sorted((r.Tm, r.Name_additional, r.H) for r in out.collect())
    assert got == [("AAA01", "p1", 12), ("AAA01", "p2", 5), ("TOT", "p1", 22)]


def test_min_max_scaling_matches_spark_scaler(spark):
    from pyspark.ml.feature import MinMaxScaler
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0), (3, 2.0, 5.0)], "id int, a double, c double")
    ours = apply_min_max(df, ["a", "c"], fit_min_max(df, ["a", "c"]), keep=["id"]).orderBy("id").collect()
    assert [(r.a, r.c) for r in ours] == [(0.0, 0.5), (1.0, 0.5), (0.5, 0.5)]
    vec = assemble_features(df, ["a", "c"], "v", keep=["id"])
    model = MinMaxScaler(inputCol="v", outputCol="s").fit(vec)
    theirs = vector_to_columns(model.transform(vec).drop("v"), "s", ["a", "c"]).orderBy("id").collect()
    assert [(r.a, r.c) for r in theirs] == [(r.a, r.c) for r in ours]
    test = spark.createDataFrame([(9, 5.0, 5.0)], "id int, a double, c double")
    assert apply_min_max(test, ["a", "c"], fit_min_max(df, ["a", "c"]), keep=["id"]).head().a == 2.0


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    s = P.summary_statistics(df, ["x"]).head()
    assert (s.p0, s.p1, s.p2) == (1.0, 2.0, 3.0)
    assert s["count"] == 4 and s["stddev"] == pytest.approx(np.std([1, 2, 3, 4], ddof=1))


def test_exact_quantiles_match_brute_force_across_partitions(spark):
    rng = np.random.default_rng(7)
    rows = [(f"g{g}", float(v)) for g in range(3) for v in rng.integers(0, 40, size=200 + 50 * g)]
    long = spark.createDataFrame(rows, "feature string, value double")
    for parts in (1, 4, 16):
        got = {r.feature: (r.p0, r.p1, r.p2) for r in P.exact_quantiles(long, "feature", "value",
                                                                        partitions=parts).collect()}
        for g in range(3):
            vals = sorted(v for f, v in rows if f == f"g{g}")
            want = tuple(vals[math.ceil(p * len(vals)) - 1] for p in (0.25, 0.5, 0.75))
            assert got[f"g{g}"] == want


def test_histogram_matches_numpy_and_constant_column(spark):
    rng = np.random.default_rng(3)
    xs = rng.normal(size=500)
    df = spark.createDataFrame([(float(x), 7.0) for x in xs], "x double, k double")
    out = P.histogram_bins(df, ["x", "k"], bins=10).orderBy("feature", "bin").collect()
    counts_x = [r.rows for r in out if r.feature == "x"]
    np_counts, _ = np.histogram(xs, bins=10)
    assert counts_x == list(np_counts)
    counts_k = [r.rows for r in out if r.feature == "k"]
    assert counts_k[5] == 500 and sum(counts_k) == 500


def test_correlation_constant_column_is_null(spark):
    from cohortlab.operators.features import correlation_pairs
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 3.0), (3.0, 7.0, 3.0)], "a double, b double, c double")
    r = {(x.feature_a, x.feature_b): x.r for x in correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert r[("c", "c")] == 1.0 and r[("a", "c")] is None
    assert r[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1])


def test_split_independent_of_partitioning(spark):
    df = spark.range(2000).selectExpr("cast(id as int) season", "concat('T', id % 37) Abb")
    one = train_test_split(df.coalesce(1), ["season", "Abb"])
    many = train_test_split(df.repartition(7), ["season", "Abb"])
    assert one.exceptAll(many).count() == 0
    n_test = one.where("split = 'test'").count()
    assert abs(n_test - 600) <= 4 * math.sqrt(0.21 * 2000) + 1


def test_transpose_and_pivot_concat(spark):
    df = spark.createDataFrame([("count", 3.0, 4.0), ("mean", 1.5, 2.0)], "summary string, `R/G` double, x double")
    t = P.transpose(df, "summary", ["R/G", "x"]).orderBy("summary").collect()
    assert [(r.summary, r["count"], r["mean"]) for r in t] == [("R/G", "3.0", "1.5"), ("x", "4.0", "2.0")]
    long = spark.createDataFrame([("A", 2006, "Y"), ("A", 2006, "N"), ("B", 2007, "N")],
                                 "Abb string, season int, flag string")
    w = P.pivot_concat(long, "Abb", "season", "flag", [2006, 2007]).orderBy("Abb").collect()
    assert [(r.Abb, r["2006"], r["2007"]) for r in w] == [("A", "NY", ""), ("B", "", "N")]


def test_preview_and_class_balance(spark):
    df = spark.createDataFrame([(2006, 1), (2006, 0), (2007, 0), (2007, 0)], "season int, Post int")
    assert [r.season for r in preview_rows(df, ["season", "Post"], 2).collect()] == [2006, 2006]
    cb = {(r.season, r.Post): r.rows for r in P.class_balance(df, "Post", ["season"]).collect()}
    assert cb == {(2006, 0): 1, (2006, 1): 1, (2007, 0): 2, (None, 0): 3, (None, 1): 1}


def test_missing_value_audit_counts_nan_only_for_floats(spark):
    df = spark.createDataFrame([(None, float("nan"), "x"), (1, 2.0, None)], "a int, b double, c string")
    got = {r.column_name: r.missing for r in P.missing_value_audit(df).collect()}
    assert got == {"a": 1, "b": 1, "c": 1}


def test_pivot_concat_repeats_and_null_only_rows(spark):
    long = spark.createDataFrame([("A", 2006, "Y"), ("A", 2006, "Y"), ("A", 2006, "N"), ("C", 2007, None)],
                                 "Abb string, season int, flag string")
    w = P.pivot_concat(long, "Abb", "season", "flag", [2006, 2007]).orderBy("Abb").collect()
    assert [(r.Abb, r["2006"], r["2007"]) for r in w] == [("A", "NYY", ""), ("C", "", "")]


def test_correlation_with_a_constant_stays_null_over_many_rows(spark):
    df = spark.range(200_000).selectExpr("CASE WHEN id % 1000 = 0 THEN id / 7.0 ELSE 0 END AS x", "161.3D AS k")
    r = {(a, b): v for a, b, v in correlation_pairs(df, ["x", "k"]).collect()}
    assert r == {("x", "x"): 1.0, ("k", "k"): 1.0, ("x", "k"): None, ("k", "x"): None}


def test_roc_auc_of_many_distinct_scores(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scores = spark.range(300_000).selectExpr("'m' AS model", "rand(3) AS score", "rand(4) AS luck").selectExpr(
        "model", "score", "CAST(luck < score AS INT) AS label")
    want = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(scores)
    got = area_under_roc(scores, "model", "score", "label").head()
    assert abs(got["auc"] - want) < 1e-9

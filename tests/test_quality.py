import pytest

from cohortlab.plans import quality as q
from tests.oracle_check import assert_same, duck

CASES = [
    (q.season_row_counts, q.SEASON_ROW_COUNTS_SQL),
    (q.raw_input_validation, q.RAW_INPUT_VALIDATION_SQL),
    (q.raw_missing_values, q.RAW_MISSING_VALUES_SQL),
    (q.distinct_players, q.DISTINCT_PLAYERS_SQL),
    (q.eligibility_summary, q.ELIGIBILITY_SUMMARY_SQL),
    (q.orphan_team_codes, q.ORPHAN_TEAM_CODES_SQL),
    (q.traded_totals_check, q.TRADED_TOTALS_CHECK_SQL),
    (q.postseason_history_wide, q.POSTSEASON_HISTORY_WIDE_SQL),
    (q.current_player_batting, q.CURRENT_PLAYER_BATTING_SQL),
    (q.current_player_pitching, q.CURRENT_PLAYER_PITCHING_SQL),
    (q.current_team_misc, q.CURRENT_TEAM_MISC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert assert_same(job(spark, base), base, sql) > 0


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r["season"]: r for r in q.distinct_players(spark, sf001).collect()}
    approx = q.approx_distinct_players(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["season"]]
        for c in ("batters", "pitchers"):
            assert abs(r[c] - e[c]) <= 0.05 * e[c]
            assert (r[c] == 0) == (e[c] == 0)


def test_quarantine_holds_unreadable_rows(spark, sf001):
    table = q.quarantine_bad_rows(spark, sf001, table="quarantine_test")
    rows = table.collect()
    counts = {(r["table_name"]): 0 for r in rows}
    for r in rows:
        counts[r["table_name"]] += 1
        assert r["reason"]
    want = duck(sf001, q.RAW_INPUT_VALIDATION_SQL)
    total = int(want["bad_rows"].sum())
    assert len(rows) == total and total > 0


def test_upsert_replaces_older_versions(spark):
    from datetime import datetime

    from cohortlab.sources.tables import upsert_current
    schema = "season int, Tm string, Name_additional string, H bigint, fetched_at timestamp"
    first = spark.createDataFrame([
        (2010, "AAA01", "p1", 10, datetime(2011, 1, 1)),
        (2010, "AAA01", "p1", 10, datetime(2011, 1, 1)),   # exact repeat
        (2010, "AAA01", "p2", 20, datetime(2011, 1, 1)),
        (2011, "AAA01", "p1", 30, datetime(2012, 1, 1)),
    ], schema)
    upsert_current(first, "upsert_probe", ["season", "Tm", "Name_additional"])
    second = spark.createDataFrame([
        (2010, "AAA01", "p1", 11, datetime(2013, 5, 1)),   # re-fetch with a correction
        (2010, "AAA01", "p2", 99, datetime(2010, 6, 1)),   # older than the stored row
        (2010, "BBB02", "p3", 5, datetime(2013, 5, 1)),
    ], schema)
    out = upsert_current(second, "upsert_probe", ["season", "Tm", "Name_additional"])
    got = sorted((r.season, r.Tm, r.Name_additional, r.H) for r in out.collect())
    assert got == [(2010, "AAA01", "p1", 11), (2010, "AAA01", "p2", 20),
                   (2010, "BBB02", "p3", 5), (2011, "AAA01", "p1", 30)]

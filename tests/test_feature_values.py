"""One small season with every expected value written out.  Teams and players are made up for the test."""

from datetime import datetime

import pytest

from cohortlab.plans import evaluation as ev
from cohortlab.plans import feature_build as fb
from cohortlab.plans.listings import Listings
from cohortlab.sources.listings import LISTING_SCHEMAS, LISTINGS, listing_columns

TEAM = {"Tm": "Elmford Owls"}
BATTING = {"BatAge": 28.5, "R_per_G": 4.9, "PA": 6200, "R": 800, "H": 1500, "HR": 180, "SB": 90, "BB": 520, "SO": 1100, "BA": 0.27,
           "OBP": 0.34, "SLG": 0.43, "GDP": 120, "HBP": 50, "SH": 40, "SF": 45, "IBB": 30, "LOB": 1150}
PITCHING = {"PAge": 29.1, "RA_per_G": 4.3, "ERA": 3.9, "CG": 5, "tSho": 12, "cSho": 2, "SV": 41, "IP": 1450.1, "H": 1400, "R": 700,
            "HR": 150, "BB": 480, "SO": 1200, "HBP": 55, "BK": 4, "WP": 60, "WHIP": 1.3, "LOB": 1100}
BATTER = {"Tm": "ELM01", "PA": 100, "H": 100, "R": 80, "HR": 25, "RBI": 80, "SB": 10, "BB": 40, "SO": 100, "BA": 0.3, "OBP": 0.36,
          "SLG": 0.5}
PITCHER = {"Tm": "ELM01", "IP": 70.0, "W": 10, "L": 4, "ERA": 3.5, "SO": 100, "H": 100, "HR": 15, "BB": 40, "R": 50, "WHIP": 1.2, "WP": 3}
JUST_SHORT = {"H": 99, "R": 79, "HR": 24, "RBI": 79, "SB": 9, "BB": 39, "SO": 99, "BA": 0.299, "OBP": 0.359, "SLG": 0.499}
JUST_PAST = {"W": 9, "L": 5, "ERA": 3.51, "SO": 99, "H": 101, "HR": 16, "BB": 41, "R": 51, "WHIP": 1.19, "WP": 4}
ROWS = {
    "team_batting": [{**TEAM, **BATTING}, {"Tm": "League Average", "R": 1}],
    "team_pitching": [{**TEAM, **PITCHING}],
    "team_fielding": [{**TEAM, "E": 90, "DP": 140}],
    "team_misc": [{**TEAM, "Attendance": "2,345,678", "Est_Payroll": "$99,000,000"},
                  {**TEAM, "Attendance": "2,345,678", "Est_Payroll": "$150,000,000", "fetched_at": datetime(2012, 3, 1)}],
    "postseason": [{**TEAM, "Abb": "ELM01", "Postseason": "Y"}],
    "player_batting": [{**BATTER, "Name_additional": "at"}, {**BATTER, "Name_additional": "at"},
                       {**BATTER, **JUST_SHORT, "Name_additional": "short"}, {**BATTER, "PA": 99, "Name_additional": "few"},
                       {**BATTER, "Tm": "TOT", "Name_additional": "at"}, {"Tm": "ELM01", "PA": 500, "Name_additional": "nulls"}],
    "player_pitching": [{**PITCHER, "Name_additional": "at"}, {**PITCHER, **JUST_PAST, "Name_additional": "past"},
                        {**PITCHER, "IP": 69.2, "Name_additional": "few"}, {**PITCHER, "Tm": "TOT", "Name_additional": "at"},
                        {**PITCHER, "Tm": "LOST9", "Name_additional": "orphan"}],
}
COUNTS = ["qbH", "qbR", "qbHR", "qbRBI", "qbSB", "qbBB", "qbSO", "qbBA", "qbOBP", "qbSLG", "qpW", "qpL", "qpERA", "qpSO", "qpH", "qpHR",
          "qpBB", "qpR", "qpWHIP", "qpWP"]
FEATURES = {
    "season": 2010, "Abb": "ELM01", "Tm": "Elmford Owls", "BatAge": 28.5, "R_per_G": 4.9, "PA": 6200, "bR": 800, "bH": 1500, "bHR": 180,
    "SB": 90, "bBB": 520, "bSO": 1100, "BA": 0.27, "OBP": 0.34, "SLG": 0.43, "GDP": 120, "bHBP": 50, "SH": 40, "SF": 45, "IBB": 30,
    "bLOB": 1150, "PAge": 29.1, "RA_per_G": 4.3, "ERA": 3.9, "CG": 5, "tSho": 12, "cSho": 2, "SV": 41, "IP": 1450.1, "pH": 1400,
    "pR": 700, "pHR": 150, "pBB": 480, "pSO": 1200, "pHBP": 55, "BK": 4, "WP": 60, "WHIP": 1.3, "pLOB": 1100, "E": 90, "DP": 140,
    "Attendance": 2345678.0, "Payroll": 150000000.0, "Post": 1, **dict.fromkeys(COUNTS, 1)}


@pytest.fixture(scope="module")
def listings(spark):
    def frame(name):
        given = [{"season": 2010, "fetched_at": datetime(2011, 1, 5), **r} for r in ROWS[name]]
        return spark.createDataFrame([tuple(r.get(c) for c, _ in listing_columns(name)) for r in given], LISTING_SCHEMAS[name])
    return Listings.from_frames({n: frame(n) for n in LISTINGS})


def test_feature_rows(listings):
    got = {r.Abb: r.asDict() for r in fb.build_season_feature_table(listings).collect()}
    assert got["ELM01"] == FEATURES
    orphan = {k: 0 for k in FEATURES} | {"season": 2010, "Abb": "LOST9", "Tm": None} | {c: 1 for c in COUNTS if c.startswith("qp")}
    assert got == {"ELM01": FEATURES, "LOST9": orphan}


def test_rule_scores(listings):
    scored = ev.score_rules(fb.build_season_feature_table(listings)).where("Abb = 'ELM01'").collect()
    assert {(r.scorer, r.score, r.prediction) for r in scored} == {("run_margin", 100.0, 1), ("payroll", 150000000.0, 1), ("stars", 2.0, 0)}


HEADERS = {"Doubles": "2B", "Triples": "3B", "Num_Bat": "#Bat", "R_per_G": "R/G", "OPS_plus": "OPS+", "Num_P": "#P", "RA_per_G": "RA/G",
           "W_L_pct": "W-L%", "ERA_plus": "ERA+", "SO_per_W": "SO/W", "Num_Fld": "#Fld", "Fld_pct": "Fld%", "Rtot_per_yr": "Rtot/yr",
           "Rdrs_per_yr": "Rdrs/yr", "Attend_per_G": "Attend/G", "Num_HOF": "#HOF", "Num_AS": "#A-S", "Num_all_time_AS": "#a-tA-S",
           "Est_Payroll": "Est. Payroll", "Succ_pct": "Succ%", "Pos_Summary": "Pos Summary", "Name_additional": "Name-additional"}


def test_season_files_with_site_headers_give_the_same_features(spark, sf0001, tmp_path):
    stored = Listings.from_dir(spark, sf0001)
    for name in LISTINGS:
        for season, rows in stored.current(name).toPandas().groupby("season"):
            (tmp_path / str(season)).mkdir(exist_ok=True)
            rows.drop(columns=["season", "fetched_at"]).rename(columns=HEADERS).to_csv(
                tmp_path / str(season) / f"{name}_{season}.csv", index=False)
    got, want = (fb.build_season_feature_table(x).toPandas().sort_values(["season", "Abb"]).reset_index(drop=True)
                 for x in (Listings.from_season_csv(spark, str(tmp_path)), stored))
    assert len(want) > 0 and got.equals(want)

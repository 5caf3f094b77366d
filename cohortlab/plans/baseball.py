"""The baseball preset: which listing columns become features, and the member rules.

Groups are teams, members are players, periods are seasons.  The operators
know nothing of baseball; everything specific lives in these declarations.
"""

from __future__ import annotations

from cohortlab.functions.rules import Rule

SEASON = "season"
# The published seasons; 2020 is not part of the data.
SEASONS = [*range(2006, 2020), 2021]
TEAM = "Tm"          # full team name in team listings
CODE = "Abb"         # team code; the player listings' Tm, renamed
LABEL = "Post"
TOTAL_ROW = "TOT"    # season-total row of a player who played for two teams

# Team batting statistics kept as features, in listing order, and the ones that
# clash with pitching names and therefore take the prefix "b".
TEAM_BATTING_KEPT = ["BatAge", "R_per_G", "PA", "R", "H", "HR", "SB", "BB", "SO", "BA",
                     "OBP", "SLG", "GDP", "HBP", "SH", "SF", "IBB", "LOB"]
BATTING_PREFIXED = ["BB", "H", "HBP", "HR", "LOB", "R", "SO"]

# Team pitching statistics kept as features, in listing order; clashing ones take "p".
TEAM_PITCHING_KEPT = ["PAge", "RA_per_G", "ERA", "CG", "tSho", "cSho", "SV", "IP", "H", "R",
                      "HR", "BB", "SO", "HBP", "BK", "WP", "WHIP", "LOB"]
PITCHING_PREFIXED = ["BB", "H", "HBP", "HR", "LOB", "R", "SO"]

# Team fielding and miscellaneous columns kept.
TEAM_FIELDING_KEPT = ["E", "DP"]
ATTENDANCE_TEXT = "Attendance"
PAYROLL_TEXT = "Est_Payroll"

# Player columns the feature job keeps (Tm is renamed to the team code).
PLAYER_BATTING_KEPT = ["season", "Name_additional", "Rk", "Name", "Tm", "G", "PA", "R", "H",
                       "HR", "RBI", "SB", "BB", "SO", "BA", "OBP", "SLG", "OPS", "GDP"]
PLAYER_PITCHING_KEPT = ["season", "Name_additional", "Rk", "Name", "Tm", "W", "L", "ERA", "CG",
                        "SHO", "SV", "IP", "H", "R", "HR", "BB", "SO", "HBP", "WP", "WHIP"]

# Eligibility: enough plate appearances or innings, and not a season-total row.
# Innings are compared as stored (69.2 means 69 2/3 and fails; 70.0 passes).
BATTER_ELIGIBILITY = [Rule("PA", ">=", 100), Rule(TEAM, "!=", TOTAL_ROW)]
PITCHER_ELIGIBILITY = [Rule("IP", ">=", 70), Rule(TEAM, "!=", TOTAL_ROW)]

# The ten batting and ten pitching count rules, all inclusive, in output order.
BATTING_RULES = [
    Rule("H", ">=", 100, "qbH"),
    Rule("R", ">=", 80, "qbR"),
    Rule("HR", ">=", 25, "qbHR"),
    Rule("RBI", ">=", 80, "qbRBI"),
    Rule("SB", ">=", 10, "qbSB"),
    Rule("BB", ">=", 40, "qbBB"),
    Rule("SO", ">=", 100, "qbSO"),
    Rule("BA", ">=", 0.3, "qbBA"),
    Rule("OBP", ">=", 0.36, "qbOBP"),
    Rule("SLG", ">=", 0.5, "qbSLG"),
]
PITCHING_RULES = [
    Rule("W", ">=", 10, "qpW"),
    Rule("L", "<=", 4, "qpL"),
    Rule("ERA", "<=", 3.5, "qpERA"),
    Rule("SO", ">=", 100, "qpSO"),
    Rule("H", "<=", 100, "qpH"),
    Rule("HR", "<=", 15, "qpHR"),
    Rule("BB", "<=", 40, "qpBB"),
    Rule("R", "<=", 50, "qpR"),
    Rule("WHIP", ">=", 1.2, "qpWHIP"),
    Rule("WP", "<=", 3, "qpWP"),
]
BATTING_COUNTS = [r.name for r in BATTING_RULES]
PITCHING_COUNTS = [r.name for r in PITCHING_RULES]
HOME_RUN_RULE = Rule("HR", ">=", 25, "qbHR")


def prefixed(kept: list[str], clashing: list[str], prefix: str) -> list[str]:
    return [prefix + c if c in clashing else c for c in kept]


TEAM_BATTING_FEATURES = prefixed(TEAM_BATTING_KEPT, BATTING_PREFIXED, "b")
TEAM_PITCHING_FEATURES = prefixed(TEAM_PITCHING_KEPT, PITCHING_PREFIXED, "p")
MONEY_FEATURES = ["Attendance", "Payroll"]

# The sixty features, in feature-table order; the label sits between the team
# statistics and the member counts in the table, but is not a feature.
FEATURES = (TEAM_BATTING_FEATURES + TEAM_PITCHING_FEATURES + TEAM_FIELDING_KEPT
            + MONEY_FEATURES + BATTING_COUNTS + PITCHING_COUNTS)
FEATURE_TABLE_COLUMNS = ([SEASON, CODE, TEAM] + TEAM_BATTING_FEATURES + TEAM_PITCHING_FEATURES
                         + TEAM_FIELDING_KEPT + MONEY_FEATURES + [LABEL]
                         + BATTING_COUNTS + PITCHING_COUNTS)

# Names used by the modelling table for the two rate columns.
MODELLING_RENAMES = {"R_per_G": "RpG", "RA_per_G": "RApG"}

# Counting columns that a season-total row should equal the sum of a traded
# player's team rows in (games and rates are not additive).
BATTING_ADDITIVE = ["PA", "AB", "R", "H", "Doubles", "Triples", "HR", "RBI", "SB", "CS", "BB",
                    "SO", "TB", "GDP", "HBP", "SH", "SF", "IBB"]
PITCHING_ADDITIVE = ["W", "L", "GS", "GF", "CG", "SHO", "SV", "H", "R", "ER", "HR", "BB", "IBB",
                     "SO", "HBP", "BK", "WP", "BF"]

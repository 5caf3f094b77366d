"""Composable DuckDB SQL that restates what each job returns.

Each job module declares its statement as a top-level constant built from the
named common table expressions below; :func:`with_ctes` prefixes a statement
with exactly the expressions it needs.  The statements read the listings as
views named after them and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

CTES: dict[str, tuple[str, tuple[str, ...]]] = {}


def define(name: str, sql: str, deps: tuple[str, ...] = ()) -> None:
    CTES[name] = (sql, deps)


def with_ctes(needed: list[str], select: str) -> str:
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in CTES[n][1]:
            visit(d)
        order.append(n)

    for n in needed:
        visit(n)
    if not order:
        return select
    body = ",\n".join(f"{n} AS (\n{CTES[n][0]}\n)" for n in order)
    return f"WITH {body}\n{select}"


def _current(table: str, key: str) -> str:
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY fetched_at DESC) = 1")


for _t in ("player_batting", "player_pitching"):
    define(f"cur_{_t}", _current(_t, "season, Tm, Name_additional"))
for _t in ("team_batting", "team_pitching", "team_fielding", "team_misc", "postseason"):
    define(f"cur_{_t}", _current(_t, "season, Tm"))

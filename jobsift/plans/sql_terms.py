"""Helpers that spell keyword rules as portable SQL for reference queries.

The reference SQL constants beside each query restate the rule in plain
SQL (``contains`` per term), independent of the DataFrame code they test.
"""

from __future__ import annotations


def quote(term: str) -> str:
    return "'" + term.replace("'", "''") + "'"


def sql_count(view: str, terms) -> str:
    """SQL for the number of listed terms found in ``view``."""
    return "(" + " + ".join(f"CASE WHEN contains({view}, {quote(t)}) THEN 1 ELSE 0 END" for t in terms) + ")"


def sql_any(view: str, terms) -> str:
    """SQL for whether any listed term occurs in ``view``."""
    return "(" + " OR ".join(f"contains({view}, {quote(t)})" for t in terms) + ")"


def sql_text(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), '')"


def sql_lower_join(cols, sep: str = " ") -> str:
    return "lower(" + f" || {quote(sep)} || ".join(sql_text(c) for c in cols) + ")"

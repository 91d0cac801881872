"""SQL text (DuckDB dialect) for the same arithmetic as ``exprs``.

The reference SQL of each query is written independently of the DataFrame code and run
by the tests on DuckDB over the same tables; these helpers keep its rounding identical.
"""

from __future__ import annotations


def r_sql(x: str, digits: int) -> str:
    """Round to ``digits`` decimals: nearer neighbour in doubles, exact ties to even."""
    p = f"{10 ** digits}.0"
    v = f"CAST(({x}) AS DOUBLE)"
    a = f"abs({v})"
    lo_units = f"floor({a} * {p})"
    lo = f"({lo_units} / {p})"
    hi = f"(ceil({a} * {p}) / {p})"
    mag = (f"(CASE WHEN {hi} - {a} < {a} - {lo} THEN {hi} "
           f"WHEN {hi} - {a} = {a} - {lo} AND CAST({lo_units} AS BIGINT) % 2 = 1 THEN {hi} "
           f"ELSE {lo} END)")
    return f"(CASE WHEN {v} < 0 THEN -{mag} ELSE {mag} END + 0.0)"


def r0_sql(x: str) -> str:
    return r_sql(x, 0)


def r1_sql(x: str) -> str:
    return r_sql(x, 1)


def r2_sql(x: str) -> str:
    return r_sql(x, 2)


def mean_tenths_sql(x: str) -> str:
    """Exact mean of one-decimal rates (sum of integer tenths divided once)."""
    return f"(CAST(sum(CAST(round(({x}) * 10) AS BIGINT)) AS DOUBLE) / NULLIF(10.0 * count({x}), 0))"


def pct_true_sql(flag: str) -> str:
    """true / non-null * 100 of a boolean; NULL when nothing is known."""
    return f"(CAST(count_if({flag}) AS DOUBLE) / NULLIF(count({flag}), 0) * 100.0)"


def week_start_sql(d: str) -> str:
    """The Sunday on or before a date (DuckDB numbers Sunday 0)."""
    return f"CAST({d} - CAST(dayofweek({d}) AS INTEGER) AS DATE)"


def band_sql(x: str, cuts) -> str:
    parts = " + ".join(f"(CASE WHEN {x} > {c} THEN 1 ELSE 0 END)" for c in cuts)
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE CAST({parts} AS INTEGER) END)"


def date_sql(t: str) -> str:
    """A leading yyyy-m-d or yyyy/m/d date; NULL for anything else or impossible dates."""
    pat = "'^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})'"
    parts = ", ".join(f"CAST(regexp_extract({t}, {pat}, {i}) AS INTEGER)" for i in (1, 2, 3))
    return f"(CASE WHEN regexp_matches({t}, {pat}) THEN try(make_date({parts})) END)"

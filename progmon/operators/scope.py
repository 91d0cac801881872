"""Dashboard scopes: which facts a result is computed over.

HELD is the held sessions of a year, region and session; ALL is every submission of the
year and region whatever its status, and ignores the session filter on purpose (coverage
and follow-up are about schools, not one session). An unset parameter means no filter, so
the predicate is simply left out of the plan. When facts are stored partitioned by
academic_year, the year predicate prunes whole partitions at the scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from progmon.operators.prepare import FACTS_CTE, HELD

DEFAULT_YEAR = "2025/2026"


@dataclass(frozen=True)
class Scope:
    """Filter parameters; ``None`` means all values (``year=None`` is every year)."""

    year: str | None = DEFAULT_YEAR
    region: str | None = None
    session: str | None = None

    @classmethod
    def all_years(cls, region: str | None = None, session: str | None = None) -> "Scope":
        return cls(year=None, region=region, session=session)


def _eq(column: str, value) -> Column:
    return F.col(column) == F.lit(value)


def all_condition(scope: Scope) -> Column:
    """Predicate of ALL: year and region only. A given filter drops NULLs of its column."""
    cond = F.lit(True)
    if scope.year is not None:
        cond = cond & _eq("academic_year", scope.year)
    if scope.region is not None:
        cond = cond & _eq("region", scope.region)
    return cond


def held_within_all(scope: Scope) -> Column:
    """Extra predicate that narrows ALL down to HELD (status, then the session filter)."""
    cond = F.col("held_status") == F.lit(HELD)
    if scope.session is not None:
        cond = cond & _eq("session_clean", scope.session)
    return cond


def held_condition(scope: Scope) -> Column:
    return all_condition(scope) & held_within_all(scope)


def raw_year_hint(scope: Scope) -> Column | None:
    """A predicate on the raw date text implied by the year filter, or None.

    A session in academic year 'Y/Y+1' is dated in calendar year Y or Y+1, and the date
    is read from the start of ``session_date_raw``, so the text starts with 'Y' or 'Y+1'.
    Unlike the derived year, this predicate reaches the Parquet scan (row groups whose
    text range excludes both prefixes are skipped); the exact year test still applies.
    """
    if scope.year is None:
        return None
    m = re.fullmatch(r"([0-9]{4})/([0-9]{4})", scope.year)
    if not m:
        return None
    raw = F.col("session_date_raw")
    return raw.startswith(m.group(1)) | raw.startswith(m.group(2))


def prefilter_reports(raw: DataFrame, scope: Scope) -> DataFrame:
    """Raw reports that can belong to the scope, by predicates Parquet can push down.

    Applied to the raw table before cleaning (the raw text columns are untouched there),
    the year prefixes and the exact region become PushedFilters of the scan. Only for
    results of this one scope: the earliest-date week column needs the whole input.
    """
    cond = raw_year_hint(scope)
    if scope.region is not None:
        same = F.col("region") == F.lit(scope.region)
        cond = same if cond is None else cond & same
    return raw if cond is None else raw.where(cond)


def all_scope(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """ALL: every submission of the scope's year and region, any status."""
    return facts.where(all_condition(scope))


def held_scope(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """HELD: held sessions of the scope's year, region and session."""
    return facts.where(held_condition(scope))


# DuckDB reference SQL for the default scope (academic year 2025/2026, no other filter).
HELD_SCOPE_SQL = f"""WITH {FACTS_CTE}
SELECT submission_id, school, region, academic_year, session_clean, session_date, participation_pct
FROM facts WHERE held_status = 'Held' AND academic_year = '{DEFAULT_YEAR}'"""

SUBMISSION_SCOPE_SQL = f"""WITH {FACTS_CTE}
SELECT submission_id, school, region, academic_year, held_status, session_date
FROM facts WHERE academic_year = '{DEFAULT_YEAR}'"""

"""The browsable submission records table, its search and paging."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from progmon.functions.exprs import band_index
from progmon.operators.ordering import sequence_number
from progmon.operators.regional import registry_coverage, scorecard_from_coverage
from progmon.operators.scope import Scope, held_scope
from progmon.functions.sqltext import band_sql
from progmon.operators.prepare import FACTS_CTE

RECORD_COLUMNS = ["submission_id", "school", "region", "district", "date", "session", "male_enr",
                  "fem_enr", "male_att", "fem_att", "attend_pct", "ht_present", "disability",
                  "term", "attend_band"]


def _yes_no(flag: str) -> Column:
    c = F.col(flag)
    return F.when(c, F.lit("Yes")).when(~c, F.lit("No"))


def submission_records(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """One display row per held session record, with an attendance band (cuts 50 and 75)."""
    return held_scope(facts, scope).select(
        "submission_id", "school", "region", "district",
        F.date_format("session_date", "yyyy-MM-dd").alias("date"),
        F.col("session_clean").alias("session"),
        F.col("male_enrolled").alias("male_enr"), F.col("female_enrolled").alias("fem_enr"),
        F.col("male_attended").alias("male_att"), F.col("female_attended").alias("fem_att"),
        F.col("participation_pct").alias("attend_pct"),
        _yes_no("headteacher_present").alias("ht_present"),
        F.coalesce(_yes_no("disability_included"), F.lit("N/A")).alias("disability"),
        "term",
        band_index("participation_pct", [50, 75]).alias("attend_band"))


@dataclass(frozen=True)
class Search:
    """Free text over all columns, per-column substrings and inclusive numeric ranges."""

    text: str | None = None
    contains: dict[str, str] = field(default_factory=dict)
    ranges: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)


def search_condition(df: DataFrame, search: Search) -> Column:
    """Case-insensitive (Unicode lower-casing) matching; a NULL value fails its filter."""
    cond = F.lit(True)
    if search.text is not None:
        needle = F.lit(search.text.lower())
        anywhere = F.lit(False)
        for name in df.columns:
            anywhere = anywhere | F.coalesce(
                F.lower(F.col(name).cast("string")).contains(needle), F.lit(False))
        cond = cond & anywhere
    for name, text in search.contains.items():
        cond = cond & F.coalesce(F.lower(F.col(name).cast("string")).contains(F.lit(text.lower())),
                                 F.lit(False))
    for name, (low, high) in search.ranges.items():
        c = F.col(name)
        part = c.isNotNull()
        if low is not None:
            part = part & (c >= F.lit(low))
        if high is not None:
            part = part & (c <= F.lit(high))
        cond = cond & F.coalesce(part, F.lit(False))
    return cond


def table_search(facts: DataFrame, scope: Scope = Scope(), search: Search = Search()) -> DataFrame:
    """Submission records that pass every given condition (all rows without conditions)."""
    records = submission_records(facts, scope)
    return records.where(search_condition(records, search))


# Paged reports: page size and the tie-break column after the sort column.
PAGED_REPORTS = {
    "regional_scorecard": (16, "region_order"),
    "submission_records": (15, "submission_id"),
}


def report_page(report: DataFrame, kind: str, sort_by: str, descending: bool = False,
                page: int = 1) -> DataFrame:
    """One sorted page of a report (NULLs last either way), with its 1-based position.

    The rows are numbered where they lie after a distributed sort, so late pages cost no more
    than the first and no task gathers the rows before a page. A page past the end is empty.
    """
    size, tie = PAGED_REPORTS[kind]
    if page < 1:
        raise ValueError("page numbers start at 1")
    key = F.col(sort_by).desc_nulls_last() if descending else F.col(sort_by).asc_nulls_last()
    # rows sharing a submission id are exact copies, so the tie-break makes the order total
    order = [key, F.col(tie).asc()]
    first = (page - 1) * size
    return sequence_number(report, order).where(F.col("position").between(first + 1, first + size))


def scorecard_page(facts: DataFrame, registry: DataFrame, scope: Scope = Scope(),
                   sort_by: str = "rank", descending: bool = False, page: int = 1) -> DataFrame:
    card = scorecard_from_coverage(registry_coverage(facts, registry, scope))
    return report_page(card, "regional_scorecard", sort_by, descending, page).drop("region_order")


def records_page(facts: DataFrame, scope: Scope = Scope(), sort_by: str = "attend_pct",
                 descending: bool = True, page: int = 1) -> DataFrame:
    return report_page(submission_records(facts, scope), "submission_records", sort_by, descending,
                       page)


# DuckDB reference SQL for the default scope (academic year 2025/2026, no other filter).
SUBMISSION_RECORDS_SQL = f"""WITH {FACTS_CTE},
held AS (SELECT * FROM facts WHERE academic_year = '2025/2026' AND held_status = 'Held')
SELECT submission_id, school, region, district, strftime(session_date, '%Y-%m-%d') AS date,
       session_clean AS session, male_enrolled AS male_enr, female_enrolled AS fem_enr,
       male_attended AS male_att, female_attended AS fem_att, participation_pct AS attend_pct,
       CASE WHEN headteacher_present THEN 'Yes' WHEN NOT headteacher_present THEN 'No' END AS ht_present,
       CASE WHEN disability_included THEN 'Yes' WHEN NOT disability_included THEN 'No' ELSE 'N/A' END AS disability,
       term, {band_sql('participation_pct', [50, 75])} AS attend_band
FROM held"""

_RECORD_TEXT = " OR ".join(
    f"contains(lower(CAST({c} AS VARCHAR)), 'school')" for c in RECORD_COLUMNS)

# Records mentioning 'school' anywhere, with a rate from 50 to 100 (the registered search).
TABLE_SEARCH_SQL = f"""SELECT submission_id, school, region, date, session, attend_pct
FROM ({SUBMISSION_RECORDS_SQL})
WHERE coalesce({_RECORD_TEXT}, FALSE) AND attend_pct BETWEEN 50 AND 100"""


# Page 1 of the records by attendance, highest first (the registered page).
REPORT_PAGE_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY attend_pct DESC NULLS LAST, submission_id) AS INTEGER) AS position, *
FROM ({SUBMISSION_RECORDS_SQL}) QUALIFY position <= 15"""

"""Report writers: headed CSV (NA for NULL) and tab-separated text, read back by schema.

Writers never overwrite: each export goes to a new folder named after the report (and the
run date where a report is stamped). Sorted reports are written from a global sort, so the
part files, taken in name order, keep the report order without funnelling through one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, FloatType, StringType, StructField, StructType,
)

from progmon.functions.exprs import num_text
from progmon.operators.prepare import FACTS_CTE

NA = "NA"
ROWS_PER_FILE = 200_000  # a file with line breaks inside fields is read back by one task


def _csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as TRUE/FALSE, dates as yyyy-MM-dd; everything else as Spark writes it."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
        elif isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, sep: str = ",", order=None, rows_per_file: int = ROWS_PER_FILE) -> str:
    out = _csv_ready(df)
    if order:
        out = out.orderBy(*order)
    (out.write.mode("errorifexists")
     .option("header", True).option("sep", sep).option("nullValue", NA)
     .option("quote", '"').option("escape", '"').option("maxRecordsPerFile", rows_per_file)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read an export back with its schema; TRUE/FALSE become booleans again."""
    text_schema = StructType([StructField(f.name, StringType() if isinstance(f.dataType, BooleanType)
                                          else f.dataType, True) for f in schema.fields])
    df = (spark.read.schema(text_schema)
          .option("header", True).option("sep", sep).option("nullValue", NA)
          .option("quote", '"').option("escape", '"').option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST")
          .csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = F.when(c == "TRUE", F.lit(True)).when(c == "FALSE", F.lit(False))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def stamped_name(report: str, run_date: date) -> str:
    return f"{report}_{run_date.strftime('%Y%m%d')}"


def export_filtered_reports(held: DataFrame, folder: str, run_date: date) -> str:
    """Every raw and derived column of HELD as a headed CSV named with the run date."""
    return write_csv(held, f"{folder.rstrip('/')}/{stamped_name('held_reports', run_date)}.csv")


def export_report_csv(report: DataFrame, folder: str, name: str, order) -> str:
    """A report (scorecard, school summary) as a headed CSV in report order."""
    return write_csv(report, f"{folder.rstrip('/')}/{name}.csv", order=order)


def _plain_numbers(df: DataFrame) -> DataFrame:
    """Doubles rendered without trailing zeros (80 not 80.0), NULL kept for the NA marker."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(c.isNotNull(), num_text(c, 10))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_tsv(table: DataFrame, folder: str, name: str, order=None) -> str:
    """Tab-separated text with a header; fields holding tabs or line breaks are quoted."""
    return write_csv(_plain_numbers(table), f"{folder.rstrip('/')}/{name}.tsv", sep="\t", order=order)


# DuckDB reference SQL of the exported rows (default scope, academic year 2025/2026).
EXPORT_FILTERED_REPORTS_SQL = f"""WITH {FACTS_CTE}
SELECT submission_id, school, region, session_date, session_clean, participation_pct, held_status
FROM facts WHERE held_status = 'Held' AND academic_year = '2025/2026'"""

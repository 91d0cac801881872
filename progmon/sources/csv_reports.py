"""Reading the form server's CSV exports into the typed raw reports table.

Exports are headed, comma-separated, double-quote quoted, with ``NA`` for missing values.
Each header may carry a fixed form prefix, and exports may carry extra columns. The header
line of every file is read first, as written, and checked. Files with the same header are
then read together with a declared all-text schema, and the groups are joined by column
name, so files may order their columns differently.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from progmon.operators.prepare import RAW_SCHEMA, blank_to_null


def _reader(spark: SparkSession, multi_line: bool):
    return (spark.read.option("header", True).option("sep", ",").option("quote", '"')
            .option("escape", '"').option("nullValue", "NA").option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST"))


def unprefixed_names(headers: list[str], prefix: str | None) -> list[str]:
    """Remove exactly one leading ``prefix`` from each header; fail on missing or colliding
    columns before anything is read or written."""
    names = [h[len(prefix):] if prefix and h.startswith(prefix) else h for h in headers]
    seen: dict[str, str] = {}
    for header, name in zip(headers, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {header!r} both become {name!r}")
        seen[name] = header
    missing = [c for c, _ in RAW_SCHEMA if c not in seen]
    if missing:
        raise ValueError(f"exports are missing required columns: {', '.join(missing)}")
    return names


def read_report_exports(spark: SparkSession, paths: list[str], prefix: str | None = None,
                        multi_line: bool = True) -> DataFrame:
    """Typed raw reports from CSV exports: the known columns with their types (a number
    that is not an integer becomes NULL), extra columns as text, NA and empty as NULL."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for (path,) in spark.read.format("binaryFile").load(paths).where("length > 0").select("path").orderBy("path").collect():
        line = spark.read.text(path).first()[0]
        groups.setdefault(tuple(next(csv.reader([line.removeprefix("\ufeff").rstrip("\r")]))), []).append(path)
    checked = [(unprefixed_names(list(headers), prefix), files) for headers, files in groups.items()]
    if not checked:
        raise ValueError("no export has a header")
    df = None
    for names, files in checked:
        text = StructType([StructField(f"c{i}", StringType(), True) for i in range(len(names))])
        part = _reader(spark, multi_line).schema(text).csv(files).toDF(*names)
        df = part if df is None else df.unionByName(part, allowMissingColumns=True)
    names, types = df.columns, dict(RAW_SCHEMA)
    typed = [F.col(n).try_cast(types[n]).alias(n) if types.get(n, "string") != "string" else F.col(n)
             for n in names]
    known = [c for c, _ in RAW_SCHEMA]
    extra = [n for n in names if n not in types]
    return blank_to_null(df.select(*typed)).select(*known, *extra)


def ingest_report_exports(spark: SparkSession, paths: list[str], target: str,
                          prefix: str | None = None) -> DataFrame:
    """Read the exports, store them as the raw reports table at ``target``, read it back."""
    read_report_exports(spark, paths, prefix).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)

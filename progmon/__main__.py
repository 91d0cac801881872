"""Command line: ``python -m progmon <command> --tables DIR ...``.

Commands:
  facts    clean the reports of DIR and store FACTS partitioned by academic year at --out
  refresh  store FACTS, then write every dashboard output of one scope under --out
"""

from __future__ import annotations

import argparse

from progmon.operators.scope import DEFAULT_YEAR, Scope
from progmon.plans import facts_store, refresh
from progmon.session import build_session
from progmon.sources import tables


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="progmon")
    parser.add_argument("command", choices=["facts", "refresh"])
    parser.add_argument("--tables", required=True, help="folder with the three Parquet tables")
    parser.add_argument("--out", required=True, help="new folder to write to")
    parser.add_argument("--year", default=DEFAULT_YEAR, help="academic year, or 'all'")
    parser.add_argument("--region")
    parser.add_argument("--session")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    raw = tables.session_reports(spark, args.tables)
    out = args.out.rstrip("/")
    if args.command == "facts":
        facts_store.build_session_facts(spark, raw, out)
        return
    stored = facts_store.build_session_facts(spark, raw, f"{out}/facts")
    scope = Scope(year=None if args.year == "all" else args.year, region=args.region,
                  session=args.session)
    summary = refresh.refresh_dashboard(spark, stored, tables.region_registry(spark, args.tables),
                                        tables.session_catalogue(spark, args.tables), scope,
                                        f"{out}/dashboard")
    summary.show(100, truncate=False)


if __name__ == "__main__":
    main()

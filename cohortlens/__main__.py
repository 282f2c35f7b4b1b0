"""Command line: run one analysis or one job over a data set.

    python -m cohortlens list
    python -m cohortlens run top_revenue_doctors --data /data/set1 [--out /reports/top] [--show 20]
    python -m cohortlens run inactive_users --database analytics --set as_of=2024-12-01 --set days=60
    python -m cohortlens job hospital --data /data/set1
    python -m cohortlens job database-reports --database analytics --set top_revenue_doctors.n=10
    python -m cohortlens job database-updates --database analytics --run 2024-12-01 --set bonus=1

Tables come from a folder (``--data``) or a catalog database (``--database``). Under ``spark-submit`` the cluster's session settings apply; ``run`` writes Parquet to ``--out``
when given (the folder must not exist yet), otherwise it prints the first ``--show`` rows.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import campaigns, data_quality, databases, hospital, inactivity, jobs, social
from cohortlens.sources import TableSet, load_table_set
from cohortlens.streaming import engagement

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "hospital": jobs.hospital_reports_job,
    "social-objective": jobs.social_objective_reports_job,
    "social-subjective": jobs.social_subjective_reports_job,
    "dashboards": jobs.dashboard_reports_job,
    "inactivity-risk": inactivity.inactivity_risk_job,
    "dangling-references": data_quality.dangling_references_job,
    "clean-hospital-tables": data_quality.clean_hospital_tables_job,
}
DATABASE_JOBS = ("database-reports", "database-updates")


def analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every analysis runnable by name: the ``<name>_from`` functions, the loader and streams."""
    found = {"load_table_set": load_table_set}
    for module in (hospital, social, campaigns):
        for attr in dir(module):
            if attr.endswith("_from"):
                found[attr[: -len("_from")]] = getattr(module, attr)
    found["streaming_current_likes"] = engagement.streaming_current_likes_from
    found["streaming_daily_engagement"] = engagement.streaming_daily_engagement_from
    found["streaming_hourly_engagement"] = engagement.streaming_hourly_engagement_from
    found["streaming_photo_engagement_counts"] = engagement.streaming_photo_engagement_counts_from
    return dict(sorted(found.items()))


def setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list analysis names")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("analysis")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20)
    job = sub.add_parser("job", help="run a job")
    job.add_argument("name", choices=sorted([*JOBS, *DATABASE_JOBS]))
    job.add_argument("--run", help="name of this run; database updates are applied once per name")
    job.add_argument("--into", help="database for the reports, if not that of the tables")
    for command in (run, job):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--data", help="folder holding <table>.parquet")
        source.add_argument("--database", help="catalog database holding the tables")
        command.add_argument("--set", type=setting, action="append", default=[], metavar="NAME=VALUE", help="set a parameter of the analyses")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(analyses()))
        return 0
    settings = dict(args.set)
    if args.command == "job" and (args.name in DATABASE_JOBS) != bool(args.database):
        parser.error(f"{args.name} needs {'--database' if args.name in DATABASE_JOBS else '--data'}")
    if args.command == "job" and settings and args.name not in DATABASE_JOBS:
        parser.error(f"{args.name} has no parameters")
    if args.command == "run" and args.analysis not in analyses():
        parser.error(f"unknown analysis {args.analysis!r}; see 'list'")
    spark = SparkSession.builder.appName(f"cohortlens {args.command}").getOrCreate()
    try:
        result = _result(spark, args, settings)
    except ValueError as exc:
        parser.error(str(exc))
    if args.command == "run" and args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show if args.command == "run" else 1_000, truncate=False)
    return 0


def _result(spark: SparkSession, args: argparse.Namespace, settings: dict[str, str]) -> DataFrame:
    if args.command == "job":
        if args.name == "database-reports":
            return databases.database_reports_job(spark, args.database, settings, args.into)
        if args.name == "database-updates":
            return databases.database_updates_job(spark, args.database, args.run, settings)
        return JOBS[args.name](spark, args.data)
    if args.data and not settings:
        return analyses()[args.analysis](spark, args.data)
    databases.check_settings((args.analysis,), settings)
    return databases.run_analysis(TableSet(spark, args.data, database=args.database), args.analysis, settings)


if __name__ == "__main__":
    sys.exit(main())

"""Command line for the batch jobs: ``python -m tidemark.cli <job> ...``.

Every job prints a usage message and exits with status 2 when arguments are
missing.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F


def _lines(spark, path: str, fmt: str):
    from tidemark.sources.files import read_text_lines

    return read_text_lines(spark, path) if fmt == "text" else spark.read.parquet(path).select("value")


def build_parser() -> argparse.ArgumentParser:
    """Argument parser with one sub-command per batch job."""
    parser = argparse.ArgumentParser(prog="tidemark.cli", description="tidemark batch jobs")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("text-to-parquet", help="copy text lines to a new Parquet folder")
    p.add_argument("input"), p.add_argument("output"), p.add_argument("--format", default="text", choices=["text", "parquet"])

    p = sub.add_parser("word-count", help="write (word,count) lines to a new folder")
    p.add_argument("input"), p.add_argument("output"), p.add_argument("--format", default="text", choices=["text", "parquet"])

    p = sub.add_parser("append-parquet", help="append lines to a Parquet folder several times")
    p.add_argument("input"), p.add_argument("output"), p.add_argument("--times", type=int, default=10)
    p.add_argument("--format", default="text", choices=["text", "parquet"])

    p = sub.add_parser("rebalance", help="report partitions and rows before and after repartitioning")
    p.add_argument("input"), p.add_argument("--partitions", type=int, default=30)
    p.add_argument("--format", default="text", choices=["text", "parquet"])

    p = sub.add_parser("overwrite-table", help="overwrite a catalog table from SQL, columns by position")
    p.add_argument("target_table"), p.add_argument("--sql", default="select * from employee")
    p.add_argument("--tables", required=True, help="folder holding employee.parquet")

    p = sub.add_parser("pattern-audit", help="decoded records of topics whose whole name matches a pattern")
    p.add_argument("pattern"), p.add_argument("records"), p.add_argument("output")

    p = sub.add_parser("reset-cursor", help="move a group's cursor on one partition to offset + 1")
    p.add_argument("group"), p.add_argument("topic"), p.add_argument("partition", type=int), p.add_argument("offset", type=int)
    p.add_argument("--commits", required=True, help="cursor commit log (Parquet)")
    p.add_argument("--log", required=True, help="append-only folder receiving the new cursor row")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one batch job from the command line; returns the exit status."""
    args = build_parser().parse_args(argv)
    from tidemark.session import build_session

    spark = build_session(f"tidemark-{args.job}")
    if args.job == "text-to-parquet":
        from tidemark.operators.tables import write_new_parquet

        write_new_parquet(_lines(spark, args.input, args.format), args.output)
    elif args.job == "word-count":
        from tidemark.plans.text import word_count_text

        word_count_text(spark, _lines(spark, args.input, args.format), args.output)
    elif args.job == "append-parquet":
        from tidemark.operators.tables import append_parquet

        append_parquet(_lines(spark, args.input, args.format), args.output, args.times)
    elif args.job == "rebalance":
        from tidemark.operators.tables import rebalance_report

        rebalance_report(spark, _lines(spark, args.input, args.format), args.partitions).show()
    elif args.job == "overwrite-table":
        from tidemark.plans.catalog import employee_overwrite

        employee_overwrite(spark, args.tables, args.target_table, args.sql)
    elif args.job == "pattern-audit":
        from tidemark.plans.consumers import decoded
        from tidemark.sources.records import distinct_records, read_records, topic_matches

        recs = read_records(spark, args.records).where(topic_matches(args.pattern))
        decoded(distinct_records(recs)).write.mode("errorifexists").parquet(args.output)
    elif args.job == "reset-cursor":
        from tidemark.operators.offsets import reset_cursor_row

        commits = spark.read.parquet(args.commits)
        reset_cursor_row(spark, commits, args.group, args.topic, args.partition, args.offset).write.mode(
            "append"
        ).parquet(args.log)
        from tidemark.sources.cursors import current_cursors

        current_cursors(commits.unionByName(spark.read.parquet(args.log))).where(
            F.col("group_id") == args.group
        ).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

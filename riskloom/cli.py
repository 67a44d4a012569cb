"""Command-line interface for data loads, studies and named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.catalog import discover_queries, accepts_parameter
from riskloom.jobs.credit_study import run_credit_study
from riskloom.jobs.delivery_load import LOAD_MODES, load_delivery
from riskloom.jobs.fraud_study import run_fraud_study
from riskloom.jobs.loading import Target
from riskloom.operators.credit import RISK_FACTORS
from riskloom.session import build_session
from riskloom.sources.database import Connection, Database
from riskloom.sources.scratch import write_and_read
from riskloom.sources.warehouse import Warehouse


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = discover_queries()[args.query]
    if not args.output:
        return query(spark, args.data_dir)
    query_kwargs = (
        {"output_dir": args.output} if accepts_parameter(query, "output_dir") else {}
    )
    return write_and_read(
        query(spark, args.data_dir, **query_kwargs), f"{args.output}/result"
    )


def _create_target(spark: SparkSession, args: argparse.Namespace) -> Target:
    if args.warehouse:
        return Warehouse(spark, args.warehouse)
    connection = Connection.from_environment()
    if connection is None:
        raise SystemExit("--database needs RISKLOOM_DB_URL")
    return Database(spark, connection)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_delivery(
        args.delivery,
        _create_target(spark, args),
        args.mode,
        report_dir=args.report_dir,
    )


def _run_fraud_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_fraud_study(spark, args.csv, args.report_dir)


def _run_credit_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_credit_study(
        spark,
        args.csv,
        args.report_dir,
        date_columns=args.dates,
        numeric_columns=args.numbers,
        segment=args.segment,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser("list", help="list the named queries")

    run = subparsers.add_parser(
        "run", help="run a named query over a folder of source tables"
    )
    run.add_argument("query", choices=sorted(discover_queries()), metavar="query")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="a new folder for the result and all the query stores"
    )
    run.set_defaults(job=_run_query)

    load = subparsers.add_parser("load", help="load a folder of CSV files")
    load.add_argument("delivery")
    target_group = load.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--warehouse", metavar="FOLDER", help="load into Parquet tables"
    )
    target_group.add_argument(
        "--database", action="store_true", help="load into RISKLOOM_DB_URL"
    )
    load.add_argument("--mode", choices=LOAD_MODES, default="refresh")
    load.add_argument(
        "--report-dir", help="a new folder for the value ranges and the quarantine"
    )
    load.set_defaults(job=_load)

    fraud = subparsers.add_parser("fraud-study", help="study a transaction CSV")
    fraud.set_defaults(job=_run_fraud_study)
    credit = subparsers.add_parser("credit-study", help="study an application CSV")
    credit.add_argument(
        "--dates", nargs="*", default=["application_date"], metavar="COLUMN"
    )
    credit.add_argument("--numbers", nargs="*", default=RISK_FACTORS, metavar="COLUMN")
    credit.add_argument("--segment", default="loan_purpose", metavar="COLUMN")
    credit.set_defaults(job=_run_credit_study)
    for study in (fraud, credit):
        study.add_argument("csv")
        study.add_argument("report_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig()
    logging.getLogger("riskloom").setLevel(logging.INFO)
    args.job(build_session(args.master), args).show(args.show, truncate=False)
    return 0

"""The command line: list the jobs, run one, ask in SQL, publish reports or follow a stream."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from opsmart.jobs import Job, all_jobs, writes_output
from opsmart.plans.publishing import REPORTS_BY_BUSINESS, publish_reports
from opsmart.session import cluster_session, local_session
from opsmart.sources.lake import Lake
from opsmart.streaming.completions import follow_report_changes
from opsmart.streaming.feeds import Inbox
from opsmart.streaming.purchases import follow_purchases, export_sales
from opsmart.streaming.ratings import follow_feedback
from opsmart.streaming.stock import follow_deliveries

STREAMS = {
    "feedback": follow_feedback,
    "deliveries": follow_deliveries,
    "report-changes": follow_report_changes,
    "purchases": follow_purchases,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("opsmart").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    read_opts = argparse.ArgumentParser(add_help=False)
    read_opts.add_argument(
        "--lake", required=True, help="folder that holds <table>.parquet"
    )
    read_opts.add_argument(
        "--after",
        action="append",
        default=[],
        metavar="OUTPUT",
        help="lay an earlier job's output over it",
    )
    read_opts.add_argument(
        "--cores", type=int, help="run on this machine alone, with so many cores"
    )
    save_opts = argparse.ArgumentParser(add_help=False)
    save_opts.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result there, and show no preview",
    )
    save_opts.add_argument(
        "--format", choices=("parquet", "orc", "csv", "json"), default="parquet"
    )

    parser = argparse.ArgumentParser(prog="opsmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", parents=[read_opts, save_opts], help="run one job")
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument(
        "--output",
        help="folder for the tables that the job stores; a rerun resumes there",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run.set_defaults(command=_run)

    sql = commands.add_parser(
        "sql",
        parents=[read_opts, save_opts],
        help="query the tables and entities in Spark SQL",
    )
    sql.add_argument("statement")
    sql.set_defaults(command=_run_sql)

    publish = commands.add_parser(
        "publish", parents=[read_opts], help="store the reports of businesses"
    )
    publish.add_argument(
        "--business",
        action="append",
        choices=REPORTS_BY_BUSINESS,
        help="default: all six",
    )
    publish.add_argument("--output", required=True)
    publish.set_defaults(command=_publish)

    follow = commands.add_parser(
        "follow", parents=[read_opts], help="keep a table current from a stream"
    )
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    follow.add_argument("--output", required=True)
    follow.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop once the inbox is applied",
    )
    follow.add_argument(
        "--state-partitions",
        type=int,
        help="of a new stream; default: the shuffle partitions",
    )
    follow.set_defaults(command=_run_stream)

    hand_over = commands.add_parser(
        "hand-over", parents=[read_opts], help="make streamed sales usable with --after"
    )
    hand_over.add_argument(
        "--stream", required=True, help="the --output of 'follow purchases'"
    )
    hand_over.add_argument("--output", required=True)
    hand_over.set_defaults(command=_run_handover)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:42}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    parameters = dict(_parse_parameter(job, setting) for setting in arguments.set)
    if writes_output(job) != bool(arguments.output):
        raise SystemExit(
            f"{arguments.job} {'needs' if writes_output(job) else 'takes no'} --output."
        )
    if arguments.output:
        parameters["output"] = arguments.output
    lake = _open_lake(arguments)
    _save_or_show(job(lake.spark, lake, **parameters), arguments)


def _run_sql(arguments: argparse.Namespace) -> None:
    lake = _open_lake(arguments)
    lake.create_views()
    _save_or_show(lake.spark.sql(arguments.statement), arguments)


def _save_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result.write.format(arguments.format).option("header", True).save(
            arguments.save
        )
    else:
        result.show(truncate=60)


def _publish(arguments: argparse.Namespace) -> None:
    lake = _open_lake(arguments)
    manifest = publish_reports(
        lake.spark,
        lake,
        arguments.output,
        businesses=arguments.business or REPORTS_BY_BUSINESS,
    )
    manifest.orderBy("report").show(manifest.count(), truncate=False)


def _run_stream(arguments: argparse.Namespace) -> None:
    lake = _open_lake(arguments)
    start_stream = STREAMS[arguments.stream]
    # When given a path instead of a Lake, the stream refreshes its master data file listing every micro-batch.
    source = lake if arguments.after else arguments.lake
    inbox = Inbox(arguments.inbox, state_partitions=arguments.state_partitions)
    start_stream(
        lake.spark, source, inbox, arguments.output, arguments.interval
    ).awaitTermination()


def _run_handover(arguments: argparse.Namespace) -> None:
    lake = _open_lake(arguments)
    export_sales(lake.spark, lake, arguments.stream, arguments.output)


def _open_lake(arguments: argparse.Namespace) -> Lake:
    if arguments.cores:
        spark = local_session(arguments.cores)
    else:
        spark = SparkSession.getActiveSession() or cluster_session()
    return reduce(Lake.after, arguments.after, Lake(spark, arguments.lake))


def _parse_parameter(job: Job, setting: str) -> tuple[str, object]:
    name, _, text = setting.partition("=")
    params = {
        key: param
        for key, param in inspect.signature(job).parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }
    if name not in params:
        raise SystemExit(
            f"Unknown parameter '{name}'; this job has: {', '.join(params) or 'none'}."
        )
    try:
        return name, _convert(text, params[name].annotation)
    except (ValueError, ArithmeticError):
        raise SystemExit(f"'{text}' is no valid value for '{name}'.") from None


def _convert(text: str, annotation: type) -> object:
    """Convert a string to the annotated type. Lists are comma-separated; an empty optional value is None."""
    if isinstance(annotation, UnionType):
        return _convert(text, get_args(annotation)[0]) if text else None
    if type_args := get_args(annotation):
        return [_convert(item, type_args[0]) for item in text.split(",")]
    return date.fromisoformat(text) if annotation is date else annotation(text)

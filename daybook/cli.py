"""Daily batch processing of sales. Arguments may come from a file, one on each line: @job.args"""

import logging
import pkgutil
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daybook.channels import DROPS, ORDERS
from daybook.days import date_range, collect_distinct_dates, parse_run_date
from daybook.operators.gate import MAX_REJECT_PCT, QualityGate
from daybook.operators.screening import DuplicatePolicy
from daybook.plans.daily import (
    DailyJob,
    QualityGateError,
    MissingInputError,
    StageNotReadyError,
)
from daybook.plans.journal import STAGES, Journal
from daybook.plans.reconcile import reconcile
from daybook.runtime import persisted
from daybook.session import build_session
from daybook.sources.feeds import DatabaseFeed, Feed, InboxFeed
from daybook.sources.jdbc import Database
from daybook.storage.exports import export_csv
from daybook.storage.lake import Lake
from daybook.warehouse.compaction import compact, compact_table
from daybook.warehouse.tables import Warehouse

# Exit codes. 1 is an unhandled exception, which is worth retrying; 2 is a usage error.
OK = 0
WRONG_CALL = 2
GATE_FAILED = 3
NOT_READY = 4
STAGES_DISAGREE = 5
INPUT_ABSENT = 6

Command = Callable[[SparkSession, Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Arguments are validated before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        _validate_options(options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        return options.command(build_session(f"daybook {options.name}"), options)
    except QualityGateError as error:
        return _fail(GATE_FAILED, error)
    except StageNotReadyError as error:
        return _fail(NOT_READY, error)
    except MissingInputError as error:
        return _fail(INPUT_ABSENT, error)


def _validate_options(options: Namespace) -> None:
    """Raise ``ValueError`` for options that parse but are out of range or incompatible."""
    dates = _dates(options) if "first" in options else []
    if "max_reject_pct" in options:
        QualityGate(options.max_reject_pct)
        if options.jdbc_url and len(dates) > 1:
            raise ValueError(
                "a database has no past states, so --jdbc-url goes with one date only"
            )
    if options.command is _compact and bool(options.zone) != bool(options.lake):
        raise ValueError("--zone and --lake go together")


def _run(spark: SparkSession, options: Namespace) -> int:
    _build_job(spark, options).run(options.date, resume=options.resume)
    return OK


def _stage(spark: SparkSession, options: Namespace) -> int:
    _build_job(spark, options).run_stage(options.stage, options.date)
    return OK


def _backfill(spark: SparkSession, options: Namespace) -> int:
    report = _build_job(spark, options).run_dates(
        _dates(options), resume=options.resume
    )
    exit_code = _fail(INPUT_ABSENT, MissingInputError(report)) if report.absent else OK
    return _fail(GATE_FAILED, QualityGateError(report)) if report.blocked else exit_code


def _status(spark: SparkSession, options: Namespace) -> int:
    for entry in Journal(Lake(spark, options.lake), _dates(options)).entries():
        print(entry)
    return OK


def _reconcile(spark: SparkSession, options: Namespace) -> int:
    report = reconcile(
        Lake(spark, options.lake), _open_warehouse(spark, options), _dates(options)
    )
    with persisted(report):
        _output_result(report.orderBy("run_date"), options)
        mismatched_dates = collect_distinct_dates(report.filter("NOT agree"))
    if mismatched_dates:
        return _fail(
            STAGES_DISAGREE,
            f"the stages disagree on {', '.join(map(str, mismatched_dates))}",
        )
    return OK


def _export(spark: SparkSession, options: Namespace) -> int:
    zones = Lake(spark, options.lake).zones
    if options.zone not in zones:
        return _fail(WRONG_CALL, f"the zone must be one of {', '.join(zones)}")
    export_csv(zones[options.zone], _dates(options), options.to)
    return OK


def _sql(spark: SparkSession, options: Namespace) -> int:
    return _output_result(
        _open_warehouse(spark, options).sql(options.query, as_of=options.as_of), options
    )


def _compact(spark: SparkSession, options: Namespace) -> int:
    if options.table:
        return _output_result(
            compact_table(
                spark, _open_warehouse(spark, options).name_of(options.table)
            ),
            options,
        )
    zones = Lake(spark, options.lake).zones
    if options.zone not in zones:
        return _fail(WRONG_CALL, f"the zone must be one of {', '.join(zones)}")
    return _output_result(compact(zones[options.zone]), options)


def _query(spark: SparkSession, options: Namespace) -> int:
    return _output_result(options.function(spark, options.data_dir), options)


def _build_job(spark: SparkSession, options: Namespace) -> DailyJob:
    inboxes = {ORDERS: options.order_inbox, DROPS: options.drop_inbox}
    feeds: list[Feed] = [
        InboxFeed(channel, inbox) for channel, inbox in inboxes.items() if inbox
    ]
    if options.jdbc_url:
        feeds.append(
            DatabaseFeed(
                Database(options.jdbc_url, options.jdbc_properties), options.jdbc_table
            )
        )
    gate = QualityGate(options.max_reject_pct, DuplicatePolicy(options.duplicates))
    lake = Lake(spark, options.lake)
    warehouse = _open_warehouse(spark, options)
    return DailyJob(lake, warehouse, feeds, gate, allow_absent=options.allow_absent)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.database, options.warehouse)


def _dates(options: Namespace) -> list[date]:
    return date_range(options.first, options.last or options.first)


def _output_result(result: DataFrame, options: Namespace) -> int:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    return OK


def _fail(exit_code: int, reason: object) -> int:
    print(f"daybook: {reason}", file=sys.stderr)
    return exit_code


def _parse_date_arg(text: str) -> date:
    try:
        return parse_run_date(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _read_properties(path: str) -> dict[str, str]:
    """Read ``key=value`` properties from a file, which keeps passwords off the command line."""
    pairs = (
        line.partition("=")
        for line in Path(path).read_text().splitlines()
        if line[:1] != "#"
    )
    return {key.strip(): value.strip() for key, separator, value in pairs if separator}


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"daybook.{name}")
    except (AttributeError, ImportError) as error:
        raise ArgumentTypeError(f"there is no query {name}") from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="daybook", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(
        name: str, command: Command, help_text: str, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for add_group in option_groups:
            add_group(subparser)
        return subparser

    run = add_command("run", _run, "run all stages of one date", _add_job_options)
    run.add_argument("date", type=_parse_date_arg)
    backfill = add_command(
        "backfill",
        _backfill,
        "run a range of dates",
        _add_date_range_options,
        _add_job_options,
    )
    for resumable in (run, backfill):
        resumable.add_argument(
            "--resume", action="store_true", help="skip the stages that are complete"
        )

    stage = add_command("stage", _stage, "run one stage of one date", _add_job_options)
    stage.add_argument("stage", choices=STAGES)
    stage.add_argument("date", type=_parse_date_arg)

    add_command(
        "status",
        _status,
        "show each stage's state and summary",
        _add_date_range_options,
        _add_lake_options,
    )
    add_command(
        "reconcile",
        _reconcile,
        "account for every landed row",
        *(
            _add_date_range_options,
            _add_lake_options,
            _add_warehouse_options,
            _add_output_options,
        ),
    )

    export = add_command(
        "export",
        _export,
        "copy a zone of the lake to CSV files",
        _add_date_range_options,
        _add_lake_options,
    )
    export.add_argument(
        "--zone", required=True, help="such as quarantine/csv or rollups/top_products"
    )
    export.add_argument(
        "--to", required=True, metavar="FOLDER", help="where the dated folders go"
    )

    sql = add_command(
        "sql",
        _sql,
        "query the warehouse tables",
        _add_warehouse_options,
        _add_output_options,
    )
    sql.add_argument("query")
    sql.add_argument(
        "--as-of",
        type=_parse_date_arg,
        default=date.today(),
        help="the value of :as_of",
    )

    compaction = add_command(
        "compact",
        _compact,
        "merge small files",
        _add_warehouse_options,
        _add_output_options,
    )
    target_group = compaction.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--table", help="a table of the warehouse, such as sales_by_region"
    )
    target_group.add_argument("--zone", help="a zone of the lake, such as fact")
    compaction.add_argument("--lake", metavar="FOLDER", help="the lake of that zone")

    query = add_command(
        "query", _query, "run a report, check or model", _add_output_options
    )
    query.add_argument(
        "function", type=_resolve_query, help="such as reports.revenue.sales_cube"
    )
    query.add_argument("data_dir", help="a data folder, or the root of a lake")
    return parser


def _add_date_range_options(parser: ArgumentParser) -> None:
    parser.add_argument("first", type=_parse_date_arg)
    parser.add_argument(
        "last", type=_parse_date_arg, nargs="?", help="by default the first date"
    )


def _add_lake_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake",
        required=True,
        metavar="FOLDER",
        help="where the stages keep their output",
    )


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", default="sales", help="the warehouse's name in the catalog"
    )
    parser.add_argument(
        "--warehouse", metavar="FOLDER", help="its location; needed without a metastore"
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )


def _add_job_options(parser: ArgumentParser) -> None:
    _add_lake_options(parser)
    _add_warehouse_options(parser)
    order_source_group = parser.add_mutually_exclusive_group()
    order_source_group.add_argument(
        "--order-inbox",
        metavar="FOLDER",
        help="exported order files, in FOLDER/<date>/",
    )
    order_source_group.add_argument(
        "--jdbc-url", help="the operational database to import the orders from"
    )
    parser.add_argument("--jdbc-table", default="raw_sales")
    parser.add_argument(
        "--jdbc-properties", type=_read_properties, default={}, metavar="FILE"
    )
    parser.add_argument(
        "--drop-inbox", metavar="FOLDER", help="delivered CSV files, in FOLDER/<date>/"
    )
    parser.add_argument(
        "--allow-absent",
        action="store_true",
        help="take absent input for a day without sales",
    )
    parser.add_argument("--max-reject-pct", type=float, default=MAX_REJECT_PCT)
    policies = [policy.value for policy in DuplicatePolicy]
    parser.add_argument(
        "--duplicates", choices=policies, default=DuplicatePolicy.ONE_PER_KEY.value
    )

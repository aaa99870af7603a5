"""Store and chart the daily firewall reports, ingest delivered logs, or run a registered job."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from portcullis import settings
from portcullis.plans.backfill import backfill_report, rebuild_range
from portcullis.plans.dispatch import REPORT_NAMES, load_report
from portcullis.plans.ingestion import ingest_lines
from portcullis.plans.reports import RATE_LIMIT_RESULTS, bot_peak_trend
from portcullis.queries.registry import jobs_by_name
from portcullis.session import build_session
from portcullis.sources.deliveries import read_delivered_files
from portcullis.sources.logs import LOG_FORMATS, LogSource, Sources, sources_in
from portcullis.sources.results import ResultStore
from portcullis.sources.snapshots import SnapshotStore

_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("portcullis").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _load(options: argparse.Namespace) -> None:
    num_rows = load_report(
        build_session(),
        _sources(options),
        options.out_dir,
        options.report,
        options.site,
        options.day,
        options.force,
    )
    print(
        "finished already; --force recomputes"
        if num_rows is None
        else f"stored {num_rows} rows"
    )


def _backfill(options: argparse.Namespace) -> None:
    args = (
        _sources(options),
        options.out_dir,
        options.first,
        options.last,
        options.force,
    )
    _print_outcomes(backfill_report(build_session(), *args))


def _rebuild(options: argparse.Namespace) -> None:
    args = (_sources(options), options.out_dir, options.first, options.last)
    _print_outcomes(rebuild_range(build_session(), *args))


def _print_outcomes(outcomes: DataFrame) -> None:
    for outcome, count in sorted(outcomes.groupBy("outcome").count().collect()):
        print(f"{outcome}: {count} results")


def _trend(options: argparse.Namespace) -> None:
    series = bot_peak_trend(
        ResultStore(build_session(), options.out_dir), [options.site]
    ).collect()
    if not series:
        raise FileNotFoundError(
            f"{options.out_dir} holds no rate-limit report of {options.site}"
        )
    for point in series:
        print(f"{point.day} {point.peak:>8} {'#' * round(point.scaled)}".rstrip())


def _adopt(options: argparse.Namespace) -> None:
    store = ResultStore(build_session(), options.out_dir)
    for result in RATE_LIMIT_RESULTS:
        print(
            f"{result.name}: adopted {len(store.adopt(result, settings.SITES))} files"
        )


def _ingest(options: argparse.Namespace) -> None:
    stored_df = ingest_lines(
        read_delivered_files(build_session(), options.folder), options.out_dir
    )
    print(
        f"the delivered days hold {stored_df.count()} records in {options.out_dir}/raw"
    )


def _run(options: argparse.Namespace) -> None:
    job = jobs_by_name()[options.job]
    job_params = inspect.signature(job).parameters
    if options.force and "force" not in job_params:
        raise ValueError(f"{options.job} does not take --force")
    kwargs = {
        name: getattr(options, name)
        for name in ("out_dir", "force")
        if name in job_params
    }
    spark = build_session()
    result_df = job(spark, options.data_dir, **kwargs)
    if options.preview_only:
        result_df.show(_PREVIEW_ROWS)
        return
    snapshot_store = SnapshotStore(spark, f"{options.out_dir}/answers/{options.job}")
    snapshot_store.store(result_df).show(_PREVIEW_ROWS)
    print(f"all rows are in {snapshot_store.latest_path()}")


def _list(_: argparse.Namespace) -> None:
    for name, job in jobs_by_name().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _sources(options: argparse.Namespace) -> Sources:
    if options.data_dir:
        return sources_in(options.data_dir)
    return {
        site: LogSource(location, log_format)
        for site, log_format, location in options.log
    }


def _parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--out-dir", required=True, help="the folder of stored results and tables"
    )

    logs = argparse.ArgumentParser(add_help=False)
    source_group = logs.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="a folder that holds the sites' logs as Parquet tables"
    )
    source_group.add_argument(
        "--log",
        nargs=3,
        action="append",
        metavar=("SITE", "FORMAT", "LOCATION"),
        help=f"one site's log; the format is one of {', '.join(LOG_FORMATS)}",
    )

    force = argparse.ArgumentParser(add_help=False)
    force.add_argument(
        "--force", action="store_true", help="recompute finished results"
    )

    date_range = argparse.ArgumentParser(add_help=False)
    date_range.add_argument("first", type=dt.date.fromisoformat)
    date_range.add_argument("last", type=dt.date.fromisoformat)

    parser = argparse.ArgumentParser(prog="portcullis", description=__doc__)
    commands = parser.add_subparsers(required=True)

    load = commands.add_parser(
        "load", parents=[logs, output, force], help="store one day's report"
    )
    load.add_argument("report", choices=REPORT_NAMES)
    load.add_argument("--site", help=f"default: {settings.DEFAULT_SITE}")
    load.add_argument("--day", help="yyyy-MM-dd; default: yesterday in UTC")
    load.set_defaults(command=_load)

    backfill = commands.add_parser(
        "backfill",
        parents=[date_range, logs, output, force],
        help="store the missing rate-limit results of many days",
    )
    backfill.set_defaults(command=_backfill)

    rebuild = commands.add_parser(
        "rebuild",
        parents=[date_range, logs, output],
        help="redo the enriched log and both reports of many days",
    )
    rebuild.set_defaults(command=_rebuild)

    trend = commands.add_parser(
        "trend", parents=[output], help="chart the fastest bot's peaks"
    )
    trend.add_argument("--site", default=settings.DEFAULT_SITE, type=str.upper)
    trend.set_defaults(command=_trend)

    adopt = commands.add_parser(
        "adopt",
        parents=[output],
        help="take over rate-limit results that another tool stored",
    )
    adopt.set_defaults(command=_adopt)

    ingest = commands.add_parser(
        "ingest", parents=[output], help="load delivered JSON log files"
    )
    ingest.add_argument("folder", help="holds the files, at site/yyyy/MM/dd/name")
    ingest.set_defaults(command=_ingest)

    run = commands.add_parser(
        "run", parents=[output, force], help="run a ready-made job"
    )
    run.add_argument("job", choices=jobs_by_name(), metavar="JOB")
    run.add_argument("--data-dir", required=True, help="the folder of input tables")
    run.add_argument(
        "--preview-only", action="store_true", help="keep no copy of the answer"
    )
    run.set_defaults(command=_run)

    commands.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list
    )
    return parser

"""Clean patent feeds, analyse them and keep the results current."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from grantmill.catalog import QUERIES
from grantmill.cleaning.views import clean_tables
from grantmill.errors import (
    MalformedFileError,
    MissingColumnError,
    MissingInputError,
    StageError,
)
from grantmill.plans import audit, stages
from grantmill.plans.deliveries import AppendOnlyPatents, MergedPatents, PatentsByYear
from grantmill.plans.refresh import STAGE_OUTPUTS, Refresh
from grantmill.reports import publication, text
from grantmill.reports.dashboard import Dashboard
from grantmill.schemas import FEED_SCHEMAS, SUMMARY_TABLE
from grantmill.session import run_concurrently, start_session
from grantmill.sources.delimited import TSV, Dialect, read_with_line_numbers
from grantmill.sources.feeds import read_feed, stream_feed
from grantmill.sources.files import read_text
from grantmill.sources.scratch import Scratch
from grantmill.sources.warehouse import Warehouse
from grantmill.streaming import counts, tables

log = logging.getLogger("grantmill")

_MAX_DISPLAY_ROWS = 200

_WRITE_POLICIES = {
    "append": AppendOnlyPatents,
    "merge": MergedPatents,
    "by-year": PatentsByYear,
}

_PANELS = {
    "charts": Dashboard.charts,
    "overview": Dashboard.overview,
    "crossover": Dashboard.crossover,
    "technology-pie": Dashboard.technology_pie,
    "technology-trends": Dashboard.technology_trends,
    "specialisation": Dashboard.specialisation,
}

# Each streaming job and the feeds that it follows.
_STREAMS = {
    "classifications": (tables.ClassificationLog, ["cpc_feed"]),
    "patents": (
        tables.AssembledPatents,
        ["patent_feed", "abstract_feed", "application_feed"],
    ),
    "patent-versions": (tables.LatestPatents, ["patent_updates"]),
    "inventors": (tables.InventorRegistry, ["inventor_feed"]),
    "yearly-trends": (counts.YearlyCounts, ["patent_feed"]),
    "technology-share": (counts.TechnologyCounts, ["cpc_feed"]),
    "country-race": (counts.RaceCounts, ["patent_feed"]),
}


def _build_dialect(args: argparse.Namespace) -> Dialect:
    formats = tuple(args.date_format or TSV.date_formats)
    return replace(TSV, null_tokens=tuple(args.null_token), date_formats=formats)


def _open_results(spark: SparkSession, folder: str) -> Warehouse:
    """The latest edition of a published store, or else the warehouse in the folder."""
    if publication.is_published(spark, folder):
        return publication.open_latest_version(spark, folder)
    return Warehouse(spark, folder)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Go from raw tab-separated feeds to clean tables, results, exports and reports."""
    warehouse = Warehouse(spark, args.out, args.clean_compression)
    job = Refresh(warehouse, args.raw, _build_dialect(args))
    progress = (
        job.resume() if args.resume else job.run(args.stage or list(STAGE_OUTPUTS))
    )
    if "reporting" in progress.finished:
        print(read_text(spark, warehouse.path("reports", "brief.txt")))
    if args.database:
        warehouse.publish(args.database)
    return audit.inventory(warehouse)


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn raw tab-separated feeds into clean CSV data sets, as far as the delivery goes."""
    warehouse = Warehouse(spark, args.out, args.clean_compression)
    return audit.cleaning_audit(
        warehouse, stages.clean(warehouse, args.raw, _build_dialect(args))
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the results and totals to a small store that serves dashboard, report and sql alone."""
    edition = publication.publish_results(
        spark, Warehouse(spark, args.out).table, args.store
    )
    stages.report(edition)
    return audit.result_audit(edition)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store raw tab-separated feeds as Parquet feeds in OUT/landed, without cleaning them."""
    warehouse = Warehouse(spark, args.out)
    paths = stages.delivered_feeds(spark, args.raw)
    run_concurrently(
        spark, lambda feed: stages.land(warehouse, feed, paths[feed]), paths
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load clean CSV data sets into named tables."""
    log.info(
        "rows loaded: %s",
        stages.load(Warehouse(spark, args.out), args.clean, args.mode),
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the stored clean tables and results."""
    return _open_results(spark, args.out).sql(args.text)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give the data of the dashboard's charts, or of one of its wider panels."""
    dashboard = Dashboard(_open_results(spark, args.out), args.top, tuple(args.years))
    return _PANELS[args.panel](dashboard)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the text report of the stored results."""
    warehouse = _open_results(spark, args.out)
    sections = text.BRIEF_SECTIONS if args.brief else text.FULL_SECTIONS
    lines = text.report_lines(warehouse.table(SUMMARY_TABLE), warehouse.table, sections)
    print(text.render(lines, sections))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one named job on Parquet feeds or, if it is an analysis, on a warehouse."""
    job = QUERIES[args.name]
    stores = "out_dir" in inspect.signature(job).parameters
    return job(spark, args.data, out_dir=args.out) if stores else job(spark, args.data)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a patents table from tab-separated grant records, or apply later ones to it."""
    patents = _WRITE_POLICIES[args.policy](spark, args.out)
    with Scratch(spark) as scratch:
        delivery = read_with_line_numbers(
            scratch, args.grants, FEED_SCHEMAS["patent_feed"]
        )
        if args.policy == "append":
            (patents.create if args.first else patents.append)(
                delivery, source=args.grants
            )
        else:
            (patents.create if args.first else patents.merge)(delivery)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from the Parquet files that arrive in FEEDS/<feed>.parquet."""
    kind, followed = _STREAMS[args.job]
    inputs = [
        stream_feed(spark, f"{args.feeds}/{feed}.parquet", feed) for feed in followed
    ]
    if kind is tables.InventorRegistry:
        inputs.append(read_feed(spark, args.feeds, "location_feed"))
    if kind is counts.RaceCounts:
        inputs.append(clean_tables(spark, args.feeds))
    job = kind(spark, args.out, args.every, args.partitions)
    job.start(*inputs).awaitTermination()
    return job.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="grantmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, needs_out: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument(
            "--out", required=needs_out, help="folder that holds the stored tables"
        )
        added.add_argument(
            "--to", help="store the whole answer in this new Parquet folder"
        )
        return added

    refresh = command(_refresh)
    clean = command(_clean)
    for job in (refresh, clean):
        job.add_argument(
            "--raw", required=job is clean, help="folder of the delivered .tsv files"
        )
        job.add_argument(
            "--null-token", action="append", default=[], help="text that means null"
        )
        job.add_argument(
            "--date-format", action="append", help="in place of yyyy-MM-dd"
        )
        job.add_argument(
            "--clean-compression", choices=["gzip", "none"], default="gzip"
        )
    refresh.add_argument(
        "--database", help="also enter the tables in this catalog database"
    )
    extent = refresh.add_mutually_exclusive_group()
    extent.add_argument(
        "--resume", action="store_true", help="skip the stages already finished"
    )
    extent.add_argument(
        "--stage", action="append", choices=STAGE_OUTPUTS, help="run only this"
    )

    command(_land).add_argument(
        "--raw", required=True, help="folder of the delivered .tsv files"
    )

    load = command(_load)
    load.add_argument("--clean", help="folder of the data sets (default: OUT/clean)")
    load.add_argument("--mode", choices=stages.LOAD_MODES, default="overwrite")

    command(_publish).add_argument(
        "--store", required=True, help="folder of the published store"
    )

    command(_sql).add_argument("text", help="a Spark SQL statement")

    dashboard = command(_dashboard)
    dashboard.add_argument("--panel", choices=_PANELS, default="charts")
    dashboard.add_argument(
        "--top", type=int, default=Dashboard.top_n, help="length of top lists"
    )
    dashboard.add_argument(
        "--years", type=int, nargs=2, default=Dashboard.years, metavar="YEAR"
    )

    command(_report).add_argument("--brief", action="store_true", help="the short form")

    query = command(_query, needs_out=False)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument(
        "--data", required=True, help="a warehouse, or a folder of <feed>.parquet"
    )

    deliver = command(_deliver)
    deliver.add_argument("policy", choices=_WRITE_POLICIES)
    deliver.add_argument(
        "--grants", required=True, help="a .tsv file, or a folder of them"
    )
    deliver.add_argument(
        "--first", action="store_true", help="start the table from this delivery"
    )

    stream = command(_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--feeds", required=True, help="folder that holds <feed>.parquet"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    stream.add_argument(
        "--partitions", type=int, help="state partitions, fixed at the first start"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        answer = args.run(start_session(), args)
    except (
        StageError,
        MissingInputError,
        MissingColumnError,
        MalformedFileError,
    ) as error:
        log.error("%s", error)
        return 1
    if answer is not None and args.to:
        answer.write.parquet(args.to)
    elif answer is not None:
        answer.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0

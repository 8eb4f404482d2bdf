"""The command line: ``python -m tripmart <command> <lake root> ...``."""

from __future__ import annotations

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from tripmart.operators.runs import Retention
from tripmart.plans import gold, maintenance, marts, refresh
from tripmart.quality import checks, trip_log
from tripmart.queries import QUERIES
from tripmart.reports import estimates
from tripmart.sources.lake import Lake
from tripmart.sources.raw_csv import UTF_8
from tripmart.streaming import batches, day_close, loads, monitors

log = logging.getLogger(__name__)

# The tables that are not part of every refresh.
PUBLISHERS = {
    "company_history": marts.publish_company_history,
    "lines": marts.publish_lines,
    "trip_details": marts.publish_trip_details,
    "validated_trips": trip_log.publish_validated,
    "vehicle_sketches": estimates.publish_vehicle_sketches,
}
STREAMS = {
    "company_days": monitors.total_company_days,
    "company_sync": loads.sync_companies,
    "csv_ingest": loads.ingest_csv,
    "day_close": day_close.close_days,
    "fact_load": loads.load_fact,
    "line_alerts": monitors.watch_lines,
    "trip_upsert": loads.upsert_trips,
    "vehicle_status": monitors.track_vehicles,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own. Bad arguments end it before Spark starts."""
    options = parse(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tripmart {options.command}")
    with builder.config("spark.sql.session.timeZone", "UTC").getOrCreate() as spark:
        run(spark, options)


def run(spark: SparkSession, options: Namespace) -> None:
    """Carry out a parsed command in ``spark``."""
    retention = Retention(options.keep_days, options.keep_runs)
    lake = Lake(
        spark, options.root, options.encoding, retention, options.database_prefix
    )
    options.action(lake, options)


def parse(arguments: Sequence[str] | None = None) -> Namespace:
    """The command and its options."""
    parser = ArgumentParser(
        prog="tripmart", description="Load, check and query a bus-trip lake."
    )
    parser.set_defaults(
        encoding=UTF_8, keep_days=Retention.days, keep_runs=Retention.min_runs
    )
    parser.add_argument(
        "--database-prefix", default="", help="for a second lake in one metastore"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    timed = ArgumentParser(add_help=False)
    timed.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the time of the run, in UTC unless it names a zone (default: now)",
    )
    raw = ArgumentParser(add_help=False)
    raw.add_argument(
        "--encoding", default=UTF_8, help="of the raw files, such as ISO-8859-1"
    )
    kept = ArgumentParser(add_help=False)
    kept.add_argument(
        "--keep-days", type=int, default=Retention.days, help="days of bronze runs"
    )
    kept.add_argument(
        "--keep-runs", type=int, default=Retention.min_runs, help="fewest runs kept"
    )

    def command(action: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = action.__name__.lstrip("_")
        added = commands.add_parser(name, help=action.__doc__, parents=shared)
        added.add_argument("root", help="the lake's root folder or URI")
        added.set_defaults(action=action)
        return added

    command(_refresh, timed, raw, kept).add_argument(
        "--layer", type=_layer_name, help="bronze, silver, gold or all (default: all)"
    )
    command(_workflow, timed, raw, kept).add_argument(
        "--waits",
        type=float,
        nargs="*",
        default=refresh.RETRY_DELAYS_SECONDS,
        help="seconds before retries",
    )
    command(_check)
    command(_audit, raw)
    command(_publish).add_argument("table", choices=PUBLISHERS)
    command(_companies, timed).add_argument(
        "--keep-delisted", action="store_true", help="upsert instead of synchronising"
    )
    loader = command(_load, timed)
    loader.add_argument("trips", help="Parquet files with rows of the trip log")
    loader.add_argument(
        "--batch", required=True, help="a name under which they load only once"
    )
    command(_land).add_argument("trips", help="Parquet files with rows of the trip log")
    streamer = command(_stream, raw)
    streamer.add_argument("name", choices=STREAMS)
    streamer.add_argument(
        "--interval", help='such as "1 minute" (default: catch up, then stop)'
    )
    querier = command(_query)
    querier.formatter_class = RawDescriptionHelpFormatter
    querier.epilog = "queries:\n" + "\n".join(
        f"  {name:28}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    querier.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    querier.add_argument(
        "--output", help="a new Parquet folder (default: show the first rows)"
    )
    querier.add_argument(
        "--clock", type=datetime.fromisoformat, help="if the query takes one"
    )
    querier.add_argument(
        "--first-day", type=date.fromisoformat, help="that a model is to score"
    )
    querier.add_argument(
        "--encoding", dest="raw_encoding", help="if the query reads raw files"
    )
    command(_compact)
    command(_unused, timed, kept)

    options = parser.parse_args(arguments)
    if options.action is _query:
        accepted = inspect.signature(QUERIES[options.name]).parameters
        for name in _query_arguments(options).keys() - accepted:
            querier.error(f"{options.name} takes no --{name.replace('_', '-')}")
    return options


def _query_arguments(options: Namespace) -> dict[str, object]:
    given = {
        "clock": options.clock,
        "first_day": options.first_day,
        "encoding": options.raw_encoding,
    }
    return {name: value for name, value in given.items() if value is not None}


def _layer_name(text: str) -> str:
    try:
        refresh.resolve_layers(text)
    except ValueError as error:
        raise ArgumentTypeError(error) from error
    return text


def _refresh(lake: Lake, options: Namespace) -> None:
    """rebuild one layer, or all three"""
    refresh.refresh(lake, options.layer, options.clock)


def _workflow(lake: Lake, options: Namespace) -> None:
    """rebuild the layers as separate steps, retrying a failed one"""
    refresh.refresh_with_retries(lake, options.clock, options.waits)


def _check(lake: Lake, _options: Namespace) -> None:
    """run the gold check suite"""
    checks.run_gold_suite(lake)


def _audit(lake: Lake, _options: Namespace) -> None:
    """show the rows in each layer and the integrity of the stored star"""
    checks.reconcile(lake).show(truncate=False)
    checks.count_integrity_violations(gold.Star.stored(lake)).show(truncate=False)


def _publish(lake: Lake, options: Namespace) -> None:
    """rebuild a table that is not part of every refresh"""
    PUBLISHERS[options.table](lake, lake)


def _companies(lake: Lake, options: Namespace) -> None:
    """merge the silver companies into the dimension and re-key the fact"""
    merge = gold.upsert_companies if options.keep_delisted else gold.publish_companies
    merge(lake, options.clock)
    maintenance.rekey_fact(lake, options.clock)


def _load(lake: Lake, options: Namespace) -> None:
    """append a batch of trips to the fact"""
    trips = lake.spark.read.parquet(options.trips)
    maintenance.load_trips(lake, trips, options.batch, options.clock)


def _land(lake: Lake, options: Namespace) -> None:
    """deliver trips to the folder that the trip streams watch"""
    batches.land_trips(lake, lake.spark.read.parquet(options.trips))


def _stream(lake: Lake, options: Namespace) -> None:
    """run a streaming job"""
    STREAMS[options.name](lake, options.interval).awaitTermination()


def _query(lake: Lake, options: Namespace) -> None:
    """run a named query on a lake or an export"""
    result = QUERIES[options.name](
        lake.spark, options.root, **_query_arguments(options)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _compact(lake: Lake, _options: Namespace) -> None:
    """rewrite what appends have left in many small files"""
    for table in lake.published_tables():
        log.info("Compacted %d folders of %s", table.compact(), table.name)


def _unused(lake: Lake, options: Namespace) -> None:
    """print the folders of expired runs, superseded table versions and abandoned attempts"""
    for folder in lake.unused_folders(options.clock):
        print(folder)

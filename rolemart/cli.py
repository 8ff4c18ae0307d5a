"""The command line: one subcommand per job, and a few that answer from the stored tables."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rolemart.audits.dead_letters import backlog
from rolemart.jobs.collect import Collector
from rolemart.jobs.daily import StageFailed, run_daily
from rolemart.jobs.merge import Merge
from rolemart.jobs.rebuild import rebuild_gold, rebuild_silver
from rolemart.jobs.retention import archive_versions, erase_companies
from rolemart.plans.board import DEFAULT_BOARD, Board
from rolemart.reports import REPORTS
from rolemart.serving.catalog import TOOLS
from rolemart.serving.dashboard import Dashboard, Request
from rolemart.serving.tools import ToolExecutor
from rolemart.session import build_session, build_rest_catalog_settings
from rolemart.sources import tables
from rolemart.sources.folder import Folder
from rolemart.sources.log import ERRORS_TOPIC, POSTINGS_TOPIC, KafkaLog, Log, ParquetLog
from rolemart.sources.scratch import scratch_scope
from rolemart.sources.warehouse import CatalogWarehouse, ParquetWarehouse, Warehouse
from rolemart.streaming.arrivals import DailyArrivals
from rolemart.streaming.consumer import LogConsumer
from rolemart.streaming.demand import SkillDemand
from rolemart.streaming.ingest import BronzeIngestion, import_bronze
from rolemart.streaming.latest import LatestVacancies
from rolemart.streaming.quarantine import Validation

log = logging.getLogger("rolemart")

Options = argparse.Namespace

_STREAMING_JOBS = {
    job.name: job for job in (Validation, LatestVacancies, DailyArrivals, SkillDemand)
}
_KAFKA_SCHEME = "kafka://"
_PREVIEW_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    warehouse = _create_warehouse(options)
    try:
        with scratch_scope(warehouse.spark):
            options.run(warehouse, options)
    except StageFailed as failure:
        log.exception("%s", failure)
        return 1
    return 0


def _collect(warehouse: Warehouse, options: Options) -> None:
    """Parse fetched pages and publish a posting or a dead letter for every link."""
    postings_log = replace(
        _create_log(options.log, options), max_record_bytes=options.max_record_bytes
    )
    logs = (postings_log, _create_log(options.errors_log or options.log, options))
    board = Board(options.source, options.base_url)
    collector = Collector(
        *logs, board, options.max_pages, options.topic, options.errors_topic
    )
    _write_or_show(collector.run(Folder(warehouse.spark, options.pages)), options)


def _import(warehouse: Warehouse, options: Options) -> None:
    """Take over the Bronze table of another installation."""
    import_bronze(
        warehouse,
        Folder(warehouse.spark, options.folder).read(tables.VACANCIES_RAW),
        options.load_id,
    )


def _ingest(warehouse: Warehouse, options: Options) -> None:
    """Append the new records of the log to Bronze."""
    _run_streaming_job(_create_ingestion(warehouse, options), options)


def _silver(warehouse: Warehouse, options: Options) -> None:
    """Rebuild Silver from all of Bronze."""
    rebuild_silver(warehouse, warehouse.read(_bronze_table(options)))


def _gold(warehouse: Warehouse, options: Options) -> None:
    """Rebuild Gold from Silver."""
    rebuild_gold(warehouse, warehouse)


def _daily(warehouse: Warehouse, options: Options) -> None:
    """Ingest, then rebuild Silver, then Gold; stop at the first failure."""
    run_daily(_create_ingestion(warehouse, options))


def _merge(warehouse: Warehouse, options: Options) -> None:
    """Merge recent Bronze rows into Silver and refresh the days of the daily mart that they affect."""
    recent = warehouse.read(_bronze_table(options)).filter(
        col("ingested_date") >= options.since
    )
    Merge(warehouse, recent).run(overview=True)


def _archive(warehouse: Warehouse, options: Options) -> None:
    """Move superseded versions that were ingested before a day from Bronze to the archive."""
    cutoff = datetime.combine(options.before, time.min, UTC)
    log.info(
        "moved %d rows",
        archive_versions(
            warehouse, cutoff, _bronze_table(options), _archive_table(options)
        ),
    )


def _erase(warehouse: Warehouse, options: Options) -> None:
    """Delete companies and their postings from Bronze, the archive and Silver, and rebuild Gold."""
    deleted = erase_companies(
        warehouse, options.company_keys, _bronze_table(options), _archive_table(options)
    )
    _print_json({table.name: count for table, count in deleted.items()})


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Keep one of the live tables current from the log."""
    job = _STREAMING_JOBS[options.job]
    _run_streaming_job(
        job(
            warehouse,
            _create_log(options.log, options),
            topic=options.topic,
            checkpoint=options.checkpoint,
        ),
        options,
    )


def _dashboard(warehouse: Warehouse, options: Options) -> None:
    """Print the eight panels of the market dashboard as one JSON object."""
    request = Request(options.days, options.source, options.limit)
    _print_json(Dashboard(warehouse, [request], options.today).load())


def _sources(warehouse: Warehouse, options: Options) -> None:
    """Print the sources that the dashboard can be filtered by as a JSON list."""
    _print_json(
        [row.source for row in sorted(Dashboard(warehouse).sources().collect())]
    )


def _charts(warehouse: Warehouse, options: Options) -> None:
    """Print the points of the dashboard's three trend charts as a JSON list."""
    points = Dashboard(
        warehouse, [Request(options.days, options.source)], options.today
    ).chart_series()
    _print_json([row.asDict() for row in sorted(points.drop("request_no").collect())])


def _tool(warehouse: Warehouse, options: Options) -> None:
    """Print the JSON answer of an analytics tool; without a name, describe the tools."""
    if options.name:
        print(
            ToolExecutor(warehouse, options.today).call(options.name, options.arguments)
        )
    else:
        print(json.dumps([tool.describe() for tool in TOOLS.values()], indent=2))


def _report(warehouse: Warehouse, options: Options) -> None:
    """Run an audit, an analysis or a model."""
    _write_or_show(REPORTS[options.name](warehouse, options.today), options)


def _backlog(warehouse: Warehouse, options: Options) -> None:
    """List the urls on the error topic and whether they got through later."""
    topics = (options.topic, options.errors_topic)
    _write_or_show(
        backlog(
            _create_log(options.log, options).read(warehouse.spark, *topics), *topics
        ),
        options,
    )


def _obsolete(warehouse: Warehouse, options: Options) -> None:
    """Print the folders of table versions that have been replaced and may be deleted."""
    for folder in warehouse.obsolete_folders():
        print(folder)


def _create_warehouse(options: Options) -> Warehouse:
    binding = (
        options.catalog,
        options.catalog_uri,
        options.catalog_warehouse,
        options.s3_endpoint,
    )
    spark = build_session(
        f"rolemart {options.command}",
        settings=options.catalog_uri and build_rest_catalog_settings(*binding),
    )
    place = (spark, options.warehouse, options.catalog, options.prefix)
    if options.table_format == "parquet":
        return ParquetWarehouse(*place, options.buckets)
    return CatalogWarehouse(*place, options.table_format)


def _create_log(address: str, options: Options) -> Log:
    if address.startswith(_KAFKA_SCHEME):
        servers = address.removeprefix(_KAFKA_SCHEME)
        return KafkaLog(
            servers,
            options.starting_offsets,
            options.fail_on_data_loss,
            options.batch_size,
        )
    return ParquetLog(address, options.batch_size)


def _bronze_table(options: Options) -> tables.Table:
    return replace(tables.VACANCIES_RAW, name=options.bronze_table)


def _archive_table(options: Options) -> tables.Table:
    return replace(tables.VACANCIES_ARCHIVE, name=options.archive_table)


def _create_ingestion(warehouse: Warehouse, options: Options) -> BronzeIngestion:
    settings = {
        "topic": options.topic,
        "checkpoint": options.checkpoint,
        "table": _bronze_table(options),
    }
    return BronzeIngestion(warehouse, _create_log(options.log, options), **settings)


def _run_streaming_job(job: LogConsumer, options: Options) -> None:
    if options.follow:
        job.follow(options.follow).awaitTermination()
    else:
        job.drain()


def _print_json(value: object) -> None:
    print(json.dumps(value, ensure_ascii=False, default=str))


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(_PREVIEW_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    logs, errors, progress, follow, bronze, today, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    logs.add_argument(
        "--log",
        required=True,
        help=f"a Parquet file or folder, or {_KAFKA_SCHEME}host:port[,host:port]",
    )
    logs.add_argument("--topic", default=POSTINGS_TOPIC)
    logs.add_argument(
        "--batch-size", type=int, help="the most files, or Kafka records, in one batch"
    )
    logs.add_argument(
        "--starting-offsets", default="earliest", help="where a new Kafka reader begins"
    )
    logs.add_argument(
        "--fail-on-data-loss",
        action="store_true",
        help="stop if Kafka offsets have expired",
    )
    errors.add_argument("--errors-topic", default=ERRORS_TOPIC)
    progress.add_argument(
        "--checkpoint",
        help="where the stream keeps its progress; by default in the warehouse",
    )
    follow.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep running with a batch every so often: '1 hour'",
    )
    bronze.add_argument("--bronze-table", default=tables.VACANCIES_RAW.name)
    today.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    output.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else its start is shown",
    )
    archived, request = (argparse.ArgumentParser(add_help=False) for _ in range(2))
    archived.add_argument("--archive-table", default=tables.VACANCIES_ARCHIVE.name)
    request.add_argument("--days", type=int, default=Request.days)
    request.add_argument("--source")

    parser = argparse.ArgumentParser(
        "rolemart", description="A job-posting lakehouse on Spark."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the shared folder for tables and stream checkpoints",
    )
    parser.add_argument("--catalog", default="spark_catalog")
    parser.add_argument(
        "--prefix",
        default="",
        help="put before the namespaces bronze, silver, gold and live",
    )
    parser.add_argument(
        "--table-format",
        default="parquet",
        help="or a transactional format such as iceberg",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=0,
        help="write Parquet postings and links in so many buckets",
    )
    parser.add_argument(
        "--catalog-uri",
        help="bind --catalog to the Iceberg REST catalog at this address",
    )
    parser.add_argument(
        "--catalog-warehouse",
        help="where that catalog keeps tables, if it must be told",
    )
    parser.add_argument(
        "--s3-endpoint",
        help="the address of that catalog's object store, if it isn't AWS",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=shared,
        )
        own.set_defaults(run=run)
        return own

    collect = command(_collect, logs, errors, output)
    collect.add_argument(
        "pages", help="a folder with listing_pages.parquet and vacancy_pages.parquet"
    )
    collect.add_argument(
        "--errors-log", help="where dead letters go; by default to --log"
    )
    collect.add_argument("--source", default=DEFAULT_BOARD.source)
    collect.add_argument("--base-url", default=DEFAULT_BOARD.base_url)
    collect.add_argument(
        "--max-pages", type=int, default=0, help="listing pages per crawl; 0 means all"
    )
    collect.add_argument(
        "--max-record-bytes",
        type=int,
        help="the log's limit; a longer posting becomes a dead letter",
    )
    take_over = command(_import)
    take_over.add_argument("folder", help="a folder with vacancies_raw.parquet")
    take_over.add_argument(
        "--load-id",
        default="import",
        help="importing again under the same id replaces its days",
    )
    command(_ingest, logs, progress, follow, bronze)
    command(_silver, bronze)
    command(_gold)
    command(_daily, logs, progress, bronze)
    command(_merge, bronze).add_argument(
        "--since", type=date.fromisoformat, required=True, help="first ingestion day"
    )
    archive = command(_archive, bronze, archived)
    archive.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="first ingestion day to leave alone",
    )
    command(_erase, bronze, archived).add_argument("company_keys", nargs="+")
    command(_stream, logs, progress, follow).add_argument(
        "job", choices=_STREAMING_JOBS
    )
    command(_dashboard, today, request).add_argument(
        "--limit", type=int, default=Request.limit
    )
    command(_sources)
    command(_charts, today, request)
    tool = command(_tool, today)
    tool.add_argument("name", nargs="?")
    tool.add_argument(
        "arguments", nargs="?", type=json.loads, default={}, help="a JSON object"
    )
    command(_report, today, output).add_argument("name", choices=REPORTS)
    command(_backlog, logs, errors, output)
    command(_obsolete)
    return parser

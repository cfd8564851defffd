"""The command line: one subcommand per job."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pprint import pprint

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from casemart.analytics.resolutions import outcome_changes
from casemart.catalog import QUERIES
from casemart.errors import CasemartError
from casemart.functions.outcomes import STANDARD_FALLBACK, Classifier
from casemart.operators.folding import Folding
from casemart.plans import (
    audit,
    backfill,
    clean,
    extract,
    normalize,
    reports,
    stages,
    star,
)
from casemart.plans.archive import archive_requests
from casemart.plans.handover import find_inconsistent_values, migrate_cleaned_file
from casemart.plans.publish import publish_tables, register_tables
from casemart.plans.raw import PAGE_SIZE, Scope
from casemart.plans.repair import repair_store
from casemart.plans.sync import sync_star
from casemart.plans.trace import preview_tables
from casemart.plans.updates import merge_updates
from casemart.plans.views import run_sql
from casemart.schemas import CLEANED, FEED, LOCATION, RAW, RULES, SERVICE_REQUEST, Table
from casemart.session import build_session
from casemart.sources.buckets import update_buckets
from casemart.sources.csv_files import read_csv, read_raw_csv
from casemart.sources.dataset import read_store
from casemart.sources.files import is_parquet
from casemart.sources.layer import Snapshot, find_unreferenced_files
from casemart.streaming import alerts, dashboards, episodes, ingest
from casemart.streaming.job import StreamJob

Command = Callable[[SparkSession, Namespace], object]

STREAMS: dict[str, Callable[[Namespace], StreamJob]] = {
    "ingest-pages": lambda options: ingest.ingest_pages(_build_scope(options)),
    "append-requests": lambda options: ingest.append_requests(_build_scope(options)),
    "latest-state": lambda options: ingest.latest_state(),
    "hourly-intake": lambda options: dashboards.hourly_intake(),
    "outcome-counts": lambda options: dashboards.outcome_counts(_classifier(options)),
    "wait-by-channel": lambda options: dashboards.wait_by_channel(),
    "overdue-requests": lambda options: alerts.overdue_requests(),
    "address-episodes": lambda options: episodes.address_episodes(),
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("casemart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        result = options.command(spark, options)
    except (CasemartError, AnalysisException) as error:
        print(f"casemart: {error}", file=sys.stderr)
        return 1

    if not isinstance(result, DataFrame):
        pprint(result, sort_dicts=False)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    return 0


def _run(spark: SparkSession, options: Namespace) -> object:
    """Run all stages from landed pages to the reports, or one of them; resume after a stop."""
    workspace = stages.Workspace(spark, options.workspace)
    ran = stages.run_stages(
        workspace, options.pages, _build_settings(options), options.stage
    )
    if "report" not in ran:
        return ran
    return workspace.reports.read()[reports.ALL_REPORTS].orderBy(
        "report", "group_value"
    )


def _refresh(spark: SparkSession, options: Namespace) -> object:
    """Clear a workspace's layers, load a raw extract into them, or both."""
    if not (options.clear or options.load):
        raise CasemartError("choose --clear, --load or both")
    raw = _read_raw(spark, options.load) if options.load else None
    workspace = stages.Workspace(spark, options.workspace)
    return stages.refresh_layers(
        workspace, raw, _build_settings(options), options.clear
    )


def _extract(spark: SparkSession, options: Namespace) -> object:
    """Turn landed JSON pages into the raw CSV extract."""
    return extract.extract_pages(
        spark, options.pages, options.folder, _build_scope(options)
    )


def _import_csv(spark: SparkSession, options: Namespace) -> object:
    """Read delivered CSV files into a typed raw table, setting bad records aside."""
    counts = extract.import_csv_files(spark, options.files, options.folder).row_counts()
    return {table.name: rows for table, rows in counts.items()}


def _migrate_csv(spark: SparkSession, options: Namespace) -> object:
    """Take over one large legacy CSV extract, keeping each request's first record."""
    counts = extract.migrate_extract(spark, options.file, options.folder).row_counts()
    return {table.name: rows for table, rows in counts.items()}


def _migrate_cleaned(spark: SparkSession, options: Namespace) -> object:
    """Take over one large cleaned CSV file, as a typed table and a loaded star."""
    choices = {
        name: getattr(options, name) for name in ("strict", "compat", "max_bad_records")
    }
    counts = migrate_cleaned_file(
        spark, options.file, options.star, **choices
    ).row_counts()
    return {table.name: rows for table, rows in counts.items()}


def _audit_cleaned(spark: SparkSession, options: Namespace) -> object:
    """List the derived values in cleaned CSV files that disagree with the rest of their row."""
    cleaned = read_csv(spark, options.cleaned, CLEANED, by_name=True)
    return find_inconsistent_values(cleaned, _classifier(options))


def _backfill(spark: SparkSession, options: Namespace) -> object:
    """Copy the newest raw requests in batches, going on from the last cursor."""
    sizes = {"page_size": options.page_size, "batches": options.batches}
    entries = backfill.backfill(
        _read_raw(spark, options.raw), options.folder, _build_scope(options), **sizes
    )
    return entries.groupBy("batch_no").count().orderBy("batch_no")


def _adopt(spark: SparkSession, options: Namespace) -> object:
    """Start a store from the six store_*.parquet tables of a data folder."""
    tables = read_store(spark, options.data).verified()
    store = normalize.store_layer(spark, options.store).copy_from(tables)
    return {table.name: rows for table, rows in store.row_counts().items()}


def _normalize(spark: SparkSession, options: Namespace) -> object:
    """Load a raw extract into the normalized store; stored rows win."""
    raw = _read_raw(spark, options.raw) if is_parquet(options.raw) else options.raw
    choices = {"replace": options.replace, "compat": options.compat}
    return normalize.load_store(spark, raw, options.store, **choices)


def _merge(spark: SparkSession, options: Namespace) -> object:
    """Merge newer versions of requests into the normalized store."""
    deliveries = _read_parquet(spark, options.feed, FEED)
    return merge_updates(spark, deliveries, options.store).groupBy("action").count()


def _bucket(spark: SparkSession, options: Namespace) -> object:
    """Bucket the large location table of an adopted or streamed store, as loads and merges do."""
    with normalize.store_layer(spark, options.store).load(create=False) as load:
        return {"buckets": update_buckets(load, LOCATION)}


def _archive(spark: SparkSession, options: Namespace) -> object:
    """Move the requests that were closed before a time from the store into an archive."""
    return archive_requests(spark, options.store, options.archive, options.before)


def _repair(spark: SparkSession, options: Namespace) -> object:
    """Write a copy of a store without twin members and dangling keys."""
    store = normalize.store_layer(spark, options.store).read()
    counts = repair_store(store, options.repaired).row_counts()
    return {table.name: rows for table, rows in counts.items()}


def _unlocated(spark: SparkSession, options: Namespace) -> object:
    """List the stored requests that have no location."""
    store = normalize.store_layer(spark, options.store).read()
    return normalize.requests_without_location(store[SERVICE_REQUEST], store)


def _preview(spark: SparkSession, options: Namespace) -> object:
    """Show the size and the first rows of a store's joined and cleaned tables."""
    store = normalize.store_layer(spark, options.store).read()
    folding = Folding(options.fold_threshold, options.compat)
    return preview_tables(clean.Cleaner(store, folding, _classifier(options)))


def _clean(spark: SparkSession, options: Namespace) -> object:
    """Write the cleaned CSV extract of a store, and profile it."""
    folding = Folding(options.fold_threshold, options.compat)
    return clean.clean_store(
        spark, options.store, options.folder, folding, _classifier(options)
    )


def _star(spark: SparkSession, options: Namespace) -> object:
    """Load a cleaned CSV extract into the star schema."""
    choices = {
        "replace": options.replace,
        "strict": options.strict,
        "compat": options.compat,
    }
    return star.load_star(spark, options.cleaned, options.star, **choices)


def _sync(spark: SparkSession, options: Namespace) -> object:
    """Insert, restate and delete facts until a loaded star agrees with the store."""
    store = normalize.store_layer(spark, options.store).read()
    folding = Folding(options.fold_threshold, options.compat)
    return (
        sync_star(store, options.star, folding, _classifier(options))
        .groupBy("action")
        .count()
    )


def _try_rules(spark: SparkSession, options: Namespace) -> object:
    """Count the stored requests that a proposed table of keyword rules would give a new outcome."""
    requests = normalize.store_layer(spark, options.store).read()[SERVICE_REQUEST]
    proposed = Classifier.from_table(
        _read_parquet(spark, options.proposed, RULES), options.fallback
    )
    return outcome_changes(requests, _classifier(options), proposed)


def _report(spark: SparkSession, options: Namespace) -> object:
    """Answer the seven wait-time reports, or one of them, from the star schema."""
    names = [options.by] if options.by else list(reports.REPORTS)
    rows = reports.run_reports(spark, options.star, names, options.days)
    if options.by:
        return reports.select_report(rows, options.by)
    return rows.orderBy("report", "group_value")


def _publish(spark: SparkSession, options: Namespace) -> object:
    """Publish a store and a star as plain Parquet tables, with definitions for other tools."""
    layers = normalize.store_layer(spark, options.store), star.star_layer(
        spark, options.star
    )
    changes = publish_tables(*(layer.read() for layer in layers), options.place)
    if options.database:
        register_tables(spark, options.place, options.database)
    return changes


def _audit_store(spark: SparkSession, options: Namespace) -> object:
    """Count breaches of the normalized store's rules."""
    return audit.audit_store(normalize.store_layer(spark, options.store).read())


def _audit_star(spark: SparkSession, options: Namespace) -> object:
    """Count breaches of the star schema's rules."""
    return audit.audit_star(star.star_layer(spark, options.star).read())


def _unlisted_files(spark: SparkSession, options: Namespace) -> object:
    """List the files that a store, star or stream no longer uses."""
    return find_unreferenced_files(spark, options.layer)


def _sql(spark: SparkSession, options: Namespace) -> object:
    """Run a SQL query over the tables of a store and a star."""
    layers = normalize.store_layer(spark, options.store), star.star_layer(
        spark, options.star
    )
    return run_sql(spark, options.statement, *(layer.read() for layer in layers))


def _stream(spark: SparkSession, options: Namespace) -> object:
    """Keep a table current from a folder of arriving Parquet files."""
    job = STREAMS[options.job](options)
    job.start(
        spark, options.source, options.folder, every=options.every
    ).awaitTermination()
    counts = job.layer(spark, options.folder).read().row_counts()
    return {table.name: rows for table, rows in counts.items()}


def _query(spark: SparkSession, options: Namespace) -> object:
    """Run a ready-made query on a data folder."""
    return QUERIES[options.name](spark, options.data)


def _build_parser() -> ArgumentParser:
    scope = ArgumentParser(add_help=False)
    scope.add_argument("--agency", default=Scope.agency)
    scope.add_argument("--status", default=Scope.status)
    scope.add_argument("--created-before", default=Scope.created_before, metavar="TIME")
    rules = ArgumentParser(add_help=False)
    rules.add_argument("--rules", metavar="PARQUET", help="your own keyword rules")
    rules.add_argument(
        "--fallback", default=STANDARD_FALLBACK, help="outcome if no rule matches"
    )
    folding = ArgumentParser(add_help=False)
    folding.add_argument(
        "--fold-threshold", type=int, default=Folding.threshold, metavar="N"
    )
    compat = ArgumentParser(add_help=False)
    compat.add_argument(
        "--compat", action="store_true", help="reproduce the legacy figures"
    )
    replace = ArgumentParser(add_help=False)
    replace.add_argument(
        "--replace", action="store_true", help="empty the tables first"
    )
    strict = ArgumentParser(add_help=False)
    strict.add_argument(
        "--strict", action="store_true", help="stop if a request cannot be keyed"
    )
    shown = ArgumentParser(add_help=False)
    shown.add_argument(
        "--output", metavar="NEW_FOLDER", help="write the whole result as Parquet"
    )
    shown.add_argument(
        "--rows", type=int, default=200, help="how many rows to print otherwise"
    )

    parser = ArgumentParser(
        prog="casemart", description="A service-request warehouse on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not given by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, positionals: str, *shared: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        purpose = command.__doc__
        subparser = subparsers.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        subparser.set_defaults(command=command)
        for positional in positionals.split():
            subparser.add_argument(positional)
        return subparser

    run = add(_run, "pages workspace", scope, rules, folding, compat, shown)
    run.add_argument("--stage", choices=stages.STAGES)
    refresh = add(_refresh, "workspace", scope, rules, folding, compat, shown)
    refresh.add_argument("--clear", action="store_true")
    refresh.add_argument(
        "--load", metavar="RAW", help="CSV files, or a table ending in .parquet"
    )
    add(_extract, "pages folder", scope)
    add(_import_csv, "files folder")
    add(_migrate_csv, "file folder")
    migration = add(_migrate_cleaned, "file star", strict, compat)
    migration.add_argument("--max-bad-records", type=int, default=0, metavar="N")
    add(_audit_cleaned, "cleaned", rules, shown)
    batches = add(_backfill, "raw folder", scope, shown)
    batches.add_argument("--page-size", type=int, default=PAGE_SIZE)
    batches.add_argument("--batches", type=int, default=backfill.BATCHES_PER_RUN)
    add(_adopt, "data store")
    add(_normalize, "raw store", replace, compat)
    add(_merge, "feed store", shown)
    add(_bucket, "store")
    add(_archive, "store archive before")
    add(_repair, "store repaired")
    add(_unlocated, "store", shown)
    add(_preview, "store", rules, folding, compat)
    add(_clean, "store folder", rules, folding, compat)
    add(_star, "cleaned star", replace, strict, compat)
    add(_sync, "store star", rules, folding, compat, shown)
    add(_try_rules, "store proposed", rules, shown)
    report = add(_report, "star", shown)
    report.add_argument("--by", choices=reports.REPORTS)
    report.add_argument(
        "--days", metavar="CONDITION", help="such as 'year = 2025 AND month = 11'"
    )
    add(_publish, "store star place").add_argument(
        "--database", help="enter the tables there too"
    )
    add(_audit_store, "store", shown)
    add(_audit_star, "star", shown)
    add(_unlisted_files, "layer", shown)
    add(_sql, "store star statement", shown)
    stream = add(_stream, "source folder", scope, rules)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    query = add(_query, "data", shown)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    return parser


def _build_scope(options: Namespace) -> Scope:
    return Scope(options.agency, options.status, options.created_before)


def _classifier(options: Namespace) -> Classifier:
    if options.rules is None:
        return Classifier(fallback=options.fallback)
    rules = _read_parquet(SparkSession.active(), options.rules, RULES)
    return Classifier.from_table(rules, options.fallback)


def _build_settings(options: Namespace) -> stages.Settings:
    return stages.Settings(
        _build_scope(options),
        options.fold_threshold,
        _classifier(options),
        options.compat,
    )


def _read_raw(spark: SparkSession, path: str) -> DataFrame:
    return (
        _read_parquet(spark, path, RAW)
        if is_parquet(path)
        else read_raw_csv(spark, path)
    )


def _read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return Snapshot(spark, {table: [path]}).verified()[table]

"""Entry points that run each batch job with default settings on the tables in a data directory.

Every function takes a session and the data directory, and returns the job's result. Any output
is written to scratch space; call the job directly to use a persistent path or other settings.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casemart.errors import ConstraintError
from casemart.functions.outcomes import Classifier
from casemart.functions.times import timestamp_literal
from casemart.operators.folding import Folding
from casemart.plans import (
    archive,
    audit,
    backfill,
    clean,
    daily_summary,
    extract,
    flatten,
    normalize,
    profiles,
    publish,
    raw,
    repair,
    reports,
    stages,
    star,
    sync,
    trace,
    views,
)
from casemart.schemas import (
    BOROUGH,
    CLEANED,
    DIM_AGENCY,
    DIM_CHANNEL,
    DIM_COMPLAINT,
    DIM_DATE,
    DIM_LOCATION,
    DIM_RESOLUTION,
    DIMENSIONS,
    FACT,
    FEED,
    FILE_ARCHIVE,
    FLAT,
    LOCATION,
    PAGE_ARCHIVE,
    RAW,
    SERVICE_REQUEST,
    Table,
    Tables,
)
from casemart.session import run_concurrently
from casemart.sources.csv_files import read_export, read_raw_csv
from casemart.sources.dataset import (
    STORE_NAMES,
    read_classifier,
    read_store,
    read_table,
    table_path,
)
from casemart.sources.layer import Snapshot
from casemart.sources.pages import bundle_pages, is_valid_record, parse_pages
from casemart.sources.scratch import materialize, scratch_path

log = logging.getLogger(__name__)

# Cutoff dates at which the incremental jobs split stored requests into earlier and later periods.
SECOND_LOAD_FROM = "2025-12-01"
FOLDED_UNTIL = "2025-09-01"
ARCHIVED_BEFORE = "2025-09-01"

REPORTED_MONTH = "year = 2025 AND month = 11"


def extract_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw CSV extract from the archived JSON pages and read it back as written."""
    landing = bundle_pages(
        read_table(spark, data_dir, PAGE_ARCHIVE), scratch_path(spark, "pages")
    )
    report = extract.extract_pages(spark, landing, scratch_path(spark, "extract"))
    log.info("%s", report)
    return read_export(spark, report.csv_folder, RAW)


def scan_request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid landed records, in scope or not, with their page id and record number."""
    records = parse_pages(read_table(spark, data_dir, PAGE_ARCHIVE)).filter(
        is_valid_record()
    )
    return records.select("page_id", "record_no", *RAW.columns)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw table, landed pages and feed into one 31-column extract, keeping duplicates."""
    tables = [read_table(spark, data_dir, table) for table in (RAW, FEED)]
    return raw.union_raw_batches([*tables, scan_request_pages(spark, data_dir)])


def validate_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed downloads, invalid records, overlap and unknown fields per landed page."""
    return extract.validate_pages(read_table(spark, data_dir, PAGE_ARCHIVE))


def import_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archived CSV files as a typed table, quarantining invalid records."""
    archive_path = table_path(data_dir, FILE_ARCHIVE)
    imported = extract.import_csv_files(
        spark, archive_path, scratch_path(spark, "imported")
    )
    return imported[extract.IMPORTED].drop("file")


def raw_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the in-scope raw requests to CSV and read them back as the loader would."""
    folder = scratch_path(spark, "export")
    extract.export_raw(read_table(spark, data_dir, RAW), folder)
    return read_raw_csv(spark, folder)


def keyset_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, batch and page offset of the newest 600,000 in-scope records."""
    batches = backfill.backfill(
        read_table(spark, data_dir, RAW), scratch_path(spark, "backfill")
    )
    return batches.select(
        "position", "unique_key", "created_date", "batch_no", "page_offset"
    )


def newest_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of in-scope raw requests, newest first."""
    return raw.get_page(read_table(spark, data_dir, RAW))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five newest in-scope raw requests as a preview of the extract."""
    return raw.get_page(read_table(spark, data_dir, RAW), limit=raw.PREVIEW_ROWS)


def first_row_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw requests as the loader does, adding row and version counts."""
    return raw.deduplicate_requests_with_counts(read_table(spark, data_dir, RAW))


def reconcile_extract_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each extracted request as new, unchanged or changed relative to the store."""
    stored = read_table(spark, data_dir, SERVICE_REQUEST)
    return raw.reconcile(read_table(spark, data_dir, RAW), stored)


def stage_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the raw rows dropped at each stage and those that become facts."""
    return raw.compute_row_funnel(read_table(spark, data_dir, RAW))


def profile_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw extract's size, creation time range and next backfill cursor."""
    return profiles.profile_extract(read_table(spark, data_dir, RAW))


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mean and quartiles of the raw creation and closing times."""
    return profiles.summarize_time_columns(
        read_table(spark, data_dir, RAW), ["created_date", "closed_date"]
    )


def load_normalized_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw extract into an empty store and return the stored requests."""
    return _prepare_store(spark, data_dir, compat=False)[SERVICE_REQUEST]


def load_normalized_store_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids the legacy loader assigns to each request, for comparison with old stores."""
    requests = _prepare_store(spark, data_dir, compat=True)[SERVICE_REQUEST]
    return requests.select("request_id", "complaint_id", "park_id", "location_id")


def append_normalized_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw extract to a copy of the store and return all requests, flagging new ones."""
    layer = normalize.store_layer(spark, scratch_path(spark, "store"))
    before = layer.copy_from(read_store(spark, data_dir))
    log.info(
        "%s",
        normalize.load_store(spark, read_table(spark, data_dir, RAW), layer.folder),
    )
    return _label_rows_by_load(
        before, layer.read(), SERVICE_REQUEST, "is_new", (False, True)
    )


def build_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and union the agency, complaint, borough and park tables from the raw extract."""
    tables = normalize.build_parents(
        read_table(spark, data_dir, RAW),
        scratch_path(spark, "lookups"),
        normalize.LOOKUP_TABLES,
    )
    return _union_lookup_tables(tables, "table_name", "member_id")


def build_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location table from the raw extract, with contiguous, deterministic ids."""
    folder = scratch_path(spark, "locations")
    tables = normalize.build_parents(
        read_table(spark, data_dir, RAW), folder, [BOROUGH, LOCATION]
    )
    return tables[LOCATION]


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose location is not in the store yet."""
    store = read_store(spark, data_dir)
    return normalize.unmatched_locations(read_table(spark, data_dir, RAW), store)


def last_key_per_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored members that the legacy lookup (highest id per value) resolves incorrectly."""
    return normalize.find_shadowed_members(read_store(spark, data_dir))


def audit_normalized_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the store's primary key, uniqueness and foreign key violations by file name."""
    return _map_table_names_to_files(audit.audit_store(read_store(spark, data_dir)))


def repair_normalized_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the store and return each request's keys with their repair states."""
    repaired = repair.repair_store(
        read_store(spark, data_dir), scratch_path(spark, "store")
    )
    return repair.keys_with_states(repaired)


def archive_closed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old requests from a copy of the store and report where each row is stored."""
    store = normalize.store_layer(spark, scratch_path(spark, "store"))
    archive_layer = normalize.store_layer(spark, scratch_path(spark, "archive"))
    store.copy_from(read_store(spark, data_dir))
    log.info(
        "%s",
        archive.archive_requests(
            spark, store.folder, archive_layer.folder, ARCHIVED_BEFORE
        ),
    )
    return _map_table_names_to_files(
        archive.locate_rows(store.read(), archive_layer.read())
    )


def denormalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the six store tables into one 30-column row per request."""
    return flatten.flat_requests(read_store(spark, data_dir))


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store's 43-column cleaned extract to CSV and read it back."""
    return read_export(spark, _prepare_cleaned_extract(spark, data_dir), CLEANED)


def trace_cleaning_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what cleaning dropped, upper-cased or folded per request; log both table previews."""
    store = read_store(spark, data_dir)
    classifier = read_classifier(spark, data_dir)
    cleaner = clean.Cleaner(store, classifier=classifier)
    for name, preview in trace.preview_tables(cleaner).items():
        log.info("the %s table: %s", name, preview)
    return trace.trace_changes(cleaner)


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored requests excluded from the fact table, with their rejection reasons."""
    rejected = clean.rejected_requests(read_store(spark, data_dir))
    return materialize(rejected, "quarantine").select(
        "request_id", "reason", "status", "created_timestamp", "closed_timestamp"
    )


def classify_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applied keyword rule and resolution type for each request with a resolution."""
    requests = read_table(spark, data_dir, SERVICE_REQUEST).filter(
        flatten.HAS_RESOLUTION
    )
    classified = read_classifier(spark, data_dir).classify(requests)
    return classified.select("request_id", "rule_id", "resolution_type")


def fold_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored category value to its cleaned value, with the counts used for folding."""
    return Folding().mapping(clean.category_counts(read_store(spark, data_dir)))


def fold_rare_categories_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy, case-sensitive category folding with the corrected version."""
    return clean.compare_with_legacy_folding(
        clean.category_counts(read_store(spark, data_dir))
    )


def fold_changes_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories that cross the folding threshold once later requests are included."""
    return clean.find_newly_frequent_values(read_store(spark, data_dir), FOLDED_UNTIL)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored values of each category column by valid request count."""
    return profiles.rank_values(clean.category_counts(read_store(spark, data_dir)))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the valid requests."""
    presence_df = flatten.get_weighted_values(
        read_store(spark, data_dir), [], presence_of=FLAT.columns
    )
    return profiles.null_counts(presence_df, FLAT.columns)


def profile_low_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and shares for category columns with at most ten values after folding."""
    return profiles.compute_folded_shares(fold_rare_categories(spark, data_dir))


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned CSV extract into an empty star schema and return the fact table."""
    layer = star.star_layer(spark, scratch_path(spark, "star"))
    log.info("%s", star.load_star(spark, clean_requests(spark, data_dir), layer.folder))
    return layer.read()[FACT]


def append_star_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after two incremental loads and a rejected replay of the second."""
    store = read_store(spark, data_dir)
    classifier = read_classifier(spark, data_dir)
    cleaner = clean.Cleaner(store, classifier=classifier)
    is_later = col("created_timestamp") >= timestamp_literal(SECOND_LOAD_FROM)
    earlier_df = cleaner.requests(~is_later)
    later_df = cleaner.requests(is_later)
    layer = star.star_layer(spark, scratch_path(spark, "star"))
    star.load_star(spark, earlier_df, layer.folder)
    first_snapshot = layer.read()
    star.load_star(spark, later_df, layer.folder)
    try:
        star.load_star(spark, later_df, layer.folder)
    except ConstraintError as exc:
        log.info("the repeated load was refused: %s", exc)
    return _label_rows_by_load(first_snapshot, layer.read(), FACT, "load_no", (1, 2))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct creation dates of the facts."""
    return _prepare_dimensions(spark, data_dir, [DIM_DATE])[DIM_DATE]


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension of type, board, borough, zip and city."""
    return _prepare_dimensions(spark, data_dir, [DIM_LOCATION])[DIM_LOCATION]


def build_dim_location_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy location dimension, with its key gaps and the facts its lookup matches."""
    return star.build_legacy_locations(read_store(spark, data_dir))


def build_category_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and union the agency, complaint, channel and resolution dimensions."""
    tables = _prepare_dimensions(
        spark, data_dir, [DIM_AGENCY, DIM_COMPLAINT, DIM_CHANNEL, DIM_RESOLUTION]
    )
    return _union_lookup_tables(tables, "dimension", "member_key")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the facts to all six dimensions, for tools that need a single wide table."""
    folder = _prepare_star(spark, data_dir, read_classifier(spark, data_dir))
    attributes = [name for table in DIMENSIONS for name in table.columns[1:]]
    facts = reports.join_dimensions(star.star_layer(spark, folder).read())
    return facts.select("fact_id", *attributes, "wait_time_hours")


def wait_time_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven wait-time reports on a star schema built from the store."""
    return reports.run_reports(spark, _prepare_star(spark, data_dir))


def wait_reports_for_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven reports for requests created in November 2025, from that month's fact files."""
    return reports.run_reports(
        spark, _prepare_star(spark, data_dir), days=REPORTED_MONTH
    )


def wait_time_reports_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven legacy reports, to reconcile previously published figures."""
    return reports.run_reports(spark, _prepare_star(spark, data_dir, compat=True))


def wait_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, standard deviation and mean of wait times per intake channel."""
    return _run_report(spark, data_dir, "channel")


def wait_by_location_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, standard deviation and mean of wait times per location type."""
    return _run_report(spark, data_dir, "location_type")


def wait_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, standard deviation and mean of wait times per borough."""
    return _run_report(spark, data_dir, "borough")


def wait_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, standard deviation and mean of wait times per postal city."""
    return _run_report(spark, data_dir, "city")


def wait_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, standard deviation and mean of wait times per weekday of creation."""
    return _run_report(spark, data_dir, "weekday")


def wait_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, standard deviation and mean of wait times per creation month (1-12)."""
    return _run_report(spark, data_dir, "month")


def wait_by_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, standard deviation and mean of wait times per complaint type."""
    return _run_report(spark, data_dir, "complaint_type")


def sql_over_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SQL across the store and star schema for enforcement facts by street and weekend flag."""
    folder = _prepare_star(spark, data_dir, read_classifier(spark, data_dir))
    layers = read_store(spark, data_dir), star.star_layer(spark, folder).read()
    return views.run_sql(spark, views.ENFORCEMENT_BY_STREET, *layers)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages on the archived JSON pages and return the seven reports."""
    workspace = stages.Workspace(spark, scratch_path(spark, "workspace"))
    settings = stages.Settings(classifier=read_classifier(spark, data_dir))
    stages.run_stages(workspace, table_path(data_dir, PAGE_ARCHIVE), settings)
    return workspace.reports.read()[reports.ALL_REPORTS]


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a copy of the store from the raw extract and return table sizes before and after."""
    workspace = stages.Workspace(spark, scratch_path(spark, "workspace"))
    workspace.store.copy_from(read_store(spark, data_dir))
    settings = stages.Settings(classifier=read_classifier(spark, data_dir))
    return stages.refresh_layers(workspace, read_table(spark, data_dir, RAW), settings)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily wait-time summary, then refresh it with the requests closed later."""
    store = read_store(spark, data_dir)
    folder = scratch_path(spark, "daily_summary")
    daily_summary.refresh_summary(store, folder, run=1, closed_before=SECOND_LOAD_FROM)
    daily_summary.refresh_summary(store, folder, run=2, closed_from=SECOND_LOAD_FROM)
    return daily_summary.read_summary(spark, folder)


def _prepare_star(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier = Classifier(),
    compat: bool = False,
) -> str:
    folder = scratch_path(spark, "star")
    store = read_store(spark, data_dir)
    folding = Folding(compat=compat)
    log.info(
        "%s", star.rebuild_star(store, folder, folding, classifier, keep_unkeyed=False)
    )
    return folder


def _prepare_store(spark: SparkSession, data_dir: str, compat: bool) -> Snapshot:
    layer = normalize.store_layer(spark, scratch_path(spark, "store"))
    raw_df = read_table(spark, data_dir, RAW)
    log.info("%s", normalize.load_store(spark, raw_df, layer.folder, compat=compat))
    return layer.read()


def _prepare_cleaned_extract(spark: SparkSession, data_dir: str) -> str:
    store = read_store(spark, data_dir)
    classifier = read_classifier(spark, data_dir)
    folder = scratch_path(spark, "cleaned")
    log.info("%s", clean.clean_store(spark, store, folder, classifier=classifier))
    return folder


def _prepare_dimensions(
    spark: SparkSession, data_dir: str, dimensions: Sequence[Table]
) -> Snapshot:
    classifier = (
        read_classifier(spark, data_dir)
        if DIM_RESOLUTION in dimensions
        else Classifier()
    )
    store = read_store(spark, data_dir)
    folder = scratch_path(spark, "dimensions")
    return star.build_dimensions(store, folder, dimensions, classifier=classifier)


def _run_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    report_df = reports.reports_from_store(read_store(spark, data_dir), [name])
    return reports.select_report(report_df, name)


def _map_table_names_to_files(rows: DataFrame) -> DataFrame:
    file_names = {table.name: name for table, name in STORE_NAMES.items()}
    return rows.replace(file_names, subset="table_name")


def _label_rows_by_load(
    before: Snapshot,
    after: Snapshot,
    table: Table,
    column: str,
    labels: tuple[object, object],
) -> DataFrame:
    """Return `table` with `labels[0]` on its existing rows and `labels[1]` on appended rows."""
    existing_df = before[table].withColumn(column, lit(labels[0]))
    return existing_df.union(
        after.appended_since(before, table).withColumn(column, lit(labels[1]))
    )


def _union_lookup_tables(
    tables: Tables, table_column: str, id_column: str
) -> DataFrame:
    """Union lookup tables (id, name and optional detail) under a common schema."""
    lookup_dfs = []
    for table, df in tables.items():
        key, name, detail, *_ = [*table.columns, "string(NULL)"]
        lookup_dfs.append(df.selectExpr(f"'{table.name}'", key, name, detail))
    return reduce(DataFrame.union, lookup_dfs).toDF(
        table_column, id_column, "name", "detail"
    )

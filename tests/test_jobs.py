"""Test batch job options, auxiliary tables, failure recovery and reruns on synthetic rows."""

from __future__ import annotations

import json
from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from casemart.errors import CasemartError, ConstraintError
from casemart.operators.folding import Folding
from casemart.plans import (
    backfill,
    extract,
    normalize,
    raw,
    repair,
    reports,
    sql,
    stages,
    star,
    sync,
)
from casemart.plans.audit import audit_star, audit_store
from casemart.plans.clean import clean_store, rejected_requests
from casemart.plans.daily_summary import read_summary, refresh_summary
from casemart.plans.flatten import flat_requests
from casemart.schemas import (
    AGENCY,
    BOROUGH,
    CLEANED,
    DIM_AGENCY,
    DIM_CHANNEL,
    DIM_COMPLAINT,
    FACT,
    LOCATION,
    PAGE_ARCHIVE,
    RAW,
    SERVICE_REQUEST,
)
from casemart.sources.csv_files import read_csv
from casemart.sources.dataset import read_store, read_table, table_path
from casemart.sources.layer import Load
from casemart.sources.pages import bundle_pages
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_df,
    run_duckdb,
    collect_sorted,
    write_data_folder,
)


class SimulatedClusterFailure(Exception):
    """Raised to simulate losing the cluster during a job."""


@contextmanager
def stopped_after_writing(table, nth=1):
    """Inject a failure after the `nth` write to `table` and assert that the block raises it."""
    original_append, written_tables = Load.append, []

    def append_then_fail(load, target_table, df):
        count = original_append(load, target_table, df)
        written_tables.append(target_table)
        if target_table == table and written_tables.count(table) == nth:
            raise SimulatedClusterFailure
        return count

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedClusterFailure):
        patch.setattr(Load, "append", append_then_fail)
        yield


def dump_layer(layer):
    return {table.name: repr(collect_sorted(df)) for table, df in layer.read().items()}


def make_request(key, created="2025-09-01T08:00", **fields):
    in_scope = {"agency": "NYPD", "status": "Closed"}
    return {
        "unique_key": key,
        "created_date": parse_timestamp(created),
        **in_scope,
        **fields,
    }


def cleaned(key, **fields):
    return {
        "request_id": key,
        "created_timestamp": parse_timestamp("2025-09-01T08:00"),
        "channel": "PHONE",
        "agency_code": "NYPD",
        "agency_name": "POLICE",
        "waittime": 1.5,
        "resolution_type": "ENFORCEMENT_ACTION",
        **fields,
    }


def test_extract_filters_to_scope_and_quarantines_unparseable_input(spark, tmp_path):
    valid = {
        "unique_key": "1",
        "created_date": "2025-01-01T00:00:00.000",
        "agency": "DRW",
    }
    valid |= {
        "status": "Open",
        "descriptor": "N/A",
        "incident_zip": "01234",
        "surprise": [1],
    }
    at_cutoff = valid | {"created_date": "2025-06-01T00:00:00"}
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    # The invalid key and the truncated page are synthetic defects.
    records = [valid, valid, at_cutoff, valid | {"unique_key": "SR-1"}]
    (pages_dir / "1.json").write_text(json.dumps(records, indent=1))
    (pages_dir / "2.json").write_text(json.dumps([valid])[:-1])
    (pages_dir / "page 3.json").touch()

    folder = str(tmp_path / "out")
    scope = raw.Scope("DRW", "Open", "2025-06-01")
    for _ in range(2):
        report = extract.extract_pages(spark, str(pages_dir), folder, scope)
    assert (report.rows, report.columns, report.last_created) == (
        2,
        31,
        parse_timestamp("2025-01-01"),
    )
    written = read_csv(spark, report.csv_folder, RAW)
    assert (
        collect_sorted(written, "descriptor", "incident_zip", "landmark")
        == [("N/A", "01234", None)] * 2
    )
    quarantine = extract.page_quarantine(spark, folder).read()[extract.PAGE_QUARANTINE]
    assert [
        (page[-6:], *rest) for page, *rest in collect_sorted(quarantine.drop("text"))
    ] == [
        ("1.json", 4, "unreadable_key"),
        ("2.json", None, "malformed_page"),
        ("3.json", None, "malformed_page"),
    ]


def test_extract_reads_only_objects_in_valid_arrays_and_keeps_bad_page_names(
    spark, tmp_path
):
    record = '{"unique_key": "1", "created_date": "2025-01-01T00:00:00", "note": "{", "Note": 1}'
    # All but the first three bodies are intentionally malformed.
    bodies = [
        f"[{record}, {record}]",
        f' [{record}, "{{oops", {json.dumps(record)}, "\\u007b}}", {{}}, [{record}], null]\n',
        "[ ]",
        f'[{record}],"next":"x"',
        f"[{record}],[1]",
        f"[{record}]]",
        record,
        "null",
        None,
    ]
    archive = make_df(spark, "page_id bigint, body string", enumerate(bodies))
    assert collect_sorted(extract.validate_pages(archive)) == [
        (0, "ok", 2, 0, 0, 2, parse_timestamp("2025-01-01")),
        (1, "ok", 2, 1, 1, 2, parse_timestamp("2025-01-01")),
        (2, "empty", 0, 0, 0, 0, None),
        *((page, "malformed", 0, 0, 0, 0, None) for page in range(3, 9)),
    ]
    extract.extract_pages(
        spark, bundle_pages(archive, f"{tmp_path}/pages"), f"{tmp_path}/out"
    )
    quarantine = extract.page_quarantine(spark, f"{tmp_path}/out").read()[
        extract.PAGE_QUARANTINE
    ]
    assert collect_sorted(quarantine, "page") == list(zip("1345678"))


def test_migration_deduplicates_to_first_record_in_file_order(spark, tmp_path):
    # The first and fourth records are intentionally invalid.
    lines = [
        "7,soon,,",
        '7,2025-01-01 08:00:00,,"A\n\nB"',
        "",
        "7,2025-06-01 08:00:00,,C",
        "8,,,",
    ]
    body = [
        ",".join(RAW.columns),
        *(line and line + "," * 27 for line in [*lines, lines[3]]),
    ]
    (tmp_path / "all.csv").write_text("\r\n".join(body), newline="")
    tables = extract.migrate_extract(spark, f"{tmp_path}/all.csv", f"{tmp_path}/out")
    assert collect_sorted(
        tables[extract.MIGRATED], "record_no", "agency", "records"
    ) == [(2, "A\n\nB", 3)]
    assert collect_sorted(tables[extract.MIGRATION_QUARANTINE], "record_no") == [
        (1,),
        (4,),
    ]
    with pytest.raises(CasemartError, match="not a single file"):
        extract.migrate_extract(spark, str(tmp_path), f"{tmp_path}/out")


def test_import_quarantines_bad_records_with_source_file(spark, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    # All but the first record are intentionally invalid.
    lines = [
        "1,2025-01-01 08:00:00,NA",
        "2,2025-02-30 08:00:00,",
        "3,2025-01-01T08:00:00,soon",
    ]
    body = [
        ",".join(RAW.columns),
        *(line + "," * 28 for line in lines),
        "",
        "4,too few",
    ]
    (input_dir / "a.csv").write_text("\r\n".join(body), newline="")
    tables = extract.import_csv_files(spark, str(input_dir), str(tmp_path / "out"))
    assert collect_sorted(tables[extract.IMPORTED], "unique_key", "closed_date") == [
        (1, None)
    ]
    quarantined = collect_sorted(
        tables[extract.FILE_QUARANTINE], "unique_key", "defect", "file", "text"
    )
    assert [row[:2] for row in quarantined] == [
        (2, "unreadable_created_date"),
        (3, "unreadable_closed_date"),
        (4, "wrong_field_count"),
    ]
    assert quarantined[1][2].endswith("a.csv") and "soon" in quarantined[1][3]


def test_union_conforms_batches_to_raw_schema(spark):
    batches = [
        make_df(spark, "extra int, unique_key int", [(0, 1)]),
        make_df(spark, RAW, [make_request(1)]),
    ]
    unioned = raw.union_raw_batches(batches)
    assert dict(unioned.dtypes) == RAW.types
    assert collect_sorted(unioned, "unique_key", "agency") == [(1, "NYPD"), (1, None)]


def test_consecutive_pages_have_no_overlaps_or_gaps(spark, awkward_data):
    raw_df = read_table(spark, awkward_data, RAW)
    first, second = (
        raw.get_page(raw_df, limit=70, offset=offset) for offset in (0, 70)
    )
    assert_same_rows(first.union(second), raw.get_page(raw_df, limit=140))


def test_backfill_resumes_across_tied_timestamps_without_rewriting_batches(
    spark, tmp_path
):
    duplicates = [make_request(99, "2025-09-09T08:00")] * 60
    raw_df = make_df(
        spark,
        RAW,
        duplicates + [make_request(n, f"2025-09-0{1 + n // 9}") for n in range(40)],
    )
    folder = str(tmp_path)
    options = {"page_size": 2, "pages_per_batch": 3, "batches": 4}
    with stopped_after_writing(backfill.BACKFILL_BATCHES, nth=3):
        backfill.backfill(raw_df, folder, **options)
    committed_files = backfill.backfill(
        raw_df, folder, **options | {"batches": 2}
    ).inputFiles()

    entries = backfill.backfill(raw_df, folder, **options)
    assert set(committed_files) < set(entries.inputFiles())
    assert sorted(
        collect_sorted(entries, "position", "unique_key", "batch_no", "page_offset")
    ) == [
        (n + 1, key, n // 6 + 1, n % 6 // 2 * 2)
        for n, key in enumerate([99, *range(39, 16, -1)])
    ]
    with pytest.raises(CasemartError, match="holds a backfill"):
        backfill.backfill(raw_df, folder, page_size=5)


@pytest.mark.parametrize(
    ("compat", "first"),
    [(False, ("Party", "NORTH", "Street")), (True, ("Talk", "SOUTH", "Store"))],
)
def test_only_legacy_loader_matches_members_on_partial_keys(
    spark, tmp_path, compat, first
):
    shared = {
        "complaint_type": "Noise",
        "park_facility_name": "Green",
        "incident_address": "1 ELM",
    }
    rows = [
        make_request(
            2,
            descriptor="Party",
            park_borough="NORTH",
            location_type="Street",
            **shared,
        ),
        make_request(
            1, descriptor="Talk", park_borough="SOUTH", location_type="Store", **shared
        ),
    ]
    report = normalize.load_store(
        spark, make_df(spark, RAW, rows), str(tmp_path), compat=compat
    )
    flat_df = flat_requests(normalize.store_layer(spark, str(tmp_path)).read())
    assert (report.rows_added["location"], report.requests_without_location) == (2, 0)
    assert collect_sorted(
        flat_df, "request_id", "complaint_descriptor", "park_borough", "location_type"
    ) == [
        (1, "Talk", "SOUTH", "Store"),
        (2, *first),
    ]


def test_load_and_flatten_round_trips_deduplicated_rows(spark, tmp_path, awkward_data):
    raw_df = read_table(spark, awkward_data, RAW)
    normalize.load_store(spark, raw_df.repartition(5), str(tmp_path))
    store = normalize.store_layer(spark, str(tmp_path)).read()
    flat_df = flat_requests(store).drop("agency_name")
    flat_df = flat_df.withColumnRenamed("complaint_descriptor", "descriptor")
    assert_same_rows(
        flat_df,
        normalize.to_store_columns(raw.deduplicate_requests(raw_df)).select(
            *flat_df.columns
        ),
    )
    assert collect_sorted(audit_store(store).filter("violations > 0")) == []


@pytest.mark.usefixtures("as_if_large")
def test_ids_are_deterministic_across_task_retries(spark, tmp_path, awkward_data):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    raw_df = read_table(spark, awkward_data, RAW).repartition(3)
    flaky_df = raw_df.mapInArrow(fail_at_end_of_first_attempt, raw_df.schema)
    normalize.load_store(spark, flaky_df, str(tmp_path))
    requests = normalize.store_layer(spark, str(tmp_path)).read()[SERVICE_REQUEST]
    assert_same_rows(requests, run_duckdb(sql.LOAD_NORMALIZED_STORE, awkward_data))


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    layer = normalize.store_layer(spark, str(tmp_path))
    normalize.load_store(
        spark, make_df(spark, RAW, [make_request(1, borough="NORTH")]), layer.folder
    )
    before = dump_layer(layer)
    next_batch = make_df(
        spark, RAW, [make_request(1, borough="EAST"), make_request(2, borough="SOUTH")]
    )
    with stopped_after_writing(SERVICE_REQUEST):
        normalize.load_store(spark, next_batch, layer.folder)
    assert dump_layer(layer) == before

    normalize.load_store(spark, next_batch, layer.folder)
    store = layer.read()
    assert collect_sorted(store[BOROUGH]) == [(0, "NORTH"), (1, "SOUTH"), (2, "EAST")]
    requests = collect_sorted(flat_requests(store), "request_id", "borough_name")
    assert requests == [(1, "NORTH"), (2, "SOUTH")]
    assert not any(
        normalize.load_store(spark, next_batch, layer.folder).rows_added.values()
    )
    assert layer.read().paths == store.paths


def test_load_reports_requests_without_location(spark, tmp_path):
    rows = [
        make_request(1, city="Port"),
        make_request(2),
        make_request(3, latitude=float("nan")),
    ]
    report = normalize.load_store(spark, make_df(spark, RAW, rows), str(tmp_path))
    store = normalize.store_layer(spark, str(tmp_path)).read()
    assert (report.requests_without_location, report.first_without_location) == (2, 2)
    unlocated = normalize.requests_without_location(store[SERVICE_REQUEST], store)
    assert collect_sorted(unlocated) == [(2, 0), (3, 0)]


def test_repair_merges_duplicates_clears_dangling_keys_and_is_idempotent(
    spark, tmp_path
):
    """Merging boroughs makes locations 1 and 2 duplicates; clearing a key does so for 3 and 4."""
    keys = enumerate([1, 4, 7, None])
    locations = [(1, 1, None), (2, 2, float("nan")), (3, 99, None), (4, None, None)]
    tables = {
        BOROUGH: [{"borough_id": 1}, {"borough_id": 2}],
        LOCATION: [
            dict(zip(["location_id", "borough_id", "latitude"], row))
            for row in locations
        ],
        SERVICE_REQUEST: [{"request_id": n, "location_id": key} for n, key in keys],
    }
    store = read_store(spark, write_data_folder(tmp_path / "data", tables))
    repaired = repair.repair_store(store, f"{tmp_path}/once")
    assert collect_sorted(
        repair.keys_with_states(repaired), "request_id", "location_id", "location_state"
    ) == [
        (0, 2, "merged"),
        (1, 4, "kept"),
        (2, None, "cleared"),
        (3, None, "absent"),
    ]
    expected_merges = [("borough", 1, 2), ("location", 1, 2), ("location", 3, 4)]
    assert collect_sorted(repaired[repair.MERGED_IDS]) == expected_merges
    assert collect_sorted(repaired[repair.UNLOCATED]) == [(2, 7), (3, None)]
    repaired_twice = repair.repair_store(repaired, f"{tmp_path}/twice")
    for table in tables:
        assert_same_rows(repaired_twice[table], repaired[table])


def test_sync_is_atomic_and_idempotent_and_preserves_surrogate_keys(spark, tmp_path):
    def make_store(name, agency_name, **request_specs):
        defaults = {
            "created_timestamp": parse_timestamp("2025-09-01"),
            "resolution_description": "",
        }
        defaults["agency_id"] = 1
        requests = [
            defaults
            | {
                "request_id": ord(key),
                "closed_timestamp": parse_timestamp(closed),
                "channel": channel,
            }
            for key, (closed, channel) in request_specs.items()
        ]
        agency = {"agency_id": 1, "agency_code": "NYPD", "agency_name": agency_name}
        tables = {AGENCY: [agency], SERVICE_REQUEST: requests}
        return read_store(spark, write_data_folder(tmp_path / name, tables))

    quick = ("2025-09-02", "PHONE")
    slow = ("2025-09-03", "APP")
    folding = Folding(threshold=0)
    layer = star.star_layer(spark, f"{tmp_path}/star")
    star.rebuild_star(
        make_store("old", "Police", b=quick, c=quick, d=quick), layer.folder, folding
    )
    store = make_store("new", "Patrol", a=slow, b=quick, c=slow, d=("2025-09-02", None))
    before = dump_layer(layer)
    with stopped_after_writing(FACT):
        sync.sync_star(store, layer.folder, folding)
    assert dump_layer(layer) == before

    change_log = sync.sync_star(store, layer.folder, folding)
    synced = layer.read()
    assert collect_sorted(
        sync.facts_with_action(synced, change_log),
        "action",
        "fact_id",
        "wait_time_days",
    ) == [
        ("deleted", ord("d"), 1),
        ("inserted", ord("a"), 2),
        ("kept", ord("b"), 1),
        ("updated", ord("c"), 2),
    ]
    assert collect_sorted(synced[DIM_CHANNEL]) == [(0, "PHONE"), (1, "APP")]
    assert collect_sorted(synced[DIM_AGENCY]) == [(0, "NYPD", "PATROL")]
    assert collect_sorted(synced[star.UNKEYED], "request_id") == [(ord("d"),)]
    assert sync.sync_star(store, layer.folder, folding).count() == 0
    assert layer.read().paths == synced.paths


def test_store_audit_counts_constraint_violations(spark, tmp_path):
    layer = normalize.store_layer(spark, str(tmp_path))
    agencies = [(1, "A", None), (1, "A", None), (None, None, None), (None, None, None)]
    requests = [
        {"request_id": n, "agency_id": agency}
        for n, agency in enumerate([1, 2, 2, None])
    ]
    with layer.load() as load:
        load.append(AGENCY, make_df(spark, AGENCY.ddl, agencies))
        load.append(SERVICE_REQUEST, make_df(spark, SERVICE_REQUEST, requests))
    assert collect_sorted(audit_store(layer.read()).filter("violations > 0")) == [
        ("agency", "primary_key", "agency_id", 3),
        ("agency", "unique", "agency_code", 1),
        ("service_request", "foreign_key", "agency_id", 2),
    ]


def test_cleaning_reports_null_counts_and_value_shares(spark, tmp_path, awkward_data):
    report = clean_store(spark, read_store(spark, awkward_data), str(tmp_path))
    expected_nulls = run_duckdb(sql.PROFILE_NULLS, awkward_data)
    expected_shares = run_duckdb(sql.PROFILE_LOW_CARDINALITY, awkward_data)
    assert sorted(map(tuple, report.null_counts)) == sorted(
        collect_sorted(expected_nulls)
    )
    assert sorted(map(tuple, report.value_shares)) == sorted(
        collect_sorted(expected_shares)
    )


@pytest.fixture
def small_star(spark, tmp_path):
    rows = [
        cleaned(1),
        cleaned(2, complaint_type="NOISE"),
        cleaned(3, channel=None, bbl="007"),
    ]
    star.load_star(spark, make_df(spark, CLEANED, rows), str(tmp_path))
    return star.star_layer(spark, str(tmp_path))


def test_star_load_quarantines_unkeyed_rows_and_skips_null_complaint_types(small_star):
    tables = small_star.read()
    assert collect_sorted(tables[star.UNKEYED], "request_id", "bbl") == [(3, "007")]
    assert collect_sorted(tables[DIM_COMPLAINT]) == [(1, "NOISE", None)]
    facts = collect_sorted(tables[FACT], "fact_id", "complaint_key", "wait_time_hours")
    assert facts == [(1, None, 36.0), (2, 1, 36.0)]
    assert [row.violations for row in audit_star(tables).collect()] == [0] * 29


def test_star_audit_counts_constraint_violations(spark, small_star):
    first_fact = min(collect_sorted(small_star.read()[FACT]))
    with small_star.load() as load:
        load.clear(DIM_CHANNEL)
        load.append(DIM_COMPLAINT, make_df(spark, DIM_COMPLAINT.ddl, [(5, None, None)]))
        load.append(
            FACT, make_df(spark, FACT.ddl, [first_fact, (9, None, *first_fact[2:])])
        )
    assert collect_sorted(audit_star(small_star.read()).filter("violations > 0")) == [
        ("dim_complaint", "not_null", "complaint_type", 1),
        ("fact_service_request", "foreign_key", "channel_key", 4),
        ("fact_service_request", "not_null", "date_key", 1),
        ("fact_service_request", "primary_key", "fact_id", 1),
    ]


def test_rejected_or_failed_batch_leaves_star_unchanged(spark, small_star):
    def load_batch(*rows, **options):
        batch = make_df(spark, CLEANED, [cleaned(9, channel="KIOSK"), *rows])
        star.load_star(spark, batch, small_star.folder, **options)

    before = dump_layer(small_star)
    with pytest.raises(ConstraintError, match="stored already, such as 2"):
        load_batch(cleaned(2))
    with pytest.raises(ConstraintError, match="primary_key rule on fact_id"):
        load_batch(cleaned(9))
    with pytest.raises(ConstraintError, match="not_null rule on wait_time_hours"):
        load_batch(cleaned(8, waittime=None))
    with pytest.raises(ConstraintError, match="1 requests lack"):
        load_batch(cleaned(8, agency_name=None), strict=True)
    with stopped_after_writing(FACT):
        load_batch()
    assert dump_layer(small_star) == before
    load_batch(cleaned(3, channel=None))
    assert collect_sorted(small_star.read()[DIM_CHANNEL]) == [
        (0, "PHONE"),
        (1, "KIOSK"),
    ]
    assert collect_sorted(small_star.read()[star.UNKEYED], "request_id") == [(3,)]


def test_star_and_store_produce_same_reports(spark, tmp_path, awkward_data):
    store = read_store(spark, awkward_data)
    added = star.rebuild_star(store, str(tmp_path))
    assert (
        added[FACT.name] + rejected_requests(store).count()
        == store[SERVICE_REQUEST].count()
    )
    for name in reports.REPORTS:
        assert_same_rows(
            reports.select_report(
                reports.run_reports(spark, str(tmp_path), [name]), name
            ),
            reports.select_report(reports.reports_from_store(store, [name]), name),
        )


def test_pipeline_resumed_after_each_stage_failure_matches_uninterrupted_run(
    spark, tmp_path, awkward_data, monkeypatch
):
    workspace = stages.Workspace(spark, str(tmp_path))
    pages_path = table_path(awkward_data, PAGE_ARCHIVE)

    def clean_then_fail(*args):
        clean_store(*args)
        raise SimulatedClusterFailure

    for table in (extract.PAGE_QUARANTINE, SERVICE_REQUEST):
        with stopped_after_writing(table):
            stages.run_stages(workspace, pages_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedClusterFailure):
        patch.setattr(stages, "clean_store", clean_then_fail)
        stages.run_stages(workspace, pages_path)
    for table in (FACT, reports.ALL_REPORTS):
        with stopped_after_writing(table):
            stages.run_stages(workspace, pages_path)

    assert stages.run_stages(workspace, pages_path) == ["report"]
    result = workspace.reports.read()[reports.ALL_REPORTS]
    assert_same_rows(result, run_duckdb(sql.RUN_ALL_STAGES, awkward_data))
    assert stages.run_stages(workspace, pages_path, only="clean") == ["clean"]
    assert stages.run_stages(workspace, pages_path) == ["star", "report"]


def test_refresh_never_mixes_old_and_new_rows(spark, tmp_path):
    def refresh(*keys, clear=True):
        closure_fields = {
            "closed_date": parse_timestamp("2025-09-02"),
            "resolution_description": "",
        }
        key_fields = {"agency_name": "Police", "open_data_channel_type": "PHONE"}
        raw_df = make_df(
            spark,
            RAW,
            [make_request(key, **closure_fields, **key_fields) for key in keys],
        )
        row_counts = stages.refresh_layers(
            workspace, raw_df if keys else None, clear=clear
        )
        return {name: (before, after) for name, before, after in row_counts.collect()}

    workspace = stages.Workspace(spark, str(tmp_path))
    assert refresh(1, 2)[FACT.name] == (0, 2)
    before = dump_layer(workspace.store)
    with stopped_after_writing(FACT):
        refresh(3)
    assert dump_layer(workspace.store) == before
    assert refresh(3)[FACT.name] == (2, 1)
    append_counts = refresh(3, 4, clear=False)
    assert append_counts[SERVICE_REQUEST.name] == append_counts[FACT.name] == (1, 2)
    assert collect_sorted(workspace.star.read()[FACT], "fact_id") == [(3,), (4,)]
    assert {after for _, after in refresh().values()} == {0}


def test_summary_refresh_rewrites_only_affected_days(spark, tmp_path):
    date_pairs = [("09-01", "09-02"), ("09-03", "09-04"), ("09-03", "12-02")]
    rows = [
        {
            "created_timestamp": parse_timestamp(f"2025-{created}"),
            "closed_timestamp": parse_timestamp(f"2025-{closed}"),
            "resolution_description": "",
        }
        for created, closed in date_pairs
    ]
    store = {SERVICE_REQUEST: make_df(spark, SERVICE_REQUEST, rows)}
    folder = str(tmp_path)
    refresh_summary(store, folder, run=1, closed_before="2025-12-01")
    initial_files = set(read_summary(spark, folder).inputFiles())
    for _ in range(2):
        refresh_summary(store, folder, run=2, closed_from="2025-12-01")
        summary = read_summary(spark, folder)
        assert collect_sorted(summary, "count", "last_run") == [(1, 1), (2, 2)]
        assert len(initial_files & set(summary.inputFiles())) == 1

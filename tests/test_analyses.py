"""Edge-case tests for the analysis queries, using synthetic data and hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

import pytest
from pytest import approx

from casemart.catalog import QUERIES
from casemart.operators import components
from casemart.schemas import (
    AGENCY,
    BOROUGH,
    COMPLAINT,
    FEED,
    LOCATION,
    RAW,
    RULES,
    SERVICE_REQUEST,
)
from tests.support import parse_timestamp, collect_sorted, write_data_folder

MONDAY = parse_timestamp("2025-09-01")
BOROUGHS = {1: "North", 2: "unspecified", 3: "South"}


def make_request(day_offset=0.0, hours=1.0, **fields):
    """Build a request created `day_offset` days after MONDAY, closed `hours` later (None: open)."""
    created = MONDAY + timedelta(days=day_offset)
    closed = None if hours is None else created + timedelta(hours=hours)
    defaults = {
        "channel": "PHONE",
        "agency_id": 1,
        "complaint_id": 0,
        "resolution_description": "",
    }
    return {
        "created_timestamp": created,
        "closed_timestamp": closed,
        **defaults,
        **fields,
    }


def place(location_id, x=None, y=None, **fields):
    coordinates = {"x_coordinate_state_plane": x, "y_coordinate_state_plane": y}
    return {"location_id": location_id, **coordinates, **fields}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on test data. Complaint IDs 0-3 have types a-d."""

    def run_query(query_name, requests=(), locations=(), extra_tables=None):
        tables = {
            SERVICE_REQUEST: [
                {"request_id": n, **row} for n, row in enumerate(requests)
            ],
            LOCATION: locations,
            AGENCY: [{"agency_id": 1, "agency_code": "pd", "agency_name": "Police"}],
            BOROUGH: [
                {"borough_id": n, "borough_name": name} for n, name in BOROUGHS.items()
            ],
            COMPLAINT: [
                {"complaint_id": n, "complaint_type": t} for n, t in enumerate("abcd")
            ],
        }
        return collect_sorted(
            QUERIES[query_name](
                spark, write_data_folder(tmp_path, tables | (extra_tables or {}))
            )
        )

    return run_query


@pytest.fixture(params=["in one task", "by contraction"])
def any_component_method(request, monkeypatch):
    if request.param == "by contraction":
        force_contraction = partial(components.connected_components, links_per_task=0)
        monkeypatch.setattr(components, "connected_components", force_contraction)


def test_survival_curve_censors_closures_after_latest_creation(answer):
    waits = [1.5, 24, 24.001, None, -1]
    result = answer(
        "closure_survival_curve",
        [*(make_request(0, h) for h in waits), make_request(1, None)],
    )
    assert result == [("PD", 1, 4, 1, 0.75), ("PD", 24, 3, 1, approx(0.5))]


def test_trend_metrics_start_on_days_7_and_29_and_spike_threshold_is_exclusive(answer):
    daily_counts = {0: 1, 7: 3, 1: 4, 28: 2, 29: 3, 30: 1}
    result = answer(
        "daily_volume_trend",
        [make_request(d) for d, n in daily_counts.items() for _ in range(n)],
    )
    by_day = {(day - MONDAY.date()).days: metrics for _, day, *metrics in result}
    assert sorted(by_day) == list(range(31))
    assert [by_day[day] for day in (5, 6, 27, 28, 29, 30)] == [
        [0, None, None, False],
        [0, 5 / 7, None, False],
        [0, 0, None, False],
        [2, 2 / 7, 1, False],
        [3, 5 / 7, 1, True],
        [1, 6 / 7, 0, False],
    ]


def test_backlog_fills_date_gaps_and_ends_on_last_creation_date(answer):
    requests = [
        make_request(0, 1),
        make_request(0, 24),
        make_request(0, None),
        make_request(3, 99),
        make_request(9, -1),
    ]
    assert [row[1:] for row in answer("open_backlog_daily", requests)] == [
        (date(2025, 9, 1), 3, 1, 2),
        (date(2025, 9, 2), 0, 1, 1),
        (date(2025, 9, 3), 0, 0, 1),
        (date(2025, 9, 4), 1, 0, 2),
    ]


def test_workload_at_intake_window_boundaries(answer):
    requests = [make_request(0, hours) for hours in (0, 12, 36, 48, None, -1)]
    requests += [
        make_request(0.5, 0),
        make_request(0.5, None),
        make_request(1.5),
        make_request(1.5, agency_id=None),
    ]
    assert answer("workload_at_intake", requests) == [
        *((n, hours, 0, 0, None) for n, hours in enumerate([0, 12, 36, 48, None])),
        (6, 0, 3, 2, 6),
        (7, None, 3, 2, 6),
        (8, 1, 3, 1, 36),
        (9, 1, 0, 0, None),
    ]


def test_chronic_address_requires_three_distinct_days(answer):
    locations = [
        place(n, incident_address="1 ELM", zip=z)
        for n, z in enumerate([None, None, "2"])
    ]
    incidents = [
        (0, 0, 1),
        (0.5, 0, 1),
        (1, 1, 0),
        (3, 1, 0),
        (0, 2, 0),
        (1, 2, 0),
        (1.9, 2, 0),
    ]
    requests = [
        make_request(day, None, location_id=location_id, complaint_id=complaint_id)
        for day, location_id, complaint_id in incidents
    ]
    assert answer("chronic_addresses", requests, locations) == [
        ("1 ELM", None, 4, 3, 2, MONDAY, MONDAY + timedelta(days=3), "A")
    ]


def test_association_requires_minimum_support_of_five_baskets(answer):
    baskets = [(0, 1, 1)] * 5 + [(0, 2)] * 4 + [(3,)]
    locations = [place(n, incident_address=str(n)) for n in range(10)]
    requests = [
        make_request(location_id=n, complaint_id=item)
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    assert answer("complaint_associations", requests, locations) == [
        ("A", "B", 5, approx(5 / 9), approx(10 / 9)),
        ("B", "A", 5, 1, approx(10 / 9)),
    ]


def test_hotspot_grid_aggregates_cells_and_neighbours(answer):
    points = [
        (999.9, 1),
        (1, 999),
        (1000, 1000),
        (2000, 2999),
        (0, 5),
        (5, 1e7),
        (float("nan"), 5),
    ]
    requests = [make_request(hours=n + 1, location_id=n) for n in range(7)]
    assert answer(
        "hotspot_grid", requests, [place(n, *p) for n, p in enumerate(points)]
    ) == [
        (0, 0, 2, 2, 1.5, 3),
        (1, 1, 1, 1, 3, 4),
        (2, 2, 1, 1, 4, 2),
    ]


@pytest.mark.usefixtures("any_component_method")
def test_diagonally_adjacent_cells_form_one_region(answer):
    """The mean count is exactly 2. Cell (3, 3) is below it, so it does not connect the regions."""
    counts = {(0, 2): 2, (1, 1): 2, (2, 2): 3, (3, 3): 1, (4, 4): 2}
    locations = [
        place(n, 1000 * x + 1, 1000 * y + 1) for n, (x, y) in enumerate(counts)
    ]
    requests = [
        make_request(location_id=n)
        for n, count in enumerate(counts.values())
        for _ in range(count)
    ]
    assert answer("hotspot_regions", requests, locations) == [
        (0, 2, 2, 0, 2, 3, 7),
        (1, 1, 2, 0, 2, 3, 7),
        (2, 2, 3, 0, 2, 3, 7),
        (4, 4, 2, 4, 4, 1, 2),
    ]


@pytest.mark.usefixtures("any_component_method")
def test_duplicate_locations_match_transitively_on_bbl_and_normalized_address(answer):
    addresses = [
        ("7", "1", "1 elm"),
        ("8", "1", " 1\t ELM"),
        ("8", None, None),
        ("", "2", "1 ELM"),
    ]
    addresses += [("", None, "1 ELM"), (None, "1", " "), (None, "1", "")]
    locations = [
        place(n, bbl=b, zip=z, incident_address=a)
        for n, (b, z, a) in enumerate(addresses)
    ]
    assert answer("resolve_duplicate_locations", [], locations) == [
        *((n, 0, 3) for n in range(3)),
        *((n, n, 1) for n in range(3, 7)),
    ]


@pytest.mark.usefixtures("any_component_method")
def test_phrases_with_shared_subjects_cluster_into_one_theme(answer):
    texts = [
        "The pin lies at sea",
        "The pin was not found",
        "The door was not found",
    ] * 2
    texts += ["The door stands elsewhere", "A dog ran off"] * 2
    result = answer(
        "suggest_resolution_rules",
        [make_request(resolution_description=t) for t in texts],
    )
    assert sorted(row[1:4] for row in result) == [
        (2, "dog ran off", 2),
        (8, "door stands elsewhere", 2),
        (8, "not found", 4),
        (8, "pin lies at sea", 2),
    ]


@pytest.fixture
def three_facts():
    """Provide 1h and 3h waits in a rare borough, and 8h a month later in the unspecified one."""
    requests = [make_request(0, 1, location_id=1), make_request(0, 3, location_id=1)]
    requests += [
        make_request(30, 8, location_id=2),
        make_request(0, 99, location_id=1, channel=None),
    ]
    return requests, [
        place(1, borough_id=1, board_id="07", zip="01"),
        place(2, borough_id=2),
    ]


def test_cube_includes_all_subtotals(answer, three_facts):
    result = answer("wait_cube", *three_facts)
    assert len(result) == 12 * 2 + 4
    assert [row for row in result if row[0] in (0, 7, 15)] == [
        (0, "OTHER", "OTHER", "OTHER", date(2025, 9, 1), 2, 1, 2),
        (0, "UNSPECIFIED", "OTHER", "OTHER", date(2025, 10, 1), 1, 0, 8),
        (15, None, None, None, None, 3, approx((26 / 3) ** 0.5), 4),
        (7, "OTHER", None, None, None, 2, 1, 2),
        (7, "UNSPECIFIED", None, None, None, 1, 0, 8),
    ]


def test_rollup_distinguishes_null_groups_from_subtotals(answer, three_facts):
    assert answer("wait_geography_rollup", *three_facts) == [
        (0, None, None, None, 3, approx((26 / 3) ** 0.5), 4),
        (1, "OTHER", None, None, 2, 1, 2),
        (1, "UNSPECIFIED", None, None, 1, 0, 8),
        (2, "OTHER", "OTHER", None, 2, 1, 2),
        (2, "UNSPECIFIED", None, None, 1, 0, 8),
        (3, "OTHER", "OTHER", "01", 2, 1, 2),
        (3, "UNSPECIFIED", None, None, 1, 0, 8),
    ]


def test_single_group_explains_no_variance(answer, three_facts):
    result = {
        report: metrics
        for report, *metrics in answer("wait_variance_explained", *three_facts)
    }
    assert result == {
        **dict.fromkeys(["borough", "weekday", "month"], [2, 3, approx(24 / 26)]),
        **dict.fromkeys(
            ["channel", "location_type", "city", "complaint_type"], [1, 3, 0]
        ),
    }


def test_wait_equal_to_threshold_is_not_an_outlier(answer):
    """The quartiles are 2 and 4 hours, so the outlier threshold (Q3 + 3 * IQR) is 10 hours."""
    waits = {0: [1, 2, 3, 4, 10], 1: [1, 2, 3, 4, 10 + 1 / 3600], 2: [1000]}
    requests = [
        make_request(0, hours, complaint_id=complaint_id)
        for complaint_id in waits
        for hours in waits[complaint_id]
    ]
    assert answer("wait_outliers", requests) == [(9, "B", 36_001, 36_000)]


def test_weekday_hour_load_wraps_from_sunday_to_monday(answer):
    result = answer(
        "weekday_hour_load",
        [make_request(6.99, 0.5), make_request(0, 2), make_request(0, None)],
    )
    assert len(result) == 168
    active_hours = [(0, 0, 1, 1, 2), (0, 2, 0, 1, None), (6, 23, 1, 0, 0.5)]
    assert [row for row in result if row[2:] != (0, 0, None)] == active_hours


def test_top_complaints_breaks_ties_by_name_and_computes_shares_before_limit(answer):
    complaint_ids = [3, 3, 2, 1, 0, None]
    requests = [
        make_request(0, n, complaint_id=complaint_id, location_id=1)
        for n, complaint_id in enumerate(complaint_ids)
    ]
    assert answer(
        "top_complaints_per_board", requests, [place(1, borough_id=1, board_id="x")]
    ) == [
        ("NORTH", "X", 1, "D", 2, 0.4, 0.5),
        ("NORTH", "X", 2, "A", 1, 0.2, 4),
        ("NORTH", "X", 3, "B", 1, 0.2, 3),
    ]


def test_rule_counts_as_overridden_only_by_a_different_outcome(answer):
    rules = [(1, "X", "cat"), (2, "X", "cats"), (3, "Y", "dog"), (4, "Y", "emu")]
    requests = [
        make_request(resolution_description=t)
        for t in ["CATS, dog", "dog dog", "cow", None]
    ]
    extra_tables = {RULES: [dict(zip(RULES.columns, rule)) for rule in rules]}
    assert answer("resolution_rule_coverage", requests, extra_tables=extra_tables) == [
        (1, "X", 1, 1, 0),
        (2, "X", 1, 0, 0),
        (3, "Y", 2, 1, 1),
        (4, "Y", 0, 0, 0),
    ]


def test_citywide_mix_includes_requests_without_borough(answer):
    arrest_request = make_request(
        location_id=1, resolution_description="They made an arrest"
    )
    requests = [
        arrest_request,
        make_request(location_id=1),
        make_request(),
        make_request(),
    ]
    assert answer(
        "resolution_mix_by_complaint", requests, [place(1, borough_id=3)]
    ) == [
        ("A", "SOUTH", "ENFORCEMENT_ACTION", 1, 0.5, 0.25),
        ("A", "SOUTH", "NO_VIOLATION_FOUND", 1, 0.5, 0.75),
        ("A", None, "NO_VIOLATION_FOUND", 2, 1, 0.75),
    ]


def test_append_changes_existing_rows_only_when_value_crosses_rare_threshold(answer):
    counts = {0: (100, 1), 1: (99, 1), 2: (101, 1), 3: (0, 101)}
    requests = [
        make_request(day, complaint_id=complaint_id)
        for complaint_id, (existing_count, appended_count) in counts.items()
        for day in [-0.001] * existing_count + [0] * appended_count
    ]
    assert answer("fold_changes_after_append", requests) == [
        ("complaint_type", "A", 100, 101)
    ]


def test_cleaning_trace_reports_case_changes_and_rare_value_grouping(answer):
    requests = [
        make_request(channel="Other", location_id=1),
        *[make_request(complaint_id=None)] * 101,
    ]
    locations = [place(1, borough_id=2)]
    result = answer(
        "trace_cleaning_changes", [make_request(0, None), *requests], locations
    )
    assert sorted(result)[:3] == [
        (0, False, None, None),
        (1, True, "agency_code,agency_name,borough_name,channel", "complaint_type"),
        (2, True, "agency_code,agency_name", ""),
    ]


def test_mean_wait_change_decomposes_into_mix_and_speed_effects(answer):
    """The mean wait increases from 4 to 5.5 hours."""
    waits = [(0, 0, 2), (0, 1, 6), (30, 0, 4), (30, 1, 6), (30, 1, 6), (30, 2, 6)]
    requests = [
        make_request(day, hours, complaint_id=complaint_id)
        for day, complaint_id, hours in waits
    ]
    assert [row[1:] for row in answer("monthly_wait_change", requests)] == [
        ("A", 0.25, 4, -0.75, 0.75),
        ("B", 0.5, 6, 0, 0),
        ("C", 0.25, 6, 1.5, 0),
    ]


def test_funnel_assigns_each_raw_row_to_first_matching_category(answer):
    valid_row = {
        "created_date": MONDAY,
        "closed_date": MONDAY,
        "agency": "NYPD",
        "status": "Closed",
    }
    valid_row |= {"resolution_description": "", "open_data_channel_type": "PHONE"}
    overrides = [
        {},
        {"agency": None},
        {"closed_date": None, "resolution_description": None},
    ]
    overrides += [
        {"closed_date": MONDAY - timedelta(seconds=0.5)},
        {"resolution_description": None},
    ]
    overrides += [
        {"open_data_channel_type": None},
        {"created_date": parse_timestamp("2026-01-01")},
    ]
    rows = [
        valid_row | {"unique_key": n} | override for n, override in enumerate(overrides)
    ]
    assert answer("stage_row_funnel", extra_tables={RAW: [*rows, rows[0]]}) == [
        (date(2025, 9, 1), 7, 1, 1, 1, 1, 1, 1, 1),
        (date(2026, 1, 1), 1, 1, 0, 0, 0, 0, 0, 0),
    ]


def feed(*versions):
    """Build the feed table from (key, update day, delivery day, wait hours or None if open)."""
    return {
        FEED: [
            {
                "delivery_id": delivery_id,
                "unique_key": key,
                "created_date": MONDAY,
                "closed_date": (
                    None if hours is None else MONDAY + timedelta(hours=hours)
                ),
                "resolution_action_updated_date": MONDAY + timedelta(days=update_day),
                "delivered_at": MONDAY + timedelta(days=delivery_day),
                "resolution_description": "",
            }
            for delivery_id, (key, update_day, delivery_day, hours) in enumerate(
                versions
            )
        ]
    }


def test_delivery_lag_uses_first_delivery_of_each_version(answer):
    deliveries = feed(
        (1, 0, 9, None), (1, 0, 0.5, None), (2, 6, 7, None), (1, 7, 7, None)
    )
    assert answer("feed_delivery_lag", extra_tables=deliveries) == [
        (date(2025, 9, 1), 2, 18, approx(22.8), approx(23.88), 24),
        (date(2025, 9, 8), 1, 0, 0, 0, 0),
    ]


def test_reopen_rates_breaks_timestamp_ties_by_delivery_order(answer):
    tied_versions = [(1, 0, 0, 1), (1, 0, 0, None), (2, 0, 0, None), (2, 0, 0, 1)]
    deliveries = feed(
        *tied_versions, (3, 0, 0, 1), (3, 1, 1, None), (3, 2, 2, None), (4, 0, 0, None)
    )
    assert answer("reopen_rates", extra_tables=deliveries) == [
        ("NO_VIOLATION_FOUND", 3, 2, 2 / 3, 12)
    ]


def test_published_month_is_restated_only_by_later_deliveries(answer):
    """Request 1 reopens on October 1 and closes again in December. November has no deliveries."""
    deliveries = feed(
        (1, 0, 0, 2), (2, 0, 0, 4), (1, 5, 30, None), (1, 9, 95, 8), (2, -1, 95, 99)
    )
    assert sorted(answer("wait_report_history", extra_tables=deliveries)) == [
        (date(2025, 10, 1), date(2025, 9, 1), 2, 1, 3),
        (date(2025, 11, 1), date(2025, 9, 1), 1, 0, 4),
        (date(2026, 1, 1), date(2025, 9, 1), 2, 2, 6),
    ]

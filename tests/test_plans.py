"""Tests for physical plan properties that matter at scale but are not visible in query results."""

from __future__ import annotations

import re

import pytest

from casemart.catalog import QUERIES
from casemart.plans.clean import Cleaner
from casemart.plans.star import build_facts
from casemart.sources.dataset import read_store
from tests.support import sample_data_dir, session_settings

# The JVM does not JIT-compile methods above this size, so they run several times slower.
MAX_COMPILED_BYTES = 8_000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            QUERIES[name](spark, sample_data_dir("sf0.01")).explain()
        return capsys.readouterr().out

    return explain


def test_report_prunes_unused_tables_and_columns(plan_of):
    schemas = "".join(re.findall(r"ReadSchema: (\S+)", plan_of("wait_by_channel")))
    assert set(re.findall(r"(\w+):", schemas)) == {
        *("created_timestamp", "closed_timestamp", "channel", "resolution_description"),
        *("agency_id", "agency_code", "agency_name"),
    }


def test_pagination_pushes_down_filters_and_avoids_global_sort(plan_of):
    plan = plan_of("newest_page")
    assert "EqualTo(agency,NYPD)" in plan and "LessThan(created_date" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 1, Partial", plan_of("reconcile_extract_with_store")
    )


def test_filter_does_not_duplicate_json_parsing(plan_of):
    """Each page and each record is parsed once. A third parse runs only for suspect pages."""
    plan = plan_of("scan_request_pages")
    assert (plan.count("from_json("), plan.count("THEN from_json(")) == (3, 1)


@pytest.mark.usefixtures("as_if_large")
def test_build_facts_does_not_shuffle_description_or_address_columns(spark, capsys):
    build_facts(Cleaner(read_store(spark, sample_data_dir("sf0.01")))).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not re.search(
        "resolution_description|street|address", "".join(shuffle_inputs)
    )
    assert plan.count("store_location.parquet") == 1 and "store_park" not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["wait_by_city", "fold_rare_categories", "profile_nulls"]
)
def test_requests_are_aggregated_before_location_join(plan_of, name):
    """Profiling queries count by location in one of their two grouping sets."""
    keys_pattern = r"(location_id#\d+L|[^\]]*location_id#\d+L, spark_grouping_id#\d+L)"
    plan = plan_of(name)
    assert re.search(
        rf"HashAggregate\(keys=\[{keys_pattern}\], functions=\[partial_", plan
    )
    assert plan.count("store_request.parquet") == 1


def test_small_parent_tables_are_broadcast(plan_of):
    plan = plan_of("denormalize_requests")
    assert plan.count("BroadcastHashJoin") == 5 and "hashpartitioning" not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["denormalize_requests", "unmatched_locations", "hotspot_grid"]
)
def test_large_tables_avoid_broadcast_single_partition_and_cross_join(plan_of, name):
    assert not re.search("Broadcast|SinglePartition|Cartesian|Python", plan_of(name))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["nearby_duplicate_requests", "repeat_after_closure", "workload_at_intake"]
)
def test_slices_are_aggregated_before_broadcast_or_single_partition_exchange(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    subplans = re.findall(
        r"(?:BroadcastExchange|SinglePartition).*?FileScan", plan, re.S
    )
    assert subplans
    assert all(
        re.search(r"Aggregate\(keys?=\[_slice#\d+\]", subplan) for subplan in subplans
    )


def test_proximity_search_shuffles_tiles_before_exploding_cells(plan_of):
    plan = plan_of("nearby_duplicate_requests")
    final_stage = plan[: plan.index("Exchange")]
    assert final_stage.count("Generate") == plan.count("Generate") == 2


def test_cleaning_codegen_stays_within_jit_limit(spark, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        Cleaner(read_store(spark, sample_data_dir("sf0.01"))).requests().explain(
            "codegen"
        )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_BYTES

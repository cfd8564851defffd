"""Clean the normalized store into one analysis-ready row per valid request."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, upper

from casemart.functions.outcomes import Classifier
from casemart.functions.times import (
    SECONDS_PER_DAY,
    calendar_parts,
    timestamp_literal,
    seconds_between,
)
from casemart.operators.folding import (
    OTHER,
    UNSPECIFIED,
    CategoryRewriter,
    Folding,
    count_values,
)
from casemart.operators.lookup import repartition_if_small
from casemart.plans.flatten import (
    CAN_BE_KEYED,
    IS_VALID,
    get_stored_requests,
    get_valid_requests,
    get_weighted_values,
    with_attributes,
)
from casemart.plans.normalize import store_layer
from casemart.plans.profiles import compute_folded_shares, null_counts
from casemart.schemas import CLEANED, FLAT, LOCATION, SERVICE_REQUEST, Tables
from casemart.session import run_concurrently
from casemart.sources.csv_files import write_csv
from casemart.sources.scratch import materialize, scratch_scope

# Categorical columns of the flat table. Values are upper-cased and rare ones are folded into OTHER.
CATEGORY_COLUMNS = (
    "agency_code",
    "agency_name",
    "complaint_type",
    "complaint_descriptor",
    "location_type",
    "board_id",
    "borough_name",
    "channel",
    "park_facility_name",
    "park_borough",
    "city",
)
_AGENCY_ATTRIBUTES = ["agency_code", "agency_name"]


@dataclass(frozen=True)
class CleaningReport:
    """Null counts (up to one row per column) and value shares (up to ten per category column)."""

    null_counts: list[Row]
    value_shares: list[Row]


class Cleaner:
    """Cleans requests using category frequencies computed once for the whole store.

    Folding depends on all valid requests, so new requests can change previously cleaned rows. Use
    `find_newly_frequent_values` to check for this after appending to the store.
    """

    def __init__(
        self,
        store: Tables,
        folding: Folding = Folding(),
        classifier: Classifier = Classifier(),
        counts: DataFrame | None = None,
    ) -> None:
        """If given, `counts` must hold the `category_counts` of every column requested later."""
        self.store, self.folding = store, folding
        counts = category_counts(store) if counts is None else counts
        self.mapping = materialize(folding.mapping(counts))
        self.fold = CategoryRewriter(self.mapping, CATEGORY_COLUMNS)
        self._classifier = classifier

    def requests(self, where: Column | str = "true") -> DataFrame:
        """Return the 43 cleaned columns for valid requests, applying `where` before the joins."""
        return self.clean(self.store, where)

    def clean(self, subset: Tables, where: Column | str = "true") -> DataFrame:
        """Apply the same cleaning as `requests` to a subset of the store."""
        valid = repartition_if_small(
            subset[SERVICE_REQUEST].filter(IS_VALID).filter(where)
        )
        flat = with_attributes(valid, subset, FLAT.columns, self.fold)
        return with_features(flat, self._classifier)

    def keyed_requests(self, attributes: Sequence[str]) -> DataFrame:
        """Return fact-eligible requests with wait time, outcome and only the given `attributes`.

        Classification runs before the joins to avoid shuffling resolution descriptions.
        """
        valid = self._classifier.classify(
            repartition_if_small(self.store[SERVICE_REQUEST].filter(IS_VALID))
        )
        request_columns = [
            "request_id",
            "created_timestamp",
            "channel",
            "resolution_type",
        ]
        foreign_keys = [table.key for table in SERVICE_REQUEST.parents]
        projected = valid.select(
            *request_columns, *foreign_keys, _wait_days().alias("waittime")
        )
        required_columns = [*_AGENCY_ATTRIBUTES, *attributes]
        return with_attributes(
            projected, self.store, required_columns, self.fold
        ).filter(CAN_BE_KEYED)

    def unkeyed_requests(self) -> DataFrame:
        """Return the 43 cleaned columns for the few valid requests that are not fact-eligible."""
        unkeyed = get_valid_requests(self.store, _AGENCY_ATTRIBUTES).filter(
            f"NOT ({CAN_BE_KEYED})"
        )
        requests = materialize(unkeyed.select(*SERVICE_REQUEST.columns))
        location_ids = requests.select("location_id").distinct()
        locations = materialize(
            self.store[LOCATION].join(location_ids, "location_id", "left_semi")
        )
        return self.clean(
            ChainMap({SERVICE_REQUEST: requests, LOCATION: locations}, self.store)
        )


def clean_store(
    spark: SparkSession,
    store: Tables | str,
    csv_folder: str,
    folding: Folding = Folding(),
    classifier: Classifier = Classifier(),
) -> CleaningReport:
    """Overwrite the cleaned CSV extract from `store`, given as tables or as a folder path."""
    if isinstance(store, str):
        store = store_layer(spark, store).read()
    with scratch_scope(spark):
        other_columns = [name for name in FLAT.columns if name not in CATEGORY_COLUMNS]
        profile = materialize(
            get_weighted_values(store, CATEGORY_COLUMNS, other_columns)
        )

        def write_and_compute_shares() -> list[Row]:
            counts = count_values(profile, CATEGORY_COLUMNS, "requests")
            cleaner = Cleaner(store, folding, classifier, counts)
            write = partial(write_csv, cleaner.requests(), csv_folder)
            return run_concurrently(
                spark, [write, compute_folded_shares(cleaner.mapping).collect]
            )[1]

        jobs = [
            lambda: null_counts(profile, FLAT.columns).collect(),
            write_and_compute_shares,
        ]
        return CleaningReport(*run_concurrently(spark, jobs))


def with_features(
    flat: DataFrame, classifier: Classifier, *extra_columns: str
) -> DataFrame:
    """Add the wait time in days, calendar parts, the precise-location flag and the outcome.

    The result contains only the cleaned table's columns and `extra_columns`.
    """
    features = {
        "waittime": _wait_days(),
        **calendar_parts("created_timestamp", "created"),
        **calendar_parts("closed_timestamp", "closed"),
        "has_precise_location": expr("nanvl(latitude, NULL) IS NOT NULL"),
    }
    return classifier.classify(flat.withColumns(features)).selectExpr(
        *CLEANED.columns, *extra_columns
    )


def category_counts(
    store: Tables, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count valid requests per stored value of each category column."""
    return count_values(get_weighted_values(store, columns), columns, "requests")


def compare_with_legacy_folding(
    counts: DataFrame, folding: Folding = Folding()
) -> DataFrame:
    """Return the legacy mapping of `category_counts`, flagging differences from the corrected one."""
    corrected = replace(folding, compat=False).mapping(counts)
    comparison = replace(folding, compat=True).mapping(
        corrected.withColumnRenamed("folded_value", "corrected")
    )
    return comparison.selectExpr(
        "column_name",
        "value",
        "value_count",
        "folded_value",
        "folded_value <> corrected differs",
    )


def find_newly_frequent_values(
    store: Tables, appended_from: str, threshold: int = 100
) -> DataFrame:
    """Find categories pushed over the fold threshold by requests created since `appended_from`.

    Their earlier rows, counted in `count_before`, were folded into OTHER and must be restated.
    """
    is_earlier = col("created_timestamp") < timestamp_literal(appended_from)
    values = (
        get_valid_requests(store, CATEGORY_COLUMNS)
        .select(is_earlier.alias("is_earlier"), *CATEGORY_COLUMNS)
        .unpivot(["is_earlier"], None, "column_name", "value")
    )
    return (
        values.groupBy("column_name", upper("value").alias("value"))
        .agg(
            count_if("is_earlier").alias("count_before"),
            count("*").alias("count_after"),
        )
        .filter(f"count_before BETWEEN 1 AND {threshold} AND count_after > {threshold}")
        .filter(~col("value").isin(UNSPECIFIED, OTHER))
    )


def rejected_requests(store: Tables) -> DataFrame:
    """Return full request rows excluded from the fact table, with the first matching `reason`."""
    reason = """CASE
        WHEN created_timestamp IS NULL OR closed_timestamp IS NULL THEN 'missing_time'
        WHEN closed_timestamp < created_timestamp THEN 'negative_wait'
        WHEN resolution_description IS NULL THEN 'missing_resolution'
        WHEN agency_code IS NULL OR agency_name IS NULL THEN 'missing_agency'
        WHEN channel IS NULL THEN 'missing_channel'
    END AS reason"""
    requests = get_stored_requests(store, ["agency_code", "agency_name"])
    return requests.selectExpr(*SERVICE_REQUEST.columns, reason).filter(
        "reason IS NOT NULL"
    )


def _wait_days() -> Column:
    return seconds_between("created_timestamp", "closed_timestamp") / SECONDS_PER_DAY

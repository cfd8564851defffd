"""Read input tables from a data directory that stores each one as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.functions.outcomes import Classifier
from casemart.schemas import (
    AGENCY,
    BOROUGH,
    COMPLAINT,
    LOCATION,
    PARK,
    RULES,
    SERVICE_REQUEST,
    Table,
)
from casemart.sources.layer import Snapshot

STORE_NAMES = {
    AGENCY: "store_agency",
    COMPLAINT: "store_complaint",
    BOROUGH: "store_borough",
    PARK: "store_park",
    LOCATION: "store_location",
    SERVICE_REQUEST: "store_request",
}


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{STORE_NAMES.get(table, table.name)}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_store(spark: SparkSession, data_dir: str) -> Snapshot:
    """Return a snapshot of the six `store_*` tables, each opened lazily on access."""
    return Snapshot(
        spark, {table: [table_path(data_dir, table)] for table in STORE_NAMES}
    )


def read_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    return Classifier.from_table(read_table(spark, data_dir, RULES))

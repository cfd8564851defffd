"""Ingest landed JSON pages and CSV files as raw requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    regexp_extract,
    when,
)

from casemart.errors import CasemartError
from casemart.functions.parsing import NULL_TOKENS
from casemart.operators.lookup import repartition_if_small
from casemart.operators.ranking import first_per_key
from casemart.plans.profiles import profile_extract
from casemart.plans.raw import Scope
from casemart.schemas import FILE_ARCHIVE, RAW, Table
from casemart.session import run_concurrently
from casemart.sources.csv_files import (
    parse_raw_records,
    read_raw_records,
    read_records_by_name,
    split_bodies_by_name,
    write_csv,
)
from casemart.sources.files import is_file, is_parquet
from casemart.sources.layer import Layer, Snapshot
from casemart.sources.pages import (
    MALFORMED_PAGE,
    is_valid_record,
    parse_pages,
    read_pages,
)
from casemart.sources.scratch import materialize

PAGE_QUARANTINE = Table(
    "bad_pages", "page string, record_no int, defect string, text string"
)
IMPORTED = Table("raw_requests", f"file string, file_id bigint, {RAW.ddl}")
FILE_QUARANTINE = Table("bad_records", f"defect string, text string, {IMPORTED.ddl}")
MIGRATED = Table(
    "raw_requests", f"record_no bigint, {RAW.ddl.rstrip()}, records bigint"
)
MIGRATION_QUARANTINE = Table(
    "bad_records", f"record_no bigint, defect string, text string, {RAW.ddl}"
)


@dataclass(frozen=True)
class ExtractReport:
    csv_folder: str
    rows: int
    columns: int
    first_created: datetime | None
    last_created: datetime | None
    quarantined: int


def extract_pages(
    spark: SparkSession, pages_path: str, folder: str, scope: Scope = Scope()
) -> ExtractReport:
    """Convert landed pages to the raw CSV extract, overwriting any previous extract.

    Valid in-scope records, including duplicates, are written to `<folder>/csv`. Malformed pages and
    invalid records are written to the `<folder>/quarantine` layer. Each page is parsed once.
    """
    csv_folder = extract_csv_folder(folder)
    with page_quarantine(spark, folder).load() as load:
        records = materialize(
            select_extract_records(
                repartition_if_small(read_pages(spark, pages_path)), scope
            )
        )
        requests = records.filter("defect IS NULL").selectExpr(*RAW.columns)
        load.clear(PAGE_QUARANTINE)
        profile, quarantined_count, _ = run_concurrently(
            spark,
            [
                profile_extract(requests).first,
                lambda: load.append(
                    PAGE_QUARANTINE, records.filter("defect IS NOT NULL")
                ),
                lambda: write_csv(requests, csv_folder),
            ],
        )
    return ExtractReport(
        csv_folder=csv_folder,
        rows=profile.row_count,
        columns=profile.column_count,
        first_created=profile.first_created,
        last_created=profile.last_created,
        quarantined=quarantined_count,
    )


def select_extract_records(pages: DataFrame, scope: Scope) -> DataFrame:
    """Return valid in-scope records and all rows with a `defect`. Only the latter retain `text`."""
    records = parse_pages(pages).filter(
        isnotnull("defect") | (is_valid_record() & scope.condition())
    )
    return records.withColumn("text", expr("IF(defect IS NULL, NULL, text)"))


def extract_csv_folder(folder: str) -> str:
    return f"{folder}/csv"


def page_quarantine(spark: SparkSession, folder: str) -> Layer:
    return Layer(spark, f"{folder}/quarantine", [PAGE_QUARANTINE])


def export_raw(raw: DataFrame, folder: str, scope: Scope = Scope()) -> None:
    """Overwrite a CSV folder with the in-scope rows of a raw table."""
    write_csv(
        repartition_if_small(raw.filter(scope.condition()).selectExpr(*RAW.columns)),
        folder,
    )


def import_csv_files(
    spark: SparkSession,
    source_path: str,
    folder: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> Snapshot:
    """Overwrite the layer in `folder` with records from CSV files, quarantining invalid ones.

    `source_path` is a folder, or a file archive if it ends in `.parquet`. Archived file contents
    are parsed in place. Files in a subfolder named `file_id=<number>` get that `file_id`.
    """
    layer = Layer(spark, folder, [IMPORTED, FILE_QUARANTINE])
    with layer.load() as load:
        if is_parquet(source_path):
            archive = repartition_if_small(
                spark.read.schema(FILE_ARCHIVE.ddl).parquet(source_path)
            )
            unparsed = split_bodies_by_name(
                archive.withColumnRenamed("file_name", "file"), RAW
            )
            records = materialize(parse_raw_records(unparsed, null_tokens))
        else:
            records = materialize(read_raw_records(spark, source_path, null_tokens))
            file_id = regexp_extract("file", r"/file_id=(-?\d+)/[^/]*$", 1).try_cast(
                "bigint"
            )
            records = records.withColumn("file_id", file_id)
        load.clear(*layer.tables)
        load.append_all(
            {
                IMPORTED: records.filter("defect IS NULL"),
                FILE_QUARANTINE: records.filter("defect IS NOT NULL"),
            }
        )
    return layer.read()


def migrate_extract(
    spark: SparkSession,
    file: str,
    folder: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> Snapshot:
    """Overwrite the layer in `folder` with deduplicated requests from a single large CSV file.

    Keeps each request's first valid record in file order, matching the legacy loader. The `records`
    column counts valid records per request. Invalid records are quarantined with their record
    number. The file is read in parallel across all workers.
    """
    if not is_file(spark, file):
        raise CasemartError(f"{file} is not a single file")
    layer = Layer(spark, folder, [MIGRATED, MIGRATION_QUARANTINE])
    with layer.load() as load:
        unparsed = read_records_by_name(spark, file, RAW).drop("file")
        records = materialize(parse_raw_records(unparsed, null_tokens))
        valid = records.filter("defect IS NULL")
        counts = valid.groupBy("unique_key").agg(count("*").alias("records"))
        deduplicated = first_per_key(valid, ["unique_key"], ["record_no"]).join(
            counts, "unique_key"
        )
        load.clear(*layer.tables)
        invalid = records.filter("defect IS NOT NULL")
        load.append_all({MIGRATED: deduplicated, MIGRATION_QUARANTINE: invalid})
    return layer.read()


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return quality metrics per `page_id`, used to decide which pages to refetch.

    Each row has the page state (`ok`, `empty` or `malformed`), the earliest creation time among its
    valid records, and counts of records, invalid records, records already seen under a lower
    `page_id` and unknown fields.
    """
    known_fields_sql = ", ".join(f"'{name}'" for name in RAW.columns)
    records = materialize(
        parse_pages(repartition_if_small(pages.select("page_id", "body"))).selectExpr(
            "page_id",
            "record_no",
            "is_record",
            "defect",
            "unique_key",
            "created_date",
            f"IF(is_record, array_except(json_object_keys(text), array({known_fields_sql})), NULL) AS unknown",
        )
    )
    totals = records.groupBy("page_id").agg(
        expr(f"count_if(defect = '{MALFORMED_PAGE}') > 0 AS is_malformed"),
        expr("count(record_no) AS elements"),
        expr("count_if(is_record) AS records"),
        count_if(is_valid_record()).alias("good"),
        F.min(when(is_valid_record(), col("created_date"))).alias("earliest_created"),
    )
    key_counts = (
        records.filter(is_valid_record()).groupBy("unique_key", "page_id").count()
    )
    first_seen = (
        first_per_key(key_counts, ["unique_key"], ["page_id"])
        .groupBy("page_id")
        .agg(F.sum("count").alias("first_seen"))
    )
    unknown_field_counts = (
        records.selectExpr("page_id", "explode(unknown) AS field")
        .groupBy("page_id")
        .agg(count_distinct("field").alias("unknown_fields"))
    )
    return (
        totals.join(first_seen, "page_id", "left")
        .join(unknown_field_counts, "page_id", "left")
        .selectExpr(
            "page_id",
            "IF(is_malformed, 'malformed', IF(elements = 0, 'empty', 'ok')) AS page_state",
            "records",
            "records - good AS bad_records",
            "good - coalesce(first_seen, 0) AS repeated_records",
            "coalesce(unknown_fields, 0) AS unknown_fields",
            "earliest_created",
        )
    )

"""Migrate the single cleaned CSV file produced by a legacy cleaning stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from casemart.errors import CasemartError
from casemart.functions.outcomes import Classifier
from casemart.functions.times import SECONDS_PER_DAY
from casemart.plans.clean import with_features
from casemart.plans.star import UNKEYED, add_facts
from casemart.schemas import CLEANED, FACT, FLAT, STAR_TABLES, Table, Tables
from casemart.sources.csv_files import read_csv, read_csv_records
from casemart.sources.files import is_file
from casemart.sources.layer import Layer, Load, Snapshot
from casemart.sources.scratch import materialize

BAD_RECORDS = Table("bad_records", "record_no bigint, text string")

# Cleaned columns derived from other columns of the same row.
DERIVED_COLUMNS = [name for name in CLEANED.columns if name not in FLAT.columns]


def migrate_cleaned_file(
    spark: SparkSession,
    file: str,
    folder: str,
    *,
    strict: bool = False,
    compat: bool = False,
    max_bad_records: int = 0,
) -> Snapshot:
    """Overwrite the layer in `folder` with a typed table and a star schema built from `file`.

    The file is read in parallel across all workers, and values are loaded as is, without refolding
    or reclassification. Rows that cannot be keyed are quarantined as in `load_star`; see that
    function for `strict` and `compat`. Up to `max_bad_records` malformed records are stored in full
    in `bad_records`. Exceeding that limit or finding a duplicate fact aborts the job with no changes.
    Afterwards, `folder` can be used as a star schema for reports, appends and syncs.
    """
    if not is_file(spark, file):
        raise CasemartError(f"{file} is not a single file")
    layer = Layer(
        spark, folder, [CLEANED, *STAR_TABLES, UNKEYED], optional=[BAD_RECORDS]
    )
    with layer.load() as load:
        load.clear(*layer.tables)
        load.append(CLEANED, _read_valid_rows(load, file, max_bad_records))
        add_facts(load, load[CLEANED], strict=strict, compat=compat)
    return layer.read()


def get_cleaned_with_fact_flag(migrated: Tables) -> DataFrame:
    """Return the cleaned rows with an `is_fact` flag marking those present in the fact table."""
    facts = migrated[FACT].selectExpr("fact_id AS request_id", "true AS is_fact")
    return (
        migrated[CLEANED].join(facts, "request_id", "left").fillna({"is_fact": False})
    )


def find_inconsistent_values(
    cleaned: DataFrame, classifier: Classifier = Classifier()
) -> DataFrame:
    """Find derived values that are inconsistent with their row's timestamps, location or text.

    Migration does not validate derived values, so run this first to detect changes caused by
    spreadsheets, time zone shifts or outdated rules. Returns `request_id`, `column_name`, and the
    `stored` and `expected` values as strings. Wait time differences under half a second are
    tolerated. No shuffle is required.
    """
    df = cleaned.withColumn("given", struct(*DERIVED_COLUMNS))
    match_exprs = {name: f"given.{name} <=> {name}" for name in DERIVED_COLUMNS}
    match_exprs[
        "waittime"
    ] += f" OR (abs(given.waittime - waittime) * {SECONDS_PER_DAY} < 0.5) IS TRUE"
    mismatch_sql = ", ".join(
        f"IF({match_expr}, NULL, struct('{name}' AS column_name, "
        f"string(given.{name}) AS stored, string({name}) AS expected))"
        for name, match_expr in match_exprs.items()
    )
    recomputed = with_features(df, classifier, "given")
    exploded = recomputed.selectExpr("request_id", f"inline(array({mismatch_sql}))")
    return exploded.filter("column_name IS NOT NULL")


def _read_valid_rows(load: Load, file: str, max_bad_records: int) -> DataFrame:
    """Read valid rows. If no bad records are allowed, fail fast and skip materialization."""
    if max_bad_records <= 0:
        return read_csv(load.spark, file, CLEANED, by_name=True)
    records = materialize(read_csv_records(load.spark, file, CLEANED, by_name=True))
    bad_records = records.filter("text IS NOT NULL")
    bad_count, first_record_no = bad_records.agg(count("*"), F.min("record_no")).first()
    if bad_count > max_bad_records:
        raise CasemartError(
            f"{bad_count} records of {file} do not fit, the first being number {first_record_no}"
        )
    load.append(BAD_RECORDS, bad_records)
    return records.filter("text IS NULL").select("row.*")

"""Read and write CSV extracts with a header, doubled quotes and multiline quoted fields."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    contains,
    format_string,
    from_csv,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    raise_error,
    replace,
    struct,
    when,
)

from casemart.functions.parsing import NULL_TOKENS, tokens_to_null, parse_records
from casemart.schemas import RAW, Table
from casemart.sources.csv_headers import reorder_fields_by_header
from casemart.sources.csv_splits import (
    read_numbered_records,
    extract_records,
    null_if_expected_header,
    strip_trailing_char,
)
from casemart.sources.files import check_replaceable

# Cap the file size, because other tools read a multiline CSV file in a single task.
ROWS_PER_FILE = 250_000

# Set `lineSep` explicitly: with auto-detection, the parser rewrites CRLF inside quoted fields.
_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}

# Python's spellings of NaN and infinity. Java's spellings are always accepted.
_NON_FINITE_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

# The character that `from_csv` treats as the end of a record.
_END_SENTINEL = chr(0xFFFF)


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite `folder` with `rows`, writing nulls as empty fields and empty strings as `""`."""
    check_replaceable(rows.sparkSession, folder)
    # Cast timestamps to strings, because Spark's default format truncates to milliseconds.
    columns = [
        f"string({name}) AS {name}" if dtype == "timestamp_ntz" else name
        for name, dtype in rows.dtypes
    ]
    rows.selectExpr(*columns).write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        folder,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_DIALECT,
    )


def read_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the output of `write_csv` losslessly, using one task per size-capped file."""
    return spark.read.csv(
        folder,
        schema=table.ddl,
        multiLine=True,
        nullValue=_null_sentinel(),
        mode="FAILFAST",
        enforceSchema=False,
        **_DIALECT,
    )


def read_records_by_name(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read numbered records from `path`, reordering fields to match `table` by file header."""
    records = read_numbered_records(spark, path, usual_header=",".join(table.columns))
    return reorder_fields_by_header(records, table.columns)


def read_csv(
    spark: SparkSession, path: str, table: Table, *, by_name: bool = False
) -> DataFrame:
    """Read a CSV file or folder with the schema of `table`, splitting large files across tasks.

    An unquoted empty field is null, `""` is an empty string, and all other text is preserved.
    Records end in LF or CRLF. A header mismatch, wrong field count or unparseable value fails the
    job with an error identifying the file and record. With `by_name`, each file may have the
    columns in any order and include extra columns.
    """
    record_error = format_string(
        "record %s of %s does not fit: %s", "_record_no", "_file", "_misfit"
    )
    return _read_typed_records(
        spark, path, table, by_name, raise_error(record_error)
    ).select(*table.columns)


def read_csv_records(
    spark: SparkSession, path: str, table: Table, *, by_name: bool = False
) -> DataFrame:
    """Read like `read_csv`, but keep malformed records and add `file` and `record_no`.

    Valid records have a typed `row`, and malformed ones their full `text` instead. A header
    mismatch still fails the job, since it means that the file holds a different table.
    """
    return _read_typed_records(spark, path, table, by_name, lit(True)).select(
        col("_file").alias("file"),
        col("_record_no").alias("record_no"),
        when(isnull("_misfit"), struct(*table.columns)).alias("row"),
        col("_misfit").alias("text"),
    )


def _read_typed_records(
    spark: SparkSession, path: str, table: Table, by_name: bool, on_malformed: Column
) -> DataFrame:
    """Validate headers and return parsed data records with `_file`, `_record_no` and `_misfit`."""
    header = from_csv(
        _record_text(), f"{table.text_ddl}, _misfit string", _parser_options()
    )
    expected_header = struct(
        *(lit(name) for name in table.columns), lit(None).cast("string")
    )
    if by_name:
        records = read_records_by_name(spark, path, table)
    else:
        records = read_numbered_records(spark, path)
    records = records.withColumnsRenamed({"file": "_file", "record_no": "_record_no"})
    is_header = col("_record_no") == 0
    records = records.withColumn(
        "_other_header", when(is_header, header != expected_header)
    )

    header_error = format_string(f"%s lacks the header of {table.name}", "_file")
    is_data_row = (
        when(col("_other_header"), raise_error(header_error))
        .when(is_header | isnull("_misfit"), ~is_header)
        .otherwise(on_malformed)
    )
    return _parse_fields(records, table.ddl).filter(is_data_row)


def read_raw_records(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Read all records, valid or invalid, from the raw CSV files under `path`.

    Returns `file`, the 31 typed raw columns, `defect` (null for valid records) and the offending
    `text`. Codes remain strings, nothing is trimmed, and `null_tokens` become null. Fields are
    matched by name if a file's header lists all 31 columns, and by position otherwise.
    """
    return parse_raw_records(read_records_by_name(spark, path, RAW), null_tokens).drop(
        "record_no"
    )


def split_bodies(files: DataFrame) -> DataFrame:
    """Explode each `body`, a whole CSV file, into one row per record with `record_no` and `text`."""
    records = posexplode(extract_records(col("body"))).alias("record_no", "text")
    return files.select(*(name for name in files.columns if name != "body"), records)


def split_bodies_by_name(files: DataFrame, table: Table) -> DataFrame:
    """Split like `split_bodies`, using each body's header to reorder fields to match `table`."""
    metadata_columns = [name for name in files.columns if name != "body"]
    header = null_if_expected_header(get("_records", 0), ",".join(table.columns))
    bodies = files.withColumn("_records", extract_records(col("body"))).withColumn(
        "header", header
    )
    records = bodies.select(
        *metadata_columns, "header", posexplode("_records").alias("record_no", "text")
    )
    return reorder_fields_by_header(records, table.columns)


def parse_raw_records(
    df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse the `text` of numbered records as `read_raw_records` does. Record 0 is the header."""
    metadata_columns = [name for name in df.columns if name not in ("text", "_unfit")]
    fields = _parse_fields(df.filter("record_no > 0"), RAW.text_ddl)
    fields = fields.selectExpr(
        "*", "struct(unique_key, created_date, closed_date) AS _as_read"
    )
    records = parse_records(
        tokens_to_null(fields, RAW.columns, null_tokens), time_separators=" T"
    )
    return records.selectExpr(
        *metadata_columns,
        *RAW.columns,
        "IF(_misfit IS NULL, defect, 'wrong_field_count') AS defect",
        "coalesce(_misfit, IF(defect IS NULL, NULL, to_json(_as_read))) AS text",
    )


def read_raw_csv(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Read a raw extract strictly: any invalid record fails the job that reads it."""
    records = read_raw_records(spark, path, null_tokens)
    validity_check = "assert_true(defect IS NULL, concat(defect, ' in ', file)) IS NULL"
    return records.filter(validity_check).selectExpr(*RAW.columns)


def _parse_fields(records: DataFrame, ddl: str) -> DataFrame:
    """Replace `text` with the parsed fields of `ddl` and `_misfit`, the corrupt record column."""
    sentinel = lit(_END_SENTINEL)
    placeholder = lit(_null_sentinel())
    records = records.withColumn("_has_mark", contains("text", sentinel))
    metadata_columns = [name for name in records.columns if name != "text"]

    def replace_if_flagged(text: Column, old: Column, new: Column) -> Column:
        return when(col("_has_mark"), replace(text, old, new)).otherwise(text)

    # Wrap the parser in a generator so it runs once per record, however many filters use its fields.
    text = replace_if_flagged(_record_text(), sentinel, placeholder)
    parsed = from_csv(text, f"{ddl}, _misfit string", _parser_options())
    fields = records.select(*metadata_columns, inline(array(parsed)))
    string_columns = [
        name
        for name, dtype in fields.dtypes[len(metadata_columns) :]
        if dtype == "string"
    ]
    restored = {
        name: replace_if_flagged(col(name), placeholder, sentinel)
        for name in string_columns
    }
    if "_unfit" in metadata_columns:
        restored["_misfit"] = coalesce("_unfit", restored["_misfit"])
    return fields.withColumns(restored)


def _record_text() -> Column:
    return strip_trailing_char(col("text"), "\r")


def _parser_options() -> dict[str, str]:
    dialect = {
        "escape": '"',
        "nullValue": _null_sentinel(),
        "columnNameOfCorruptRecord": "_misfit",
    }
    return dialect | _NON_FINITE_OPTIONS


def _null_sentinel() -> str:
    """Return a random `nullValue`, so only unquoted empty fields are null and `""` is a string."""
    return uuid4().hex

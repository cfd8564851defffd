"""Read landed responses from the paginated source API, each a JSON array of request records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    inline_outer,
    isnull,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from casemart.functions.parsing import parse_records
from casemart.operators.lookup import repartition_if_small
from casemart.schemas import PAGE_ARCHIVE, RAW
from casemart.sources.files import list_empty_files, is_parquet

MALFORMED_PAGE = "malformed_page"
BUNDLE_SUFFIX = ".jsonl"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "maxStringLen": str(2**31 - 1)}
_QUOTED_BRACE = r'"(\{|\\u007[bB])'


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per page, with its name in `page` and its text in `body`.

    `path` is either a directory with one JSON file per page, a page archive ending in `.parquet`,
    or the output of `bundle_pages`. In the first case, each page is named by its file path and
    empty files count as pages. The other two formats store many pages per file.
    """
    if is_parquet(path):
        return _to_named_pages(spark.read.schema(PAGE_ARCHIVE.ddl).parquet(path))
    if path.rstrip("/").endswith(BUNDLE_SUFFIX):
        reader = spark.read.options(mode="FAILFAST", **_STRICT_JSON_OPTIONS)
        return reader.json(path, "page string, body string")
    text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    pages = text_df.selectExpr("_metadata.file_path AS page", "value AS body")
    return pages.union(list_empty_files(spark, path).selectExpr("path", "''"))


def bundle_pages(archive: DataFrame, path_prefix: str) -> str:
    """Write an archive as JSON Lines, one named page per line, and return the output directory."""
    repartition_if_small(_to_named_pages(archive)).write.json(
        path_prefix + BUNDLE_SUFFIX
    )
    return path_prefix + BUNDLE_SUFFIX


def with_elements(pages: DataFrame) -> DataFrame:
    """Add `elements`, the text of each element in `body`, or null unless it is one valid array.

    Spark's parser ignores anything after the first value and accepts a single object as an array.
    To detect both cases, the body is parsed as the first of two nested arrays. The second is a
    sentinel holding the body's checksum, which the body itself cannot forge. The parser reaches it
    only if the body is complete and has no trailing content.
    """
    checksum = xxhash64("body").cast("string")
    envelope = concat(lit("["), col("body"), lit(",["), checksum, lit("]]"))
    arrays = from_json(envelope, "array<array<string>>", _STRICT_JSON_OPTIONS)
    parsed = pages.withColumn("elements", explode(array(arrays)))
    is_well_formed = get("elements", 1) == array(checksum)
    return parsed.withColumn("elements", when(is_well_formed, get("elements", 0)))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Explode each page's `body` into one row per array element.

    Each row has a 1-based `record_no`, the element's `text`, `is_record` (true for JSON objects),
    the 31 typed raw columns and `defect`, which is null for valid records. A malformed page yields
    one row with its body as `text`. An empty page yields one row with a null `record_no`.
    """
    page_cols = [name for name in pages.columns if name != "body"]
    exploded = (
        with_elements(pages)
        .select(
            "*",
            isnull("elements").alias("is_malformed"),
            _masked_elements().alias("masked"),
        )
        .selectExpr(
            *page_cols,
            "is_malformed",
            """posexplode_outer(zip_with(
                   coalesce(elements, array(body)), IF(is_malformed, array(), masked),
                   (text, masked) -> named_struct(
                       'text', text, 'is_object', startswith(coalesce(masked, text), '{'))
               )) AS (place, element)""",
        )
    )
    elements = exploded.selectExpr(
        *page_cols,
        "is_malformed",
        "IF(is_malformed, NULL, place + 1) AS record_no",
        "element.text",
        "NOT is_malformed AND element.is_object IS TRUE AS is_record",
    )
    fields = _parse_json_fields(expr("IF(is_record, text, NULL)"), RAW.text_ddl)
    records = parse_records(elements.select("*", fields), time_separators="T")
    defect_expr = (
        f"CASE WHEN is_malformed THEN '{MALFORMED_PAGE}' WHEN is_record THEN defect END"
    )
    return records.withColumn("defect", expr(defect_expr)).drop("is_malformed")


def is_valid_record() -> Column:
    """Return a predicate matching the rows from `parse_pages` that are valid requests to load."""
    return expr("is_record AND defect IS NULL")


def _to_named_pages(archive: DataFrame) -> DataFrame:
    return archive.selectExpr("string(page_id) AS page", "body")


def _masked_elements() -> Column:
    """Reparse `body` with leading braces in strings masked, or return an empty array if none occur.

    The parser strips quotes, so a string starting with a brace would otherwise look like an object.
    """
    body = regexp_replace("body", _QUOTED_BRACE, '"_')
    masked = from_json(body, "array<string>", _STRICT_JSON_OPTIONS)
    return when(col("body").rlike(_QUOTED_BRACE), masked).otherwise(array())


def _parse_json_fields(json: Column, schema: str) -> Column:
    """Parse a JSON object into columns, using a generator so later filters do not reparse it."""
    return inline_outer(array(from_json(json, schema, _STRICT_JSON_OPTIONS)))

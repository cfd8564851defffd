"""Reference DuckDB SQL for each batch query, run against the tables in a data folder.

These queries favor readability over performance. The tests use them as the expected job output.
"""

from __future__ import annotations

from casemart.schemas import FLAT, LOCATION, RAW


def statement(*parts: str) -> str:
    """Build a WITH statement from CTE definitions followed by the final query."""
    *ctes, query = parts
    return "WITH " + ",\n".join(ctes) + "\n" + query


def _expand_template(template: str, names: list[str], separator: str = ", ") -> str:
    """Render `template` for each name, substituting it for `@`, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def _null_safe_equals_sql(left: str, right: str, names: list[str]) -> str:
    return _expand_template(f"{left}.@ IS NOT DISTINCT FROM {right}.@", names, " AND ")


_RAW = ", ".join(RAW.columns)
_RAW_TEXT = [name for name, dtype in RAW.types.items() if dtype == "string"]
_NUMBERS = [name for name, dtype in RAW.types.items() if dtype == "double"]
_PLACE = LOCATION.columns[2:]
_ADDRESS = ["borough_name", *(name for name in _PLACE if name != "location_type")]
_CATEGORIES = """
    agency_code agency_name complaint_type complaint_descriptor location_type board_id
    borough_name channel park_facility_name park_borough city
""".split()

# Compare as text because DuckDB infers from Parquet min/max statistics that there are no NaNs.
NAN_AS_NULL = _expand_template("nullif(@::TEXT, 'nan')::DOUBLE AS @", _NUMBERS)
_TOKENS_AS_NULL = _expand_template(
    "if(@ IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan'), NULL, @) AS @",
    _RAW_TEXT,
)
_RAW_ORDER = "created_date DESC, unique_key DESC, " + _expand_template(
    "@ NULLS LAST", RAW.columns[2:]
)

IN_SCOPE = "agency = 'NYPD' AND status = 'Closed' AND created_date < '2026-01-01'"
WAIT_STATISTICS = """count(*) AS count, stddev_pop(hours) AS stdev_waittime_hours,
    avg(hours) AS mean_waittime_hours"""
OUTCOME = """coalesce(
    (SELECT arg_min(bucket_name, rule_id) FROM resolution_rules
     WHERE contains(lower(resolution_description), phrase)),
    'NO_VIOLATION_FOUND')"""


def _parse_field_sql(name: str, kind: str) -> str:
    text = f"(element->>'{name}')"
    pattern, sql_type = {
        "string": (None, None),
        "bigint": (r"[+-]?\d+", "BIGINT"),
        "double": (r" *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity) *", "DOUBLE"),
        "timestamp_ntz": (
            r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?",
            "TIMESTAMP",
        ),
    }[kind]
    if pattern is None:
        return f"{text} AS {name}"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {sql_type}), NULL) AS {name}"


PAGE_RECORDS = f"""
arrays AS (
    SELECT page_id, if(json_valid(body), if(json_type(body) = 'ARRAY', body->'$[*]', NULL), NULL)
        AS elements
    FROM request_pages),
page_records AS (
    SELECT page_id, record_no, element,
        {", ".join(_parse_field_sql(name, dtype) for name, dtype in RAW.types.items())},
        unique_key IS NOT NULL AND created_date IS NOT NULL
            AND (closed_date IS NOT NULL OR (element->>'closed_date') IS NULL) AS good
    FROM (SELECT page_id, unnest(elements) AS element, generate_subscripts(elements, 1) AS record_no
          FROM arrays)
    WHERE json_type(element) = 'OBJECT')"""


def _raw_order_sql(source: str) -> str:
    """Build CTEs that rank `source` in raw sort order, add store aliases and deduplicate it."""
    return f"""
ordered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY {_RAW_ORDER}) AS place,
        unique_key AS request_id, created_date AS created_timestamp,
        closed_date AS closed_timestamp,
        resolution_action_updated_date AS resolution_action_updated_timestamp,
        open_data_channel_type AS channel, agency AS agency_code, borough AS borough_name,
        incident_zip AS zip, nullif(regexp_extract(community_board, '\\S+'), '') AS board_id
    FROM (SELECT * REPLACE ({NAN_AS_NULL}) FROM {source})),
first_rows AS (FROM ordered QUALIFY place = min(place) OVER (PARTITION BY unique_key))"""


_PARENT_KEYS = {
    "agency": ["agency_code"],
    "complaint": ["complaint_type", "descriptor"],
    "borough": ["borough_name"],
    "park": ["park_facility_name", "park_borough"],
    "location": ["borough_name", *_PLACE],
}
_REQUEST_COLUMNS = """request_id, created_timestamp, closed_timestamp,
    resolution_action_updated_timestamp, status, channel"""
_LINKED_REQUESTS = f"""
    SELECT {_REQUEST_COLUMNS}, agency_id, complaint_id, location_id, park_id, resolution_description
    FROM first_rows r
""" + "\n".join(
    f"JOIN {table}_ids ON {_null_safe_equals_sql('r', f'{table}_ids', key)}"
    for table, key in _PARENT_KEYS.items()
)
_FRESH_IDS = ",".join(f"""
{table}_ids AS (
    SELECT row_number() OVER (ORDER BY min(place)) - 1 AS {table}_id, {", ".join(key)},
        min(place) AS first_place
    FROM ordered GROUP BY {", ".join(key)})""" for table, key in _PARENT_KEYS.items())
_FRESH_STORE = f"""{_FRESH_IDS},
store_agency AS (
    SELECT agency_id, a.agency_code, agency_name
    FROM agency_ids a JOIN ordered ON place = first_place),
store_complaint AS (FROM complaint_ids),
store_borough AS (FROM borough_ids),
store_park AS (FROM park_ids),
store_location AS (
    SELECT location_id, borough_id, {", ".join(_PLACE)}
    FROM location_ids l JOIN borough_ids b ON {_null_safe_equals_sql("l", "b", ["borough_name"])}),
store_request AS ({_LINKED_REQUESTS})"""
_NAMED_LOCATIONS = f"""
named_locations AS (
    SELECT * REPLACE ({NAN_AS_NULL}) FROM store_location LEFT JOIN store_borough USING (borough_id))
"""

REQUESTS = """
requests AS (
    SELECT *, descriptor AS complaint_descriptor,
        date_sub('second', created_timestamp, closed_timestamp) AS seconds, seconds / 3600 AS hours
    FROM store_request
    LEFT JOIN store_agency USING (agency_id)
    LEFT JOIN store_complaint USING (complaint_id)
    LEFT JOIN store_location USING (location_id)
    LEFT JOIN store_borough USING (borough_id)
    LEFT JOIN store_park USING (park_id)),
valid AS (
    FROM requests
    WHERE closed_timestamp >= created_timestamp AND resolution_description IS NOT NULL)"""

_ONE_CATEGORY = "SELECT '@' AS column_name, @ AS value, created_timestamp FROM valid"
_VALUES = f"""
category_values AS ({_expand_template(_ONE_CATEGORY, _CATEGORIES, " UNION ALL ")}),
counts AS (
    SELECT column_name, value, count(*) AS value_count
    FROM category_values WHERE value IS NOT NULL GROUP BY ALL),
mapping AS (
    SELECT *,
        sum(value_count) OVER (PARTITION BY column_name, upper(value))::BIGINT AS merged_count,
        if(merged_count > 100 OR upper(value) = 'UNSPECIFIED', upper(value), 'OTHER') AS corrected,
        CASE WHEN upper(value) = 'UNSPECIFIED' THEN 'UNSPECIFIED'
             WHEN value_count <= 100 THEN 'OTHER'
             WHEN EXISTS (FROM counts u WHERE u.column_name = c.column_name
                          AND u.value = upper(c.value) AND u.value_count <= 100) THEN 'OTHER'
             ELSE upper(value) END AS legacy
    FROM counts c)"""


def _facts_sql(mapping_column: str, valid_cte: str = REQUESTS) -> str:
    mapped_categories = _expand_template(
        f"(SELECT {mapping_column} FROM mapping WHERE column_name = '@' AND value = valid.@) AS @",
        _CATEGORIES,
    )
    return f"""{valid_cte}, {_VALUES},
folded AS (SELECT * REPLACE ({mapped_categories}) FROM valid),
facts AS (
    FROM folded
    WHERE channel IS NOT NULL AND agency_code IS NOT NULL AND agency_name IS NOT NULL)"""


FACTS = _facts_sql("corrected")

_DIMENSION_KEYS = {
    "date": ["date"],
    "agency": ["agency_code"],
    "complaint": ["complaint_type", "complaint_descriptor"],
    "location": ["location_type", "board_id", "borough_name", "zip", "city"],
    "channel": ["channel"],
    "resolution": ["resolution_type"],
}


def _star_sql(load_no_expr: str) -> str:
    """Build dimension and fact CTEs for an initial (`load_no` 1) then incremental (2) load."""
    dimensions, joins = [], []
    for name, key in _DIMENSION_KEYS.items():
        member_filter = "complaint_type IS NOT NULL" if name == "complaint" else "true"
        members_sql = f"{', '.join(key)}, min(request_id) AS first_id FROM loaded f"
        dimensions.append(f"""
first_{name} AS (
    FROM (SELECT row_number() OVER (ORDER BY min(request_id)) - 1 AS {name}_key, {members_sql}
          WHERE load_no = 1 GROUP BY {", ".join(key)})
    WHERE {member_filter}),
dim_{name} AS (
    FROM first_{name} UNION ALL
    FROM (SELECT row_number() OVER (ORDER BY min(request_id))
                 + (SELECT coalesce(max({name}_key), -1) FROM first_{name}), {members_sql}
          ANTI JOIN first_{name} d ON {_null_safe_equals_sql("f", "d", key)}
          WHERE load_no = 2 GROUP BY {", ".join(key)})
    WHERE {member_filter})""")
        joins.append(
            f"LEFT JOIN dim_{name} ON {_null_safe_equals_sql('f', f'dim_{name}', key)}"
        )
    return f"""{FACTS},
loaded AS MATERIALIZED (
    SELECT * REPLACE (coalesce(location_type, 'UNKNOWN') AS location_type),
        created_timestamp::DATE AS date, {OUTCOME} AS resolution_type, {load_no_expr} AS load_no
    FROM facts),
{",".join(dimensions)},
fact_service_request AS (
    SELECT request_id AS fact_id, {_expand_template("@_key", list(_DIMENSION_KEYS))},
        hours AS wait_time_hours, hours / 24 AS wait_time_days, load_no
    FROM loaded f {" ".join(joins)})"""


STAR = _star_sql("1")


def _report_groups_sql(location_filter: str) -> str:
    return f"""
report_groups AS (
    SELECT 'channel' AS report, channel AS group_value, hours FROM facts
    UNION ALL SELECT 'location_type', coalesce(location_type, 'UNKNOWN'), hours
              FROM facts WHERE {location_filter}
    UNION ALL SELECT 'borough', borough_name, hours FROM facts WHERE {location_filter}
    UNION ALL SELECT 'city', city, hours FROM facts WHERE {location_filter}
    UNION ALL SELECT 'weekday', (isodow(created_timestamp) - 1)::TEXT, hours FROM facts
    UNION ALL SELECT 'month', month(created_timestamp)::TEXT, hours FROM facts
    UNION ALL SELECT 'complaint_type', complaint_type, hours
              FROM facts WHERE complaint_type IS NOT NULL)"""


REPORT_GROUPS = _report_groups_sql("true")
_SEVEN_REPORTS = (
    f"SELECT report, group_value, {WAIT_STATISTICS} FROM report_groups GROUP BY ALL"
)


def _wait_report_sql(group_exprs: str, where: str = "true") -> str:
    return statement(
        FACTS,
        f"SELECT {WAIT_STATISTICS}, {group_exprs} FROM facts WHERE {where} GROUP BY ALL",
    )


EXTRACT_REQUESTS = statement(
    PAGE_RECORDS, f"SELECT {_RAW} FROM page_records WHERE good AND {IN_SCOPE}"
)

SCAN_REQUEST_PAGES = statement(
    PAGE_RECORDS,
    f"SELECT page_id, record_no::INT AS record_no, {_RAW} FROM page_records WHERE good",
)

UNION_BATCHES = statement(
    PAGE_RECORDS,
    _expand_template(
        f"SELECT {_RAW} FROM @",
        ["raw_requests", "request_feed", "page_records WHERE good"],
        " UNION ALL ",
    ),
)

VALIDATE_LANDED_PAGES = statement(
    PAGE_RECORDS,
    f"""
SELECT page_id,
    CASE WHEN elements IS NULL THEN 'malformed' WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END
        AS page_state,
    (SELECT count(*) FROM page_records r WHERE r.page_id = p.page_id) AS records,
    (SELECT count(*) FROM page_records r WHERE r.page_id = p.page_id AND NOT good) AS bad_records,
    (SELECT count(*) FROM page_records r WHERE r.page_id = p.page_id AND good AND EXISTS (
        FROM page_records e WHERE e.good AND e.unique_key = r.unique_key AND e.page_id < r.page_id)
    ) AS repeated_records,
    (SELECT count(DISTINCT field)
     FROM (SELECT page_id, unnest(json_keys(element)) AS field FROM page_records) r
     WHERE r.page_id = p.page_id AND field NOT IN ({_expand_template("'@'", RAW.columns)})) AS unknown_fields,
    (SELECT min(created_date) FROM page_records r WHERE r.page_id = p.page_id AND good)
        AS earliest_created
FROM arrays p""",
)

RAW_CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({NAN_AS_NULL}, {_TOKENS_AS_NULL}) FROM (FROM raw_requests WHERE {IN_SCOPE})"""

KEYSET_BACKFILL = f"""
SELECT *, ((position - 1) // 50000 + 1)::INT AS batch_no,
    ((position - 1) % 50000 // 2000 * 2000)::INT AS page_offset
FROM (SELECT row_number() OVER (ORDER BY created_date DESC, unique_key DESC) AS position, *
      FROM (SELECT DISTINCT unique_key, created_date FROM raw_requests WHERE {IN_SCOPE}))
WHERE position <= 600000"""

_RAW_IN_SCOPE = _raw_order_sql(f"raw_requests WHERE {IN_SCOPE}")
_ALL_RAW = _raw_order_sql("raw_requests")

NEWEST_PAGE = statement(
    _RAW_IN_SCOPE, f"SELECT place AS position, {_RAW} FROM ordered WHERE place <= 2000"
)

PREVIEW_ROWS = f"FROM ({NEWEST_PAGE}) WHERE position <= 5"

FIRST_ROW_PER_REQUEST = statement(
    _ALL_RAW,
    f"""
SELECT {_RAW}, row_count, version_count
FROM first_rows
JOIN (SELECT unique_key, count(*) AS row_count, count(DISTINCT ({_RAW})) AS version_count
      FROM ordered GROUP BY unique_key) USING (unique_key)""",
)

RECONCILE_EXTRACT_WITH_STORE = statement(
    _ALL_RAW,
    """
compared AS (
    SELECT r.request_id, s.request_id IS NULL AS is_new, concat_ws(',',
        if(r.created_timestamp IS DISTINCT FROM s.created_timestamp, 'created', NULL),
        if(r.closed_timestamp IS DISTINCT FROM s.closed_timestamp, 'closed', NULL),
        if(r.status IS DISTINCT FROM s.status, 'status', NULL),
        if(r.channel IS DISTINCT FROM s.channel, 'channel', NULL),
        if(r.resolution_description IS DISTINCT FROM s.resolution_description, 'resolution', NULL)
    ) AS fields
    FROM first_rows r LEFT JOIN store_request s ON s.request_id = r.request_id)""",
    """
SELECT request_id, if(is_new, 'new', if(fields = '', 'same', 'changed')) AS state,
    if(state = 'changed', fields, NULL) AS changed_fields
FROM compared""",
)

_FATES = """
    out_of_scope repeated missing_wait negative_wait missing_resolution missing_channel kept
""".split()
STAGE_ROW_FUNNEL = statement(
    _ALL_RAW,
    f"""
fates AS (
    SELECT date_trunc('month', created_date)::DATE AS month_start, CASE
        WHEN ({IN_SCOPE}) IS NOT TRUE THEN 'out_of_scope'
        WHEN place > min(place) FILTER ({IN_SCOPE}) OVER (PARTITION BY unique_key) THEN 'repeated'
        WHEN closed_date IS NULL THEN 'missing_wait'
        WHEN closed_date < created_date THEN 'negative_wait'
        WHEN resolution_description IS NULL THEN 'missing_resolution'
        WHEN channel IS NULL THEN 'missing_channel'
        ELSE 'kept' END AS fate
    FROM ordered)""",
    f"""
SELECT month_start, count(*) AS raw_rows, {_expand_template("count(*) FILTER (fate = '@') AS @", _FATES)}
FROM fates GROUP BY ALL""",
)

PROFILE_EXTENT = """
SELECT count(*) AS row_count, 31 AS column_count,
    min(created_date) AS first_created, max(created_date) AS last_created,
    replace(strftime(first_created, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS next_cursor
FROM raw_requests"""

PROFILE_SUMMARY = _expand_template(
    """
SELECT '@' AS column_name, count(@) AS count, min(@) AS min_time, max(@) AS max_time,
    avg(epoch(@)) AS mean_seconds, quantile_cont(epoch(@), 0.25) AS p25_seconds,
    quantile_cont(epoch(@), 0.5) AS p50_seconds, quantile_cont(epoch(@), 0.75) AS p75_seconds
FROM raw_requests""",
    ["created_date", "closed_date"],
    " UNION ALL ",
)

LOAD_NORMALIZED_STORE = statement(_ALL_RAW, _FRESH_STORE, "FROM store_request")

BUILD_LOCATION = statement(_ALL_RAW, _FRESH_STORE, "FROM store_location")

BUILD_LOOKUP_TABLES = statement(
    _ALL_RAW,
    _FRESH_STORE,
    """
SELECT 'agency' AS table_name, agency_id AS member_id, agency_code AS name, agency_name AS detail
FROM store_agency
UNION ALL SELECT 'complaint', complaint_id, complaint_type, descriptor FROM store_complaint
UNION ALL SELECT 'borough', borough_id, borough_name, NULL FROM store_borough
UNION ALL SELECT 'park', park_id, park_facility_name, park_borough FROM store_park""",
)

LOAD_NORMALIZED_STORE_COMPAT = statement(
    _ALL_RAW,
    _FRESH_IDS,
    f"""
legacy_locations AS (
    SELECT row_number() OVER (ORDER BY min(place)) - 1 AS location_id, {", ".join(_ADDRESS)}
    FROM ordered GROUP BY community_board, location_type, {", ".join(_ADDRESS)})""",
    f"""
SELECT request_id,
    (SELECT max(complaint_id) FROM complaint_ids c WHERE c.complaint_type = r.complaint_type)
        AS complaint_id,
    (SELECT max(park_id) FROM park_ids p WHERE p.park_facility_name = r.park_facility_name)
        AS park_id,
    (SELECT max(location_id) FROM legacy_locations l WHERE {_null_safe_equals_sql("l", "r", _ADDRESS)})
        AS location_id
FROM first_rows r""",
)


def _appended_ids_sql(table: str, key: list[str]) -> str:
    existing_table = "named_locations" if table == "location" else f"store_{table}"
    return f"""
{table}_ids AS (
    SELECT max({table}_id) AS {table}_id, {", ".join(key)} FROM {existing_table} GROUP BY ALL
    UNION ALL
    SELECT row_number() OVER (ORDER BY min(place))
           + (SELECT coalesce(max({table}_id), -1) FROM {existing_table}), {", ".join(key)}
    FROM ordered r ANTI JOIN {existing_table} s ON {_null_safe_equals_sql("r", "s", key)}
    GROUP BY {", ".join(key)})"""


APPEND_NORMALIZED_STORE = statement(
    _ALL_RAW,
    _NAMED_LOCATIONS,
    *(_appended_ids_sql(table, key) for table, key in _PARENT_KEYS.items()),
    f"""
SELECT *, false AS is_new FROM store_request
UNION ALL SELECT *, true FROM ({_LINKED_REQUESTS}) ANTI JOIN store_request USING (request_id)""",
)

UNMATCHED_LOCATIONS = statement(
    _ALL_RAW,
    _NAMED_LOCATIONS,
    f"""
SELECT unique_key, created_date, incident_address, incident_zip, location_type,
    EXISTS (FROM named_locations l WHERE {_null_safe_equals_sql("l", "r", _ADDRESS)}) AS only_type_is_new
FROM ordered r
WHERE NOT EXISTS (FROM named_locations l WHERE {_null_safe_equals_sql("l", "r", _PARENT_KEYS["location"])})""",
)

LAST_KEY_PER_VALUE = statement(
    _NAMED_LOCATIONS,
    " UNION ALL ".join(
        f"""
FROM (SELECT '{table}' AS table_name, {table}_id AS member_id,
          (SELECT max({table}_id) FROM {relation} o WHERE {match_condition}) AS found_id,
          (SELECT count(*) FROM store_request r WHERE r.{table}_id = m.{table}_id) AS requests
      FROM {relation} m)
WHERE member_id IS DISTINCT FROM found_id"""
        for table, relation, match_condition in [
            ("complaint", "store_complaint", "o.complaint_type = m.complaint_type"),
            ("park", "store_park", "o.park_facility_name = m.park_facility_name"),
            ("location", "named_locations", _null_safe_equals_sql("o", "m", _ADDRESS)),
        ]
    ),
)

NEWEST_DELIVERIES = """
newest AS (
    FROM request_feed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY unique_key
        ORDER BY resolution_action_updated_date DESC NULLS LAST, delivery_id DESC))"""

MERGE_REQUEST_UPDATES = statement(
    REQUESTS,
    NEWEST_DELIVERIES,
    """
changes AS (
    SELECT n.*, if(s.request_id IS NULL, 'inserted', 'updated') AS action
    FROM newest n LEFT JOIN store_request s ON s.request_id = n.unique_key
    WHERE s.request_id IS NULL OR coalesce(resolution_action_updated_date, '-infinity')
                                  > coalesce(resolution_action_updated_timestamp, '-infinity'))""",
    f"""
SELECT {_REQUEST_COLUMNS}, complaint_type, incident_address, resolution_description,
    'kept' AS action
FROM requests WHERE request_id NOT IN (SELECT unique_key FROM changes)
UNION ALL
SELECT unique_key, created_date, closed_date, resolution_action_updated_date, status,
    open_data_channel_type, complaint_type, incident_address, resolution_description, action
FROM changes""",
)

REQUEST_STATUS_HISTORY = """
WITH versions AS (
    SELECT DISTINCT unique_key, resolution_action_updated_date AS updated, delivery_id, status
    FROM request_feed WHERE updated IS NOT NULL),
marked AS (
    SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS starts
    FROM versions WINDOW w AS (PARTITION BY unique_key ORDER BY updated, delivery_id)),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY unique_key ORDER BY updated, delivery_id)::INT
        AS version_no
    FROM marked)
SELECT unique_key, version_no, status, min(updated) AS valid_from,
    lead(min(updated)) OVER (PARTITION BY unique_key ORDER BY version_no) AS valid_to,
    count(*) AS deliveries
FROM numbered GROUP BY unique_key, version_no, status"""

DENORMALIZE_REQUESTS = statement(
    REQUESTS, f"SELECT {', '.join(FLAT.columns)} FROM requests"
)

_CALENDAR_PARTS = _expand_template(
    """year(@_timestamp)::INT AS @_year, month(@_timestamp)::INT AS @_month,
    day(@_timestamp)::INT AS @_day, hour(@_timestamp)::INT AS @_hour,
    (isodow(@_timestamp) - 1)::INT AS @_weekday""",
    ["created", "closed"],
)
CLEAN_REQUESTS = statement(
    FACTS,
    f"""
SELECT {", ".join(FLAT.columns)}, hours / 24 AS waittime, {_CALENDAR_PARTS},
    coalesce(NOT isnan(latitude), false) AS has_precise_location, {OUTCOME} AS resolution_type
FROM folded""",
)

CLEANED_WITH_FACTS = f"""
SELECT *, channel IS NOT NULL AND agency_code IS NOT NULL AND agency_name IS NOT NULL AS is_fact
FROM ({CLEAN_REQUESTS})"""

REJECTED_REQUESTS = statement(
    FACTS,
    """
SELECT request_id, CASE
        WHEN seconds IS NULL THEN 'missing_time'
        WHEN closed_timestamp < created_timestamp THEN 'negative_wait'
        WHEN resolution_description IS NULL THEN 'missing_resolution'
        WHEN agency_code IS NULL OR agency_name IS NULL THEN 'missing_agency'
        ELSE 'missing_channel' END AS reason,
    status, created_timestamp, closed_timestamp
FROM requests ANTI JOIN facts USING (request_id)""",
)

CLASSIFY_RESOLUTION = f"""
SELECT request_id,
    (SELECT min(rule_id) FROM resolution_rules
     WHERE contains(lower(resolution_description), phrase)) AS rule_id,
    {OUTCOME} AS resolution_type
FROM store_request WHERE resolution_description IS NOT NULL"""

FOLD_RARE_CATEGORIES = statement(
    REQUESTS,
    _VALUES,
    "SELECT column_name, value, value_count, merged_count, corrected AS folded_value FROM mapping",
)

FOLD_RARE_CATEGORIES_COMPAT = statement(
    REQUESTS,
    _VALUES,
    """
SELECT column_name, value, value_count, legacy AS folded_value, legacy <> corrected AS differs
FROM mapping""",
)

FOLD_CHANGES_AFTER_APPEND = statement(
    REQUESTS,
    _VALUES,
    """
SELECT column_name, upper(value) AS value,
    count(*) FILTER (created_timestamp < '2025-09-01') AS count_before, count(*) AS count_after
FROM category_values WHERE upper(value) NOT IN ('UNSPECIFIED', 'OTHER')
GROUP BY 1, 2 HAVING count_before BETWEEN 1 AND 100 AND count_after > 100""",
)

VALUE_COUNTS = statement(
    REQUESTS,
    _VALUES,
    """
SELECT column_name, value, value_count AS count,
    row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value) AS rank
FROM counts""",
)

PROFILE_NULLS = statement(
    REQUESTS,
    f"profiled AS (SELECT * REPLACE ({NAN_AS_NULL}) FROM valid)",
    _expand_template(
        """
SELECT '@' AS column_name, count(*) - count(@) AS null_count, null_count / count(*) AS null_share
FROM profiled HAVING null_count > 0""",
        FLAT.columns,
        " UNION ALL ",
    ),
)

PROFILE_LOW_CARDINALITY = statement(
    REQUESTS,
    _VALUES,
    """
SELECT *, count / sum(count) OVER (PARTITION BY column_name) AS share
FROM (SELECT column_name, corrected AS value, sum(value_count)::BIGINT AS count
      FROM mapping GROUP BY 1, 2)
QUALIFY count(*) OVER (PARTITION BY column_name) <= 10""",
)

LOAD_STAR_SCHEMA = statement(
    STAR, "SELECT * EXCLUDE (load_no) FROM fact_service_request"
)

APPEND_STAR_FACTS = statement(
    _star_sql("if(created_timestamp < '2025-12-01', 1, 2)"), "FROM fact_service_request"
)

STAR_JOIN = statement(
    STAR,
    """
SELECT request_id AS fact_id, date, year(date)::INT AS year, month(date)::INT AS month,
    day(date)::INT AS day, (isodow(date) - 1)::INT AS weekday,
    (isodow(date) >= 6)::INT AS is_weekend,
    agency_code, arg_min(agency_name, request_id) OVER (PARTITION BY agency_code) AS agency_name,
    complaint_type, if(complaint_type IS NULL, NULL, complaint_descriptor) AS descriptor,
    channel AS channel_name, resolution_type, location_type, board_id, borough_name AS borough,
    zip, city, hours AS wait_time_hours
FROM loaded""",
)

BUILD_DIM_DATE = statement(
    STAR,
    """
SELECT date_key, date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    (isodow(date) - 1)::INT AS weekday, (isodow(date) >= 6)::INT AS is_weekend
FROM dim_date""",
)

BUILD_DIM_LOCATION = statement(
    STAR,
    """
SELECT location_key, location_type, board_id, borough_name AS borough, zip, city
FROM dim_location""",
)

BUILD_CATEGORY_DIMENSIONS = statement(
    STAR,
    """
SELECT 'dim_agency' AS dimension, agency_key AS member_key, d.agency_code AS name,
    agency_name AS detail
FROM dim_agency d JOIN loaded ON request_id = first_id
UNION ALL
SELECT 'dim_complaint', complaint_key, complaint_type, complaint_descriptor FROM dim_complaint
UNION ALL SELECT 'dim_channel', channel_key, channel, NULL FROM dim_channel
UNION ALL SELECT 'dim_resolution', resolution_key, resolution_type, NULL FROM dim_resolution""",
)

_FULLY_LOCATED = _expand_template("@ IS NOT NULL", _DIMENSION_KEYS["location"], " AND ")

BUILD_DIM_LOCATION_COMPAT = statement(
    _facts_sql("legacy"),
    f"""
FROM (SELECT row_number() OVER (ORDER BY min(request_id)) - 1 AS location_key,
          location_type, board_id, borough_name AS borough, zip, city, count(*) AS fact_count,
          count(*) FILTER ({_FULLY_LOCATED}) AS linked_count
      FROM facts GROUP BY location_type, board_id, borough_name, zip, city)
WHERE location_type IS NOT NULL""",
)

WAIT_TIME_REPORTS = statement(FACTS, REPORT_GROUPS, _SEVEN_REPORTS)
WAIT_REPORTS_FOR_MONTH = statement(
    f"all_facts AS ({statement(FACTS, 'FROM facts')})",
    "facts AS (FROM all_facts WHERE date_trunc('month', created_timestamp) = '2025-11-01')",
    REPORT_GROUPS,
    _SEVEN_REPORTS,
)
WAIT_TIME_REPORTS_COMPAT = statement(
    _facts_sql("legacy"), _report_groups_sql(_FULLY_LOCATED), _SEVEN_REPORTS
)
WAIT_BY_CHANNEL = _wait_report_sql("channel AS channel_name")
WAIT_BY_LOCATION_TYPE = _wait_report_sql(
    "coalesce(location_type, 'UNKNOWN') AS location_type"
)
WAIT_BY_BOROUGH = _wait_report_sql("borough_name AS borough")
WAIT_BY_CITY = _wait_report_sql("city")
WAIT_BY_WEEKDAY = _wait_report_sql("""(isodow(created_timestamp) - 1)::INT AS weekday,
    (isodow(created_timestamp) >= 6)::INT AS is_weekend""")
WAIT_BY_MONTH = _wait_report_sql("month(created_timestamp)::INT AS month")
WAIT_BY_COMPLAINT = _wait_report_sql(
    "complaint_type", where="complaint_type IS NOT NULL"
)

SQL_OVER_LAYERS = statement(
    FACTS,
    f"""
SELECT street_name, (isodow(created_timestamp) >= 6)::INT AS is_weekend, count(*) AS count,
    avg(hours) AS mean_waittime_hours
FROM facts WHERE {OUTCOME} = 'ENFORCEMENT_ACTION' GROUP BY ALL""",
)

RUN_ALL_STAGES = statement(
    PAGE_RECORDS,
    f"extracted AS (SELECT {_RAW} FROM page_records WHERE good AND {IN_SCOPE})",
    _raw_order_sql(f"(SELECT * REPLACE ({_TOKENS_AS_NULL}) FROM extracted)"),
    _FRESH_STORE,
    FACTS,
    REPORT_GROUPS,
    _SEVEN_REPORTS,
)

_REFRESHED_TABLES = {
    **{name: f"store_{name}" for name in _PARENT_KEYS},
    "service_request": "store_request",
    "requests_cleaned": "valid",
    **{f"dim_{name}": f"dim_{name}" for name in _DIMENSION_KEYS},
    "fact_service_request": "fact_service_request",
}
REFRESH_ALL_LAYERS = statement(
    _RAW_IN_SCOPE,
    _FRESH_STORE,
    STAR,
    " UNION ALL ".join(
        f"""
SELECT '{name}' AS table_name,
    {f"(SELECT count(*) FROM main.{relation})" if relation.startswith("store_") else 0} AS rows_before,
    (SELECT count(*) FROM {relation}) AS rows_after"""
        for name, relation in _REFRESHED_TABLES.items()
    ),
)

REFRESH_DAILY_SUMMARY = statement(
    REQUESTS,
    f"""
SELECT created_timestamp::DATE AS created_day, upper(channel) AS channel, {WAIT_STATISTICS},
    if(max(max(closed_timestamp)) OVER (PARTITION BY created_day) < '2025-12-01', 1, 2) AS last_run
FROM valid GROUP BY 1, 2""",
)

_CHANGED = _expand_template(
    "if(f.@ <> r.@ AND f.@ {0} upper(r.@), '@', NULL)", _CATEGORIES
)
TRACE_CLEANING_CHANGES = statement(
    FACTS,
    f"""
SELECT r.request_id, f.request_id IS NOT NULL AS kept,
    if(kept, concat_ws(',', {_CHANGED.format("=")}), NULL) AS recased_columns,
    if(kept, concat_ws(',', {_CHANGED.format("<>")}), NULL) AS folded_columns
FROM requests r LEFT JOIN folded f ON f.request_id = r.request_id""",
)

_REQUEST_PARENTS = ["agency", "complaint", "location", "park"]
_KEY_STATE = """
    CASE WHEN r.@_id IS NULL THEN 'absent' WHEN @.survivor IS NULL THEN 'cleared'
         WHEN @.survivor = r.@_id THEN 'kept' ELSE 'merged' END AS @_state"""
REPAIR_NORMALIZED_STORE = statement(
    *(f"""
{table} AS (
    SELECT {table}_id, max({table}_id) OVER (PARTITION BY {", ".join(_PARENT_KEYS[table])}) survivor
    FROM store_{table})""" for table in ("agency", "complaint", "borough", "park")),
    f"""
location AS (
    SELECT location_id, max(location_id) OVER (PARTITION BY survivor, {", ".join(_PLACE)}) survivor
    FROM (SELECT * REPLACE ({NAN_AS_NULL}) FROM store_location)
    LEFT JOIN borough USING (borough_id))
""",
    f"""
SELECT request_id, {_expand_template("@.survivor AS @_id", _REQUEST_PARENTS)},
    {_expand_template(_KEY_STATE, _REQUEST_PARENTS)}
FROM store_request r {_expand_template("LEFT JOIN @ ON @.@_id = r.@_id", _REQUEST_PARENTS, " ")}""",
)

_FACT_VALUES = f"""
SELECT request_id AS fact_id, created_timestamp::DATE AS date, agency_code, complaint_type,
    if(complaint_type IS NULL, NULL, complaint_descriptor) AS descriptor, channel AS channel_name,
    {OUTCOME} AS resolution_type, coalesce(location_type, 'UNKNOWN') AS location_type, board_id,
    borough_name AS borough, zip, city, hours AS wait_time_hours, hours / 24 AS wait_time_days
FROM facts"""
_MERGED_VALID = """
valid AS (
    FROM (FROM requests WHERE request_id NOT IN (SELECT unique_key FROM applied)
          UNION ALL BY NAME
          SELECT unique_key AS request_id, created_date AS created_timestamp,
              closed_date AS closed_timestamp, open_data_channel_type AS channel,
              resolution_description, agency AS agency_code, agency_name, complaint_type,
              descriptor AS complaint_descriptor, location_type, borough AS borough_name, city,
              nullif(regexp_extract(community_board, '\\S+'), '') AS board_id, incident_zip AS zip,
              date_sub('second', created_date, closed_date) / 3600 AS hours
          FROM applied)
    WHERE closed_timestamp >= created_timestamp AND resolution_description IS NOT NULL)"""
_SYNCED = f"""{REQUESTS}, {NEWEST_DELIVERIES},
taken AS (
    FROM newest
    WHERE unique_key IN (SELECT request_id FROM ({MERGE_REQUEST_UPDATES}) WHERE action <> 'kept')),
applied AS (
    SELECT * REPLACE (coalesce(
        (SELECT arg_max([s.agency_name], agency_id) FROM store_agency s
         WHERE s.agency_code IS NOT DISTINCT FROM t.agency),
        (SELECT arg_max([o.agency_name], (o.created_date, o.unique_key)) FROM taken o
         WHERE o.agency IS NOT DISTINCT FROM t.agency))[1] AS agency_name)
    FROM taken t),
old_facts AS MATERIALIZED ({statement(FACTS, _FACT_VALUES)}),
new_facts AS MATERIALIZED ({statement(_facts_sql("corrected", _MERGED_VALID), _FACT_VALUES)})"""

SYNC_STAR_WITH_STORE = statement(
    _SYNCED,
    """
SELECT fact_id, CASE WHEN fact_id NOT IN (SELECT fact_id FROM old_facts) THEN 'inserted'
                     WHEN fact_id IN (SELECT fact_id FROM (FROM new_facts EXCEPT FROM old_facts))
                         THEN 'updated' ELSE 'kept' END AS action, * EXCLUDE (fact_id)
FROM new_facts
UNION ALL
SELECT fact_id, 'deleted', * EXCLUDE (fact_id)
FROM old_facts ANTI JOIN new_facts USING (fact_id)""",
)

_SHOWN_MEMBERS = (
    "date agency_code complaint_type channel_name resolution_type city".split()
)
PUBLISH_OPEN_TABLES = statement(
    _SYNCED,
    """
merged AS (
    SELECT request_id, status, closed_timestamp, agency_code, complaint_type, incident_address,
        borough_name, park_facility_name
    FROM requests WHERE request_id NOT IN (SELECT unique_key FROM applied)
    UNION ALL
    SELECT unique_key, status, closed_date, agency, complaint_type, incident_address, borough,
        park_facility_name
    FROM applied)""",
    f"""
SELECT merged.*, fact_id IS NOT NULL AS is_fact, {_expand_template("f.@ AS fact_@", _SHOWN_MEMBERS)},
    wait_time_hours
FROM merged LEFT JOIN new_facts f ON fact_id = request_id""",
)

_STAYS = {
    "request": "row_id NOT IN (SELECT request_id FROM due)",
    "location": """row_id = (SELECT max(location_id) FROM store_location)
        OR NOT EXISTS (FROM due WHERE due.location_id = row_id)
        OR EXISTS (FROM remaining WHERE remaining.location_id = row_id)""",
}
ARCHIVE_CLOSED_REQUESTS = statement(
    """
due AS (
    FROM store_request LEFT JOIN store_location USING (location_id)
    WHERE status = 'Closed' AND created_timestamp < '2025-09-01' AND closed_timestamp < '2025-09-01'
),
remaining AS (FROM store_request ANTI JOIN due USING (request_id))""",
    " UNION ALL ".join(
        f"""
SELECT 'store_{table}' AS table_name, row_id, {_STAYS.get(table, "true")} AS in_store,
    EXISTS (FROM due WHERE due.{table}_id = row_id) AS in_archive
FROM (SELECT {table}_id AS row_id FROM store_{table})"""
        for table in (*_PARENT_KEYS, "request")
    ),
)

"""What each analysis returns, stated in DuckDB's SQL over a data folder's tables.

The statements are written to be obviously right, not fast. The tests compare the jobs with them.
Those named `EXACT_...` give the true values that the estimates are measured against.
"""

from __future__ import annotations

from casemart.plans.sql import (
    FACTS,
    NAN_AS_NULL,
    OUTCOME,
    REPORT_GROUPS,
    REQUESTS,
    WAIT_STATISTICS,
    statement,
)

WAIT_BY_AGENCY_RESOLUTION = statement(
    FACTS,
    f"""
SELECT *, count / sum(count) OVER (PARTITION BY agency_code) AS share
FROM (SELECT {WAIT_STATISTICS}, agency_code, resolution_type
      FROM (SELECT *, {OUTCOME} AS resolution_type FROM facts) GROUP BY ALL)""",
)

WAIT_CUBE = statement(
    FACTS,
    f"""
SELECT grouping(borough, complaint_type, channel_name, month_start)::INT AS rolled_up,
    borough, complaint_type, channel_name, month_start, {WAIT_STATISTICS}
FROM (SELECT borough_name AS borough, complaint_type, channel AS channel_name, hours,
          date_trunc('month', created_timestamp)::DATE AS month_start FROM facts)
GROUP BY CUBE (borough, complaint_type, channel_name, month_start) HAVING count(*) > 0""",
)

WAIT_GEOGRAPHY_ROLLUP = statement(
    FACTS,
    f"""
SELECT (3 - grouping(borough_name) - grouping(board_id) - grouping(zip))::INT AS depth,
    borough_name AS borough, board_id, zip, {WAIT_STATISTICS}
FROM facts GROUP BY ROLLUP (borough_name, board_id, zip) HAVING count(*) > 0""",
)

WAIT_VARIANCE_EXPLAINED = statement(
    FACTS,
    REPORT_GROUPS,
    """
SELECT report, count(DISTINCT [group_value]) AS groups, count(*) AS count,
    if(min(hours) = max(hours), NULL, sum((group_mean - mean) ** 2) / sum((hours - mean) ** 2))
        AS variance_explained
FROM (SELECT *, avg(hours) OVER (PARTITION BY report) AS mean,
          avg(hours) OVER (PARTITION BY report, group_value) AS group_mean FROM report_groups)
GROUP BY report""",
)

MONTHLY_WAIT_CHANGE = statement(
    REQUESTS,
    """
cells AS (
    SELECT *, n / sum(n) OVER (PARTITION BY month) AS share
    FROM (SELECT date_trunc('month', created_timestamp) AS month, [upper(complaint_type)] AS type,
              count(*) AS n, avg(hours) AS mean FROM valid GROUP BY ALL)),
earlier AS (
    SELECT month + INTERVAL 1 MONTH AS month, type, share AS old_share, mean AS old_mean
    FROM cells)""",
    """
SELECT month::DATE AS month_start, type[1] AS complaint_type, coalesce(c.share, 0) AS share,
    mean AS mean_waittime_hours,
    coalesce((c.share - old_share) * (mean + old_mean) / 2, c.share * mean, -old_share * old_mean)
        AS mix_hours,
    coalesce((mean - old_mean) * (c.share + old_share) / 2, 0) AS speed_hours
FROM cells c FULL JOIN earlier USING (month, type)
WHERE month IN (SELECT month FROM cells) AND month IN (SELECT month FROM earlier)""",
)

WAIT_PERCENTILES_BY_COMPLAINT = statement(
    REQUESTS,
    """
SELECT upper(complaint_type) AS complaint_type, count(*) AS count,
    quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours,
    quantile_cont(hours, 0.99) AS p99_hours, max(hours) AS max_hours
FROM valid GROUP BY 1""",
)

WAIT_OUTLIERS = statement(
    REQUESTS,
    """
SELECT request_id, upper(complaint_type) AS complaint_type, seconds AS wait_seconds,
    4 * quantile_cont(seconds, 0.75) OVER w - 3 * quantile_cont(seconds, 0.25) OVER w
        AS fence_seconds
FROM valid WINDOW w AS (PARTITION BY upper(valid.complaint_type))
QUALIFY wait_seconds > fence_seconds""",
)

_COVERED = """
covered AS (
    SELECT upper(agency_code) AS agency_code, created_timestamp, closed_timestamp FROM requests
    WHERE created_timestamp IS NOT NULL AND (closed_timestamp < created_timestamp) IS NOT TRUE)"""

CLOSURE_SURVIVAL_CURVE = statement(
    REQUESTS,
    _COVERED,
    """
ages AS (
    SELECT agency_code, (closed_timestamp <= now) IS TRUE AS is_closing,
        date_sub('hour', created_timestamp, if(is_closing, closed_timestamp, now)) AS age_hours
    FROM (SELECT *, (SELECT max(created_timestamp) FROM store_request) AS now FROM covered)),
steps AS (
    SELECT agency_code, age_hours,
        (SELECT count(*) FROM ages a
         WHERE a.agency_code IS NOT DISTINCT FROM s.agency_code AND a.age_hours >= s.age_hours)
            AS at_risk,
        closings
    FROM (SELECT agency_code, age_hours, count(*) AS closings
          FROM ages WHERE is_closing GROUP BY ALL) s)""",
    """
SELECT *, product(1 - closings / at_risk) OVER (PARTITION BY agency_code ORDER BY age_hours)
    AS share_open
FROM steps""",
)

WEEKDAY_HOUR_LOAD = statement(
    REQUESTS,
    """
slots AS (
    SELECT (isodow(created_timestamp) - 1) * 24 + hour(created_timestamp) AS created_slot,
        (isodow(closed_timestamp) - 1) * 24 + hour(closed_timestamp) AS closed_slot, hours
    FROM valid)""",
    """
SELECT (slot // 24)::INT AS weekday, (slot % 24)::INT AS hour,
    (SELECT count(*) FROM slots WHERE created_slot = slot) AS created_count,
    (SELECT count(*) FROM slots WHERE closed_slot = slot) AS closed_count,
    (SELECT avg(hours) FROM slots WHERE created_slot = slot) AS mean_waittime_hours
FROM range(168) week(slot)""",
)


def _date_spine_cte(group: str, rows: str) -> str:
    first, last = (
        f"(SELECT {end}(created_timestamp)::DATE FROM {rows})" for end in ("min", "max")
    )
    return f"""
days AS (
    SELECT {group}, unnest(generate_series({first}, {last}, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT {group} FROM {rows}))"""


DAILY_VOLUME_TREND = statement(
    REQUESTS,
    """
created AS (
    SELECT upper(borough_name) AS borough, created_timestamp
    FROM requests WHERE created_timestamp IS NOT NULL)""",
    _date_spine_cte("borough", "created"),
    """
daily AS (
    SELECT d.borough, day, count(created_timestamp) AS requests
    FROM days d LEFT JOIN created c
        ON c.borough IS NOT DISTINCT FROM d.borough AND created_timestamp::DATE = day
    GROUP BY ALL)""",
    """
SELECT *, coalesce(baseline > 0 AND requests > 2 * baseline, false) AS is_spike
FROM (SELECT *,
          if(row_number() OVER w > 6, avg(requests) OVER (w ROWS 6 PRECEDING), NULL) AS mean_7d,
          (lag(requests, 7) OVER w + lag(requests, 14) OVER w
           + lag(requests, 21) OVER w + lag(requests, 28) OVER w) / 4 AS baseline
      FROM daily WINDOW w AS (PARTITION BY borough ORDER BY day))""",
)

OPEN_BACKLOG_DAILY = statement(
    REQUESTS,
    _COVERED,
    _date_spine_cte("agency_code", "covered"),
    """
SELECT d.agency_code, day, count(*) FILTER (created_timestamp::DATE = day) AS opened,
    count(*) FILTER (closed_timestamp::DATE = day) AS closed,
    count(*) FILTER (created_timestamp::DATE <= day AND (closed_timestamp::DATE <= day) IS NOT TRUE)
        AS backlog
FROM days d JOIN covered c ON c.agency_code IS NOT DISTINCT FROM d.agency_code
GROUP BY d.agency_code, day""",
)

BOARD_REQUESTS = f"""{REQUESTS},
board_requests AS (
    SELECT upper(borough_name) AS borough, upper(board_id) AS board_id,
        upper(complaint_type) AS complaint_type, seconds, hours
    FROM valid
    WHERE borough_name IS NOT NULL AND board_id IS NOT NULL AND complaint_type IS NOT NULL)"""

TOP_COMPLAINTS_PER_BOARD = statement(
    BOARD_REQUESTS,
    """
SELECT borough, board_id, row_number() OVER (w ORDER BY count(*) DESC, complaint_type)::INT AS rank,
    complaint_type, count(*) AS count, count(*) / sum(count(*)) OVER w AS share,
    avg(hours) AS mean_waittime_hours
FROM board_requests GROUP BY borough, board_id, complaint_type
WINDOW w AS (PARTITION BY borough, board_id) QUALIFY rank <= 3""",
)

_ADDRESSED = f"""{REQUESTS},
addressed AS (
    SELECT *, [incident_address, zip] AS address, upper(complaint_type) AS type
    FROM requests WHERE created_timestamp IS NOT NULL AND incident_address IS NOT NULL)"""

CHRONIC_ADDRESSES = statement(
    _ADDRESSED,
    """
runs AS (
    SELECT address, count(*) AS days
    FROM (SELECT address, day - row_number() OVER (PARTITION BY address ORDER BY day)::INT AS run
          FROM (SELECT DISTINCT address, created_timestamp::DATE AS day FROM addressed))
    GROUP BY address, run),
types AS (
    SELECT address, type, count(*) AS n FROM addressed WHERE type IS NOT NULL GROUP BY ALL)""",
    """
SELECT address[1] AS incident_address, address[2] AS zip, count(*) AS requests,
    count(DISTINCT created_timestamp::DATE) AS active_days,
    (SELECT max(days) FROM runs r WHERE r.address = a.address) AS longest_streak_days,
    min(created_timestamp) AS first_created, max(created_timestamp) AS last_created,
    (SELECT first(type ORDER BY n DESC, type) FROM types t WHERE t.address = a.address)
        AS top_complaint
FROM addressed a GROUP BY address HAVING active_days >= 3""",
)

REPEAT_AFTER_CLOSURE = statement(
    _ADDRESSED,
    f"""
cases AS (
    SELECT {OUTCOME} AS resolution_type,
        (SELECT epoch(min(n.created_timestamp) - c.closed_timestamp) / 3600 FROM addressed n
         WHERE n.address = c.address AND n.type = c.type
           AND n.created_timestamp > c.closed_timestamp
           AND n.created_timestamp <= c.closed_timestamp + INTERVAL 168 HOURS) AS gap
    FROM addressed c SEMI JOIN valid USING (request_id) WHERE type IS NOT NULL)""",
    """
SELECT resolution_type, count(*) AS cases, count(gap) AS repeated,
    count(gap) / count(*) AS repeat_share, avg(gap) AS mean_hours_to_repeat
FROM cases GROUP BY ALL""",
)

COMPLAINT_ASSOCIATIONS = statement(
    _ADDRESSED,
    """
items AS (
    SELECT *, count(*) OVER (PARTITION BY type) AS holding
    FROM (SELECT DISTINCT (address, date_trunc('month', created_timestamp)) AS basket, type
          FROM addressed WHERE type IS NOT NULL))""",
    """
SELECT a.type AS antecedent, c.type AS consequent, count(*) AS baskets,
    count(*) / a.holding AS confidence,
    count(*) / a.holding / (c.holding / (SELECT count(DISTINCT basket) FROM items)) AS lift
FROM items a JOIN items c ON a.basket = c.basket AND a.type <> c.type
GROUP BY a.type, c.type, a.holding, c.holding HAVING count(*) >= 5""",
)

_PLACED = f"""{REQUESTS},
placed AS (
    SELECT *, x_coordinate_state_plane AS x, y_coordinate_state_plane AS y,
        floor(x / 1000)::BIGINT AS cell_x, floor(y / 1000)::BIGINT AS cell_y
    FROM (SELECT * REPLACE ({NAN_AS_NULL}) FROM requests)
    WHERE x > 0 AND x < 1e7 AND y > 0 AND y < 1e7)"""

NEARBY_DUPLICATE_REQUESTS = statement(
    _PLACED,
    """
SELECT r.request_id, e.request_id AS earlier_request_id,
    epoch(r.created_timestamp - e.created_timestamp) AS gap_seconds,
    sqrt((r.x - e.x) ** 2 + (r.y - e.y) ** 2) AS distance_feet
FROM placed r JOIN placed e ON upper(e.complaint_type) = upper(r.complaint_type)
    AND e.created_timestamp
        BETWEEN r.created_timestamp - INTERVAL 60 MINUTES AND r.created_timestamp
WHERE (e.created_timestamp, e.request_id) < (r.created_timestamp, r.request_id)
    AND distance_feet <= 300
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.request_id ORDER BY e.created_timestamp DESC, e.request_id DESC)""",
)

_TOUCH = "abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1"

HOTSPOT_GRID = statement(
    _PLACED,
    """
cells AS (
    SELECT cell_x, cell_y, count(*) AS count, count(DISTINCT location_id) AS locations,
        avg(hours) AS mean_waittime_hours
    FROM placed SEMI JOIN valid USING (request_id) GROUP BY ALL)""",
    f"""
SELECT *, (SELECT sum(b.count)::BIGINT FROM cells b WHERE {_TOUCH}) AS neighbourhood_count
FROM cells a""",
)

HOTSPOT_REGIONS = statement(
    f"RECURSIVE {_PLACED}",
    f"""
dense AS (
    SELECT *, [cell_x, cell_y] AS cell
    FROM (SELECT cell_x, cell_y, count(*) AS count FROM placed GROUP BY ALL)
    QUALIFY count >= avg(count) OVER ()),
links AS (SELECT a.cell AS here, b.cell AS there FROM dense a JOIN dense b ON {_TOUCH}),
reached(cell, other) AS (
    SELECT cell, cell FROM dense
    UNION SELECT cell, there FROM reached JOIN links ON here = other)""",
    """
SELECT cell_x, cell_y, count, least_cell[1] AS region_x, least_cell[2] AS region_y,
    count(*) OVER w AS region_cells, sum(count) OVER w::BIGINT AS region_requests
FROM dense JOIN (SELECT cell, min(other) AS least_cell FROM reached GROUP BY cell) USING (cell)
WINDOW w AS (PARTITION BY least_cell)""",
)

RESOLVE_DUPLICATE_LOCATIONS = r"""
WITH RECURSIVE keyed AS (
    SELECT location_id, bbl, zip,
        trim(regexp_replace(upper(incident_address), '[ \t\r\n]+', ' ', 'g'), ' ') AS street
    FROM store_location),
links AS (
    SELECT a.location_id AS here, b.location_id AS there
    FROM keyed a JOIN keyed b USING (bbl) WHERE bbl <> ''
    UNION SELECT a.location_id, b.location_id
    FROM keyed a JOIN keyed b USING (zip, street) WHERE street <> ''),
reached(location_id, other) AS (
    SELECT location_id, location_id FROM keyed
    UNION SELECT location_id, there FROM reached JOIN links ON here = other)
SELECT location_id, min(other) AS property_id, count(*) AS property_size
FROM reached GROUP BY ALL"""

RESOLUTION_MIX_BY_COMPLAINT = statement(
    REQUESTS,
    f"""
SELECT *, count / sum(count) OVER (PARTITION BY complaint_type, borough) AS share,
    sum(count) OVER (PARTITION BY complaint_type, resolution_type)
        / sum(count) OVER (PARTITION BY complaint_type) AS citywide_share
FROM (SELECT *, count(*) AS count
      FROM (SELECT upper(complaint_type) AS complaint_type, upper(borough_name) AS borough,
                {OUTCOME} AS resolution_type FROM valid)
      GROUP BY ALL)""",
)

RESOLUTION_RULE_COVERAGE = """
WITH matches AS (
    SELECT rule_id, min(rule_id) OVER w AS winner, arg_min(bucket_name, rule_id) OVER w AS outcome
    FROM store_request JOIN resolution_rules ON contains(lower(resolution_description), phrase)
    WINDOW w AS (PARTITION BY request_id))
SELECT rule_id, bucket_name, count(winner) AS matched,
    count(*) FILTER (winner = rule_id) AS decided,
    count(*) FILTER (outcome <> bucket_name) AS overruled
FROM resolution_rules LEFT JOIN matches USING (rule_id) GROUP BY rule_id, bucket_name"""

RESOLUTION_RULE_REMOVAL = """
WITH decisions AS (
    SELECT rule_id, bucket_name, lead(bucket_name, 1, 'NO_VIOLATION_FOUND') OVER w AS outcome
    FROM store_request JOIN resolution_rules ON contains(lower(resolution_description), phrase)
    WINDOW w AS (PARTITION BY request_id ORDER BY rule_id) QUALIFY row_number() OVER w = 1),
changes AS (
    SELECT rule_id, outcome, count(*) AS n FROM decisions WHERE outcome <> bucket_name GROUP BY ALL)
SELECT rule_id, bucket_name,
    (SELECT min(e.rule_id) FROM resolution_rules e
     WHERE e.rule_id < r.rule_id AND contains(lower(r.phrase), e.phrase)) AS shadowed_by,
    (SELECT count(*) FROM decisions d WHERE d.rule_id = r.rule_id) AS decided,
    coalesce((SELECT sum(n) FROM changes c WHERE c.rule_id = r.rule_id), 0)::BIGINT AS restated,
    (SELECT first(outcome ORDER BY n DESC, outcome) FROM changes c WHERE c.rule_id = r.rule_id)
        AS main_new_outcome
FROM resolution_rules r"""

UNMATCHED_RESOLUTION_TEXTS = r"""
SELECT trim(regexp_replace(regexp_replace(text, '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ')
        AS wording,
    count(*) AS request_count, min(request_id) AS first_request_id
FROM (SELECT request_id, lower(resolution_description) AS text FROM store_request)
WHERE text IS NOT NULL AND NOT EXISTS (FROM resolution_rules WHERE contains(text, phrase))
GROUP BY ALL"""

FEED_DELIVERY_LAG = """
WITH versions AS (
    SELECT unique_key, resolution_action_updated_date AS updated, min(delivered_at) AS delivered
    FROM request_feed WHERE updated IS NOT NULL GROUP BY ALL)
SELECT date_trunc('week', updated)::DATE AS week_start, count(*) AS versions,
    quantile_cont(lag, 0.5) AS p50_hours, quantile_cont(lag, 0.9) AS p90_hours,
    quantile_cont(lag, 0.99) AS p99_hours, max(lag) AS max_hours
FROM (SELECT *, date_sub('second', updated, delivered) / 3600 AS lag FROM versions) GROUP BY ALL"""

REOPEN_RATES = f"""
WITH closings AS (
    SELECT unique_key, delivery_id, resolution_action_updated_date AS closed_at,
        {OUTCOME} AS resolution_type
    FROM request_feed WHERE closed_date IS NOT NULL AND closed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY closed_at, delivery_id) = 1),
gaps AS (
    SELECT resolution_type,
        (SELECT date_sub('second', closed_at, min(resolution_action_updated_date)) / 3600
         FROM request_feed f
         WHERE f.unique_key = c.unique_key AND closed_date IS NULL
           AND (resolution_action_updated_date > closed_at
                OR resolution_action_updated_date = closed_at AND f.delivery_id > c.delivery_id)
        ) AS hours
    FROM closings c)
SELECT resolution_type, count(*) AS closed, count(hours) AS reopened,
    count(hours) / count(*) AS reopen_share, avg(hours) AS mean_hours_to_reopen
FROM gaps GROUP BY ALL"""

WAIT_REPORT_HISTORY = f"""
WITH days AS (
    SELECT DISTINCT (date_trunc('month', delivered_at) + INTERVAL 1 MONTH)::DATE AS as_of
    FROM request_feed),
known AS (
    SELECT *, date_sub('second', created_date, closed_date) / 3600 AS hours
    FROM days JOIN request_feed ON delivered_at < as_of
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of, unique_key
        ORDER BY resolution_action_updated_date DESC NULLS LAST, delivery_id DESC))
SELECT as_of, date_trunc('month', created_date)::DATE AS month_start, {WAIT_STATISTICS}
FROM known WHERE closed_date >= created_date AND resolution_description IS NOT NULL GROUP BY ALL"""

WORKLOAD_AT_INTAKE = statement(
    REQUESTS,
    """
covered AS (
    SELECT request_id, created_timestamp AS created, closed_timestamp AS closed, hours,
        to_json([upper(agency_code), upper(borough_name), upper(board_id)]) AS queue
    FROM requests WHERE coalesce(closed_timestamp, created_timestamp) >= created_timestamp),
pairs AS (
    SELECT r.request_id, r.hours AS wait_hours,
        p.request_id IS NOT NULL AND (p.closed IS NULL OR p.closed > r.created) AS is_open,
        if(p.closed > r.created - INTERVAL 24 HOURS AND p.closed <= r.created, p.hours, NULL) recent
    FROM covered r LEFT JOIN covered p ON p.queue = r.queue AND p.created < r.created)""",
    """
SELECT request_id, wait_hours, count(*) FILTER (is_open) AS open_ahead,
    count(recent) AS recent_closings, avg(recent) AS recent_mean_wait_hours
FROM pairs GROUP BY ALL""",
)

EXACT_WAITS_BY_BOROUGH_AND_MONTH = statement(
    REQUESTS,
    """
SELECT borough, month_start, list(hours) AS hours
FROM (SELECT upper(borough_name) AS borough, hours,
          date_trunc('month', created_timestamp)::DATE AS month_start FROM valid)
GROUP BY GROUPING SETS ((borough, month_start), (borough))""",
)

EXACT_DISTINCT_ADDRESSES = """
SELECT complaint_type, month_start, count(*) AS row_count, count(DISTINCT address) AS addresses
FROM (SELECT upper(complaint_type) AS complaint_type, [incident_address, incident_zip] AS address,
          date_trunc('month', created_date)::DATE AS month_start
      FROM raw_requests WHERE incident_address IS NOT NULL)
GROUP BY GROUPING SETS ((complaint_type, month_start), (complaint_type))"""

APPROX_FREQUENT_VALUES = """
SELECT column_name, value, count(*) AS estimated_count,
    sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS column_total
FROM raw_requests UNPIVOT (value FOR column_name IN (
    incident_address, street_name, cross_street_1, cross_street_2,
    intersection_street_1, intersection_street_2, landmark, bbl))
GROUP BY column_name, value QUALIFY estimated_count * 200 >= column_total"""

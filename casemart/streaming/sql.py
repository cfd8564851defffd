"""DuckDB reference queries that define each streaming job's expected output over its full input.

Tests compare the jobs against these queries under different arrival orders and restarts.
"""

from __future__ import annotations

from casemart.plans.sql import (
    IN_SCOPE,
    NEWEST_DELIVERIES,
    OUTCOME,
    PAGE_RECORDS,
    WAIT_STATISTICS,
    statement,
)

_IS_VALID = "closed_date >= created_date AND resolution_description IS NOT NULL"

STREAM_INGEST_PAGES = statement(
    PAGE_RECORDS,
    f"""
SELECT page_id, record_no::INT AS record_no, unique_key, created_date, closed_date, complaint_type,
    incident_zip, open_data_channel_type, resolution_description
FROM page_records WHERE good AND {IN_SCOPE}""",
)

STREAM_APPEND_REQUESTS = f"""
SELECT unique_key AS request_id, delivery_id, created_date AS created_timestamp,
    closed_date AS closed_timestamp, open_data_channel_type AS channel, complaint_type, descriptor,
    borough AS borough_name, incident_zip AS zip, incident_address
FROM request_feed WHERE {IN_SCOPE}
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY delivered_at, delivery_id) = 1"""

STREAM_LATEST_STATE = statement(
    NEWEST_DELIVERIES,
    """
SELECT unique_key, delivery_id, created_date, closed_date, status, agency, complaint_type,
    resolution_description, resolution_action_updated_date, first_delivered_at, last_delivered_at
FROM newest
JOIN (SELECT unique_key, min(delivered_at) AS first_delivered_at,
          max(delivered_at) AS last_delivered_at
      FROM request_feed GROUP BY ALL) USING (unique_key)""",
)

STREAM_HOURLY_INTAKE = """
SELECT date_trunc('hour', created_date) AS hour_start, upper(borough) AS borough,
    count(DISTINCT unique_key) AS requests
FROM request_feed GROUP BY 1, 2"""

STREAM_WAIT_BY_CHANNEL = statement(
    NEWEST_DELIVERIES,
    f"""
SELECT {WAIT_STATISTICS}, upper(open_data_channel_type) AS channel_name
FROM (SELECT *, date_sub('second', created_date, closed_date) / 3600 AS hours FROM newest)
WHERE {_IS_VALID} GROUP BY ALL""",
)

STREAM_RESOLUTION_COUNTS = f"""
WITH closings AS (
    SELECT DISTINCT unique_key, closed_date, {OUTCOME} AS resolution_type
    FROM request_feed WHERE {_IS_VALID})
SELECT closed_date::DATE - days_before::INT AS window_start, resolution_type, count(*) AS closings
FROM (SELECT *, unnest(range(7)) AS days_before FROM closings) GROUP BY ALL"""

STREAM_OVERDUE_REQUESTS = """
FROM (SELECT unique_key, first(agency ORDER BY delivered_at, delivery_id) AS agency,
          min(delivered_at) AS first_seen, min(delivered_at) + INTERVAL 24 HOURS AS deadline,
          min(delivered_at) FILTER (closed_date IS NOT NULL) AS closed_seen
      FROM request_feed GROUP BY unique_key)
WHERE deadline < (SELECT max(delivered_at) FROM request_feed)
    AND (closed_seen IS NULL OR closed_seen > deadline)"""

STREAM_ADDRESS_EPISODES = """
WITH reports AS (
    SELECT DISTINCT [incident_address, incident_zip, complaint_type] AS matter, unique_key,
        created_date
    FROM request_feed WHERE incident_address IS NOT NULL AND complaint_type IS NOT NULL),
marked AS (
    SELECT *, created_date - lag(created_date) OVER (PARTITION BY matter ORDER BY created_date)
        > INTERVAL 60 MINUTES AS follows_pause
    FROM reports),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY matter ORDER BY created_date)
        AS episode
    FROM marked)
SELECT matter[1] AS incident_address, matter[2] AS incident_zip, matter[3] AS complaint_type,
    min(created_date) AS episode_start, max(created_date) AS episode_end, count(*) AS reports
FROM numbered GROUP BY matter, episode"""

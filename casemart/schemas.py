"""Schemas and integrity constraints for every table in the warehouse."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A table's name, its schema as Spark DDL, and the constraints that the audits check.

    The first column is the primary key. Foreign keys share the name of the parent's primary key.
    For tables whose rows get replaced, `ranged_by` is the column used to range-partition the files.
    `dated_by` is the date dimension used to partition the table into monthly folders. `skewed_by`
    is a skewed foreign key whose frequent values are counted on write.
    """

    name: str
    ddl: str
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    ranged_by: str | None = None
    dated_by: Table | None = None
    skewed_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in re.split(r",\s+", self.ddl.strip()))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def text_ddl(self) -> str:
        """The DDL with every column as a string, for files whose values are cast after reading."""
        return ", ".join(f"{column} string" for column in self.columns)


Tables = Mapping[Table, DataFrame]

# The 31 request fields published by the source, in extract column order.
RAW = Table(
    "raw_requests",
    """
    unique_key bigint, created_date timestamp_ntz, closed_date timestamp_ntz,
    agency string, agency_name string, complaint_type string, descriptor string,
    location_type string, status string, community_board string, borough string,
    open_data_channel_type string, park_facility_name string, park_borough string,
    incident_zip string, incident_address string, street_name string,
    cross_street_1 string, cross_street_2 string,
    intersection_street_1 string, intersection_street_2 string,
    city string, landmark string, bbl string,
    x_coordinate_state_plane double, y_coordinate_state_plane double,
    latitude double, longitude double, location string,
    resolution_description string, resolution_action_updated_date timestamp_ntz
    """,
)
FEED = Table(
    "request_feed", f"delivery_id bigint, delivered_at timestamp_ntz, {RAW.ddl}"
)
PAGE_ARCHIVE = Table(
    "request_pages", "page_id bigint, fetched_at timestamp_ntz, body string"
)
FILE_ARCHIVE = Table("request_files", "file_id bigint, file_name string, body string")
RULES = Table("resolution_rules", "rule_id bigint, bucket_name string, phrase string")

_LOCATION_DDL = """
    board_id string, zip string, city string, latitude double, longitude double,
    x_coordinate_state_plane double, y_coordinate_state_plane double,
    location_type string, incident_address string, street_name string,
    cross_street_1 string, cross_street_2 string,
    intersection_street_1 string, intersection_street_2 string, landmark string, bbl string"""
_REQUEST_DDL = """
    request_id bigint, created_timestamp timestamp_ntz, closed_timestamp timestamp_ntz,
    resolution_action_updated_timestamp timestamp_ntz, status string, channel string"""

AGENCY = Table(
    "agency",
    "agency_id bigint, agency_code string, agency_name string",
    unique=("agency_code",),
)
COMPLAINT = Table(
    "complaint", "complaint_id bigint, complaint_type string, descriptor string"
)
BOROUGH = Table(
    "borough", "borough_id bigint, borough_name string", unique=("borough_name",)
)
PARK = Table("park", "park_id bigint, park_facility_name string, park_borough string")
LOCATION = Table(
    "location",
    f"location_id bigint, borough_id bigint, {_LOCATION_DDL}",
    parents=(BOROUGH,),
)
SERVICE_REQUEST = Table(
    "service_request",
    f"""{_REQUEST_DDL},
    agency_id bigint, complaint_id bigint, location_id bigint, park_id bigint,
    resolution_description string
    """,
    parents=(AGENCY, COMPLAINT, LOCATION, PARK),
    ranged_by="request_id",
    skewed_by="location_id",
)
STORE_TABLES = (AGENCY, COMPLAINT, BOROUGH, PARK, LOCATION, SERVICE_REQUEST)

FLAT = Table(
    "requests_flat",
    f"""{_REQUEST_DDL},
    resolution_description string, agency_code string, agency_name string,
    complaint_type string, complaint_descriptor string, {_LOCATION_DDL},
    borough_name string, park_facility_name string, park_borough string""",
)
CLEANED = Table(
    "requests_cleaned",
    f"""{FLAT.ddl},
    waittime double,
    created_year int, created_month int, created_day int, created_hour int, created_weekday int,
    closed_year int, closed_month int, closed_day int, closed_hour int, closed_weekday int,
    has_precise_location boolean, resolution_type string""",
)

DIM_DATE = Table(
    "dim_date",
    "date_key bigint, date date, year int, month int, day int, weekday int, is_weekend int",
    required=("date", "year", "month", "day", "weekday", "is_weekend"),
)
DIM_AGENCY = Table(
    "dim_agency",
    "agency_key bigint, agency_code string, agency_name string",
    required=("agency_code", "agency_name"),
)
DIM_COMPLAINT = Table(
    "dim_complaint",
    "complaint_key bigint, complaint_type string, descriptor string",
    required=("complaint_type",),
)
DIM_CHANNEL = Table(
    "dim_channel", "channel_key bigint, channel_name string", required=("channel_name",)
)
DIM_RESOLUTION = Table(
    "dim_resolution",
    "resolution_key bigint, resolution_type string",
    required=("resolution_type",),
)
DIM_LOCATION = Table(
    "dim_location",
    """
    location_key bigint, location_type string, board_id string, borough string, zip string,
    city string
    """,
    required=("location_type",),
)
DIMENSIONS = (
    DIM_DATE,
    DIM_AGENCY,
    DIM_COMPLAINT,
    DIM_CHANNEL,
    DIM_RESOLUTION,
    DIM_LOCATION,
)
FACT = Table(
    "fact_service_request",
    """
    fact_id bigint, date_key bigint, agency_key bigint, complaint_key bigint,
    location_key bigint, channel_key bigint, resolution_key bigint,
    wait_time_hours double, wait_time_days double
    """,
    required=("date_key", "agency_key", "wait_time_hours", "wait_time_days"),
    parents=DIMENSIONS,
    ranged_by="fact_id",
    dated_by=DIM_DATE,
)
STAR_TABLES = (*DIMENSIONS, FACT)

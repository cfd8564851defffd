"""Synthetic test data with a high proportion of edge cases.

Values are sampled from small pools, so ties, duplicates and near matches are common. The data is
skewed: one request key, one location and one creation time each cover about a third of the rows.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta

from casemart.functions.outcomes import Classifier
from casemart.schemas import (
    AGENCY,
    BOROUGH,
    COMPLAINT,
    FEED,
    FILE_ARCHIVE,
    LOCATION,
    PAGE_ARCHIVE,
    PARK,
    RAW,
    SERVICE_REQUEST,
)
from tests.support import parse_timestamp

NAN = float("nan")
DAYS = [
    parse_timestamp("2025-03-09T02:30:00"),
    parse_timestamp("2025-08-31T23:30:00"),
    parse_timestamp("2025-10-30T12:00:00"),
    parse_timestamp("2025-11-02T01:30:00"),
    parse_timestamp("2025-11-30T23:00:00"),
    parse_timestamp("2025-12-31T23:00:00"),
]
OFFSET_SECONDS = [
    0,
    0,
    0.000001,
    0.5,
    1800,
    3600,
    3600.001,
    7200,
    86_400,
    172_800,
    604_800,
    604_801,
]
WAIT_SECONDS = [
    None,
    -3600,
    -0.5,
    0,
    0,
    1.9,
    60,
    3600,
    3600,
    7200,
    86_400,
    129_600,
    40_000_000,
]
PHRASES = [rule.phrase for rule in Classifier().rules]
TEXTS = [
    None,
    "",
    " ",
    "N/A",
    'said "no",\r\nleft \\ 😀',
    "unable to  gain entry",
    "Case 17",
]
STREETS = ["1 MAIN ST", "1 main  st ", "2 MAIN ST", "3 ELM", " ", None]
VALUE_POOLS = {
    "agency": ["NYPD"] * 8 + ["nypd", "DRW", None],
    "agency_name": ["Police"] * 6 + ["police", None],
    "complaint_type": ["Noise"] * 4
    + ["NOISE", "Parking", "Parking", "Écho", "Other", "", None],
    "descriptor": ["Loud", "Loud", "N/A", None],
    "location_type": ["Street", "Street", "Store", "unknown", None],
    "status": ["Closed"] * 6 + ["Open", None],
    "community_board": [
        "07 NORTH",
        "07 North",
        "\t07  NORTH",
        "0 Unspecified",
        " ",
        None,
    ],
    "borough": ["NORTH", "NORTH", "North", "Unspecified", None],
    "open_data_channel_type": ["PHONE"] * 3
    + ["Online"] * 3
    + ["ONLINE", "unspecified", None],
    "park_facility_name": ["Unspecified", "Green", None],
    "park_borough": ["NORTH", None],
}


def generate_edge_case_tables(seed: int) -> dict:
    rng = random.Random(seed)
    addresses = [_random_address(rng) for _ in range(30)]
    return {
        RAW: _with_duplicates(
            rng, [_random_raw_request(rng, addresses) for _ in range(700)]
        ),
        FEED: _with_duplicates(
            rng, [_random_delivery(rng, addresses, i) for i in range(500)]
        ),
        PAGE_ARCHIVE: [_random_page(rng, addresses, i) for i in range(20)],
        FILE_ARCHIVE: [_random_file(rng, addresses, i) for i in range(8)],
        **_random_store_tables(rng, addresses),
    }


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_timestamp(rng) -> datetime:
    return (
        DAYS[0]
        if rng.random() < 1 / 3
        else _add_seconds(rng.choice(DAYS), rng.choice(OFFSET_SECONDS))
    )


def _add_seconds(timestamp, seconds):
    return (
        None
        if timestamp is None or seconds is None
        else timestamp + timedelta(seconds=seconds)
    )


def _random_resolution(rng):
    if rng.random() < 0.25:
        return rng.choice(TEXTS)
    return ". ".join(rng.sample(PHRASES, rng.choice([1, 1, 2]))).title()


def _random_address(rng) -> dict:
    return {
        "incident_zip": rng.choice(["01234", "01234", "71510.0", "2", "3", "4", None]),
        "incident_address": rng.choice(STREETS),
        "street_name": rng.choice(["MAIN ST", "NULL", None]),
        "city": rng.choice(["Île", "Île", "ÎLE", "Port", None]),
        "bbl": rng.choice(["0000000001", "0000000002", "", None, None, None]),
        "x_coordinate_state_plane": rng.choice(
            [999.0, 1000.0, 1180.0, 1300.0, 4000.0, 0.0, NAN]
        ),
        "y_coordinate_state_plane": rng.choice([5000.0, 5000.0, 5240.0, 6000.0, None]),
        "latitude": rng.choice([36.1, NAN, None]),
        "longitude": rng.choice([-44.2, 1e-7, None]),
    }


def _random_raw_request(rng, addresses) -> dict:
    created = _random_timestamp(rng)
    return {
        "unique_key": _skewed_choice(rng, range(-5, 1_200)),
        "created_date": created,
        "closed_date": _add_seconds(created, rng.choice(WAIT_SECONDS)),
        **{name: rng.choice(pool) for name, pool in VALUE_POOLS.items()},
        **_skewed_choice(rng, addresses),
        "resolution_description": _random_resolution(rng),
        "resolution_action_updated_date": _add_seconds(
            created, rng.choice(WAIT_SECONDS)
        ),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_delivery(rng, addresses, delivery_id) -> dict:
    key = _skewed_choice(rng, range(600, 780))
    request = _random_raw_request(rng, addresses)
    return request | {
        "unique_key": key,
        "delivery_id": delivery_id,
        "delivered_at": _random_timestamp(rng),
    }


def _random_text_record(rng, addresses) -> dict:
    """Generate a raw record with string values, occasionally injecting a malformed field."""
    record = {
        name: value.isoformat() if isinstance(value, datetime) else str(value)
        for name, value in _random_raw_request(rng, addresses).items()
        if value is not None
    }
    malformed_fields = [
        {"unique_key": "9223372036854775808"},
        {"unique_key": "1.0"},
        {"created_date": "2025-02-30T00:00:00"},
        {"created_date": "2025"},
        {"closed_date": "N/A"},
        {"closed_date": "2025-03-01T10:00:00Z"},
        {"resolution_action_updated_date": "see log"},
        {"latitude": "12d"},
    ]
    return record | (rng.choice(malformed_fields) if rng.random() < 0.15 else {})


def _random_page(rng, addresses, page_id) -> dict:
    extras = [
        {},
        {},
        {"City": "x"},
        {"tags": [1]},
        {"location": {"latitude": "1"}},
        {"bbl": None},
    ]
    records = [
        _random_text_record(rng, addresses) | rng.choice(extras) for _ in range(60)
    ]
    body = json.dumps(records, indent=rng.choice([None, 1]))
    edge_case_bodies = [
        None,
        "[]",
        "<html>",
        body[:-1],
        body + " and more",
        json.dumps(records[0]),
        json.dumps([1, None, "text", records[0], [records[1]]]),
    ]
    body = edge_case_bodies[page_id] if page_id < len(edge_case_bodies) else body
    return {"page_id": page_id, "fetched_at": DAYS[0], "body": body}


def _random_file(rng, addresses, file_id) -> dict:
    buffer = io.StringIO(newline="")
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    lines = [RAW.columns]
    for _ in range(30):
        record = _random_text_record(rng, addresses)
        fields = [record.get(name, "") for name in RAW.columns]
        lines.append(rng.choice([fields] * 12 + [fields[:-1], [*fields, ""], []]))
    for fields in lines:
        line_end = rng.choice(["\n", "\r\n"]) if file_id % 2 else "\r\n"
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerow(fields)
    text = (
        [None, "", ",".join(RAW.columns)][file_id] if file_id < 3 else buffer.getvalue()
    )
    return {"file_id": file_id, "file_name": "same name.csv", "body": text}


def _random_store_tables(rng, addresses) -> dict:
    def assign_ids(table, rows):
        return [dict(zip(table.columns, (i * 2, *row))) for i, row in enumerate(rows)]

    def random_fk(rows, table):
        return _skewed_choice(rng, [row[table.key] for row in rows] * 3 + [None, 999])

    def sample_values(*columns):
        return [rng.choice(VALUE_POOLS[column]) for column in columns]

    tables = {
        AGENCY: assign_ids(
            AGENCY, [("NYPD", "Police"), ("nypd", "police"), ("TMP", None)]
        ),
        BOROUGH: assign_ids(BOROUGH, [["NORTH"], ["North"], [None], ["NORTH"]]),
        PARK: assign_ids(
            PARK,
            [sample_values("park_facility_name", "park_borough") for _ in range(5)],
        ),
        COMPLAINT: assign_ids(
            COMPLAINT,
            [
                ("Noise", "Loud"),
                *(sample_values("complaint_type", "descriptor") for _ in range(12)),
            ],
        ),
        LOCATION: [],
        SERVICE_REQUEST: [],
    }
    for row_id in range(70):
        address = rng.choice(addresses)
        tables[LOCATION].append(
            {
                **address,
                "location_id": row_id,
                "borough_id": random_fk(tables[BOROUGH], BOROUGH),
                "board_id": rng.choice(["07", "07", "0", None]),
                "zip": address["incident_zip"],
                "location_type": rng.choice(VALUE_POOLS["location_type"]),
            }
        )
    for row_id in rng.sample(range(-5, 700), 600):
        created = None if rng.random() < 0.02 else _random_timestamp(rng)
        tables[SERVICE_REQUEST].append(
            {
                "request_id": row_id,
                "created_timestamp": created,
                "closed_timestamp": _add_seconds(created, rng.choice(WAIT_SECONDS)),
                "resolution_action_updated_timestamp": _add_seconds(
                    created, rng.choice(WAIT_SECONDS)
                ),
                "status": rng.choice(VALUE_POOLS["status"]),
                "channel": rng.choice(VALUE_POOLS["open_data_channel_type"]),
                **{
                    table.key: random_fk(tables[table], table)
                    for table in SERVICE_REQUEST.parents
                },
                "resolution_description": _random_resolution(rng),
            }
        )
    return tables

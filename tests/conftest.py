from __future__ import annotations

import pytest

from casemart.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, session_settings, write_data_folder


@pytest.fixture(scope="session")
def spark():
    """Create a session with one task retry and a non-UTC time zone to expose timestamp shifts."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "8g",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")

import pytest

from millrace import build_session
from millrace.operators.ordered import MIN_RANGE_ROWS_SETTING
from millrace.session import temporary_settings
from millrace.storage import Location


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the large-input code paths: range splitting and salted joins."""
    settings = {
        MIN_RANGE_ROWS_SETTING: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield

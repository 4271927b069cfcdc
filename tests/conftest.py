import os

import pytest

from riskloom.plans.scoring import Scorer
from riskloom.runtime import HOT_KEY_ROWS, MAX_BROADCAST_BYTES, build_session
from tests.support import settings


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("riskloom-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def deployed(spark, small_data_dir):
    return Scorer.from_tables(spark, small_data_dir)


@pytest.fixture
def as_if_huge(spark):
    """Force large-data code paths: disable broadcasts and set the hot-key threshold to 5 rows."""
    conf = {
        MAX_BROADCAST_BYTES: "-1",
        HOT_KEY_ROWS: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
    }
    with settings(spark, conf):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")

import os

import pytest

from caseloom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "2g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Yield a function that sets Spark session configs for one test. They are unset on teardown."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)

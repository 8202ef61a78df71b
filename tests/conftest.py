import pytest

from reviewtide.session import build_session, settings
from reviewtide.sources.scratch import scratch_scope
from tests.odd_rows import make_edge_case_tables
from tests.support import LARGE_SCALE_CONF, sample_folder, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.master": "local[4]",
        "spark.driver.memory": "3g",
        # Disable the JVM's optimising JIT compiler, which is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("reviewtide tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def clean_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def at_scale(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def small_sample() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))

"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from stayledger.runtime.session import build_session
from stayledger.runtime.skew import HOT_KEY_ROWS_SETTING
from stayledger.sources.warehouse import Warehouse
from tests import awkward

pytest.register_assert_rewrite("tests.duck")

DATA_SETS = ("sample", "awkward", "empty")

# Force the large-table code paths on small data: disable auto-broadcast and lower the hot-key threshold to 20 rows.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def sample_exports() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def training_exports(request: pytest.FixtureRequest) -> str:
    """Provide training data at two scale factors, since a model can fail on too little or too much data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def awkward_exports(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_exports(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=DATA_SETS)
def any_exports(request: pytest.FixtureRequest) -> str:
    """Parametrize over all datasets, applying ``LARGE_DATA_CONF`` to the edge-case one."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_exports")


@pytest.fixture(scope="module", params=DATA_SETS)
def query_runs(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[tuple[str, dict[str, Future]]]:
    """Run the test module's ``QUERIES`` on each dataset, yielding its directory and futures of the Arrow results.

    The queries run concurrently because a single small query leaves most cores idle.
    """
    data_dir = request.getfixturevalue(f"{request.param}_exports")
    session = spark.newSession()
    if request.param == "awkward":
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)

    def run_query(name: str):
        return request.module.QUERIES[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(run_query, name) for name in request.module.QUERIES
    }
    pool.shutdown(cancel_futures=True)

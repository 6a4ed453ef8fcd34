import os
from pathlib import Path

import pytest

from starfit.session import build_session
from tests import samples
from tests.helpers import LOW_THRESHOLD_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[6]",
        {
            "spark.sql.shuffle.partitions": 4,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            # With tables this small, query planning and compilation dominate the runtime.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
            ),
            "spark.sql.ui.explainMode": "simple",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tight_limits(spark):
    with settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["roomy", "tight"])
def any_limits(request):
    """Run a test under the default limits, then under `tight_limits`."""
    if request.param == "tight":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return samples.write_dataset(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_dataset(tmp_path_factory.mktemp("empty"), {})

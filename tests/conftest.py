import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.helpers import configured
from tests.odd_tables import (
    generate_edge_case_tables,
    clear_non_control_tables,
    write_tables,
)
from tideload.session import create_local_session
from tideload.sources.warehouse import Warehouse

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    options = {
        # Retry a failed task once to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.sql.session.timeZone": "Europe/Warsaw",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = create_local_session(settings=options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        clear_non_control_tables(generate_edge_case_tables(seed=1)),
        tmp_path_factory.mktemp("empty"),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins use the same strategy as at scale."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield

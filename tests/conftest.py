from __future__ import annotations

import pytest
from hypothesis import settings

from starmart import Warehouse, build_session
from starmart.plans.schema import create_warehouse
from tests.builders import session_settings
from tests.odd_data import write_edge_case_dataset

settings.register_profile(
    "spark", deadline=None, max_examples=8, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, cluster_conf):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return create_warehouse(spark, None, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"), seed=1)

import os
from pathlib import Path

import pytest

from faceoff.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(
        "faceoff-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables_sf001():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def tables_odd():
    return str(data_root() / "odd")


@pytest.fixture(scope="session")
def tables_small():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def tables_sf01():
    return str(data_root() / "sf0.1")

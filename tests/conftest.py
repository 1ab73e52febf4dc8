import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from strata.session import checkpoint_dir, configure


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("strata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.strata.warehouse", f"{scratch}/warehouse-strata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not checkpoint_dir(session):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    configure(session)
    yield session
    session.stop()

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="cellscope-test-ck-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cellscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="cellscope-test-wh-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cellscope-test-", dir="/tmp")

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given.
DATA_DIR = os.environ["TEST_DATA_DIR"].rstrip("/")
SMALL = f"{DATA_DIR}/sf0.001"
MEDIUM = f"{DATA_DIR}/sf0.01"
ODD = f"{DATA_DIR}/odd"


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("letterflow-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="letterflow-tests-"))
    yield session


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="letterflow-test-")

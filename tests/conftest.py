import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cardledger.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session(master="local[4]", shuffle_partitions=4,
                      extra={"spark.sql.session.timeZone": "America/Los_Angeles"})
    s.sparkContext.setLogLevel("ERROR")
    if not (s.sparkContext.getCheckpointDir() or s.conf.get("spark.checkpoint.dir", None)):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardledger-test-ckpt-"))
    return s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture()
def feed_dir(tmp_path, spark):
    """A folder to write small hand-made feed tables into."""
    return str(tmp_path)

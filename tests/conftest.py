import os
import tempfile

import pytest

from dirharvest.session import build_session, ship_package


def data_dir(scale: str) -> str:
    """Folder of one table set; TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"}
    session = build_session("dirharvest-tests", master="local[4]", extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    ship_package(session)
    yield session
    session.stop()

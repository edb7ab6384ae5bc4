import os
import tempfile

import pytest

from ledgerlens.session import build_session

TABLES = ["stories", "staged_items", "page_captures", "article_captures", "mentions",
          "gazetteer", "search_queries", "author_patterns"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="ledgerlens-test-ckpt-")
    session = build_session(master="local[4]", app_name="ledgerlens-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request):
    """Each table folder the SQL checks run against: a scale sample and the odd-rows copy."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(data_root(), "sf0.001")

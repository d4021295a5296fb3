import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from immolake.session import build_session
    s = build_session("local[4]", "immolake-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("ckpt")),
                             "spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    from helpers import data_root
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def con(root):
    from helpers import duck
    return duck(root)

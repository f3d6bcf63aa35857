import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from chatsieve.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A UTC+5:45 offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _generated_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir():
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("odd"), datasets.EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"), datasets.EMPTY_TABLES)


@pytest.fixture(scope="session")
def featureless_dir(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("featureless"), datasets.FEATURELESS_TABLES
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the generated tables and the handwritten edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def for_each(subtests):
    """Run a check for each name as a subtest. Checks run concurrently because small tables leave cores idle."""

    def run_checks(names, check):
        with ThreadPoolExecutor(6) as pool:
            futures = {name: pool.submit(check, name) for name in names}
        for name, future in futures.items():
            with subtests.test(name):
                future.result()

    return run_checks

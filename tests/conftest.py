import os
import pickle
from collections.abc import Callable, Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark import RDD
from pyspark.sql import SparkSession

from plyworks.operators.ordering import MIN_BLOCK_ROWS_SETTING
from plyworks.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Split even small test groups into blocks, like large groups in production.
        MIN_BLOCK_ROWS_SETTING: "8",
    }
    # Start in a temp directory so that Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session(settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_real_warehouse(monkeypatch):
    """Unset database environment variables so that no test connects to a real database."""
    for name in ("DB_URL", "DB_HOST"):
        monkeypatch.delenv(name, raising=False)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def collected_bytes(monkeypatch) -> list[int]:
    """Record the pickled size of each `RDD.collect` result returned to the driver."""
    sizes, original_collect = [], RDD.collect

    def collect_and_measure(rdd: RDD) -> list:
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_measure)
    return sizes


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Write a small version of every table, with edge cases and hot keys."""
    return samples.write_tables(tmp_path_factory.mktemp("odd"), **samples.odd_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Write an empty version of every table, plus a valid model."""
    tables = dict.fromkeys(samples.odd_rows(), []) | {
        "model_trees": samples.random_model()
    }
    return samples.write_tables(tmp_path_factory.mktemp("empty"), **tables)

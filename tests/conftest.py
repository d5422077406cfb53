from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from coachyard import build_session
from coachyard.operators.ordering import MIN_SLICE_ROWS_SETTING
from tests.awkward_station import generate_edge_case_tables
from tests.support import write_station


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_slices(configure) -> None:
    """Lower the minimum slice size so that a key with a few dozen rows counts as a hot key."""
    configure(MIN_SLICE_ROWS_SETTING, "4")


@pytest.fixture
def make_station(tmp_path) -> Callable[..., str]:
    return lambda name="source", **tables: write_station(tmp_path / name, **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_rows) -> str:
    return write_station(tmp_path_factory.mktemp("awkward"), **awkward_rows)

import pytest

from firmatlas.session import build_session
from tests.events import recording
from tests.odd_tables import write_edge_case_tables
from tests.support import get_data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def set_conf(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def event_log(spark, tmp_path_factory):
    """Record Spark events within a ``with`` block."""
    return lambda: recording(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture
def many_tasks(set_conf):
    """Make small inputs behave like large ones by disabling automatic broadcast joins and partition coalescing."""
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

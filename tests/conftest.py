"""Fixtures providing a shared Spark session, and an empty lake and landing zone for each test."""

import os

import pytest

from annalake.operators import joins, slices
from annalake.plans import retries
from annalake.session import build_session
from annalake.sources.landing import Landing
from annalake.storage import lock
from annalake.storage.lake import Lake
from tests.builders import FileStreamSource

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_configs = {
        key: str(tmp_path_factory.mktemp("spark"))
        for key in ("spark.checkpoint.dir", "spark.sql.warehouse.dir")
    }
    # Use a zone with daylight saving to expose expressions that depend on the session time zone.
    session = build_session(
        4, {"spark.sql.session.timeZone": "America/New_York", **dir_configs}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def small_tables_behave_like_large_ones():
    """Lower the slicing and key-salting thresholds so that small inputs exercise the large-table code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(slices, "MIN_SLICE_ROWS", 1)
        patch.setattr(joins, "MIN_HOT_ROWS", 3)
        patch.setattr(retries, "PAUSE_SECONDS", 0)
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor, such as 'sf0.01', to its sample data folder."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def short_lease(monkeypatch):
    """Shorten the lease, which sets how long a run waits for the lake's lock, and return it in seconds."""
    monkeypatch.setattr(lock, "LEASE_SECONDS", 2.0)
    return lock.LEASE_SECONDS


@pytest.fixture
def landing_root(tmp_path):
    root = tmp_path / "landing"
    root.mkdir()
    return root


@pytest.fixture
def landing(spark, landing_root):
    return Landing(spark, landing_root)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "users_cdc")

from __future__ import annotations

import os

import pytest

from homeward import build_session
from homeward.operators import blocks
from homeward.runtime.settings import HOT_KEY_ROWS_KEY, overriding

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def salted(spark):
    """Lower the hot-key threshold so that any key with more than a few rows is treated as skewed."""
    with overriding(spark, {HOT_KEY_ROWS_KEY: "4"}):
        yield


@pytest.fixture
def in_blocks(monkeypatch):
    """Force block-partitioned search regardless of network size, with frequent checkpoints."""
    monkeypatch.setattr(blocks, "MIN_EDGES", 0)
    monkeypatch.setattr(blocks, "ROUNDS_PER_CHECKPOINT", 3)

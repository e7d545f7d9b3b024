"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from plumbline import Warehouse, start_session
from plumbline.jobs.refresh import full_refresh
from tests.support import story
from tests.support.deliveries import inject_dirty_data, read_delivery, write_delivery


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample deliveries sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(samples, tmp_path_factory) -> str:
    """Write the smallest sample delivery with dirty rows injected and amounts rounded to produce frequent ties."""
    exports = inject_dirty_data(
        read_delivery(samples / "sf0.001"), seed=7, round_amounts=True
    )
    return write_delivery(tmp_path_factory.mktemp("messy"), exports)


@pytest.fixture(scope="session")
def story_dir(tmp_path_factory) -> str:
    """Write the handcrafted delivery of all 24 exports, including its data quality defects."""
    return write_delivery(tmp_path_factory.mktemp("story"), story.build_delivery())


@pytest.fixture(scope="session")
def refreshed(spark, story_dir, tmp_path_factory):
    """Run a full refresh of the handcrafted delivery and return the output folder and result row."""
    out_dir = str(tmp_path_factory.mktemp("refreshed"))
    return out_dir, full_refresh(spark, story_dir, out_dir, roles=True).first()


@pytest.fixture(scope="session")
def built(spark, refreshed):
    """Open the warehouse written by the `refreshed` fixture, as a downstream reader would."""
    return Warehouse.open(spark, refreshed[0])

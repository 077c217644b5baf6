"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from dwelltrace.plans import skew
from dwelltrace.plans.scratch import unique_name
from dwelltrace.session import build_session
from dwelltrace.tables.warehouse import Warehouse
from tests.awkward_dataset import write_edge_case_dataset
from tests.support import LARGE_SCALE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=4,
        settings={
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler: it never pays off for thousands of tiny one-off plans.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            # Use a large UTC offset with a half-hour component to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(output_dir, seed=7)
    return str(output_dir)


@pytest.fixture
def as_if_huge(spark):
    """Force the large-scale code paths: split even small hot keys and disable lookup broadcasts."""
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def shuffled_for_lookups(spark, monkeypatch):
    """Yield a list that records the number of rows shuffled by each salted join.

    Lowers the broadcast threshold so that a lookup with a few hundred keys exceeds it.
    """
    row_counts, original_join = [], skew.salted_join

    def salted_join_spy(df, *args):
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(skew, "salted_join", salted_join_spy)
    with settings(spark, {skew.MAX_BROADCAST_BYTES_SETTING: "5000"}):
        yield row_counts


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "tables"), prefix=unique_name("test") + "_")

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables, toy_songs
from versewood.model.tables import CURRENT, ModelTables
from versewood.operators.training import fit


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("versewood-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Shared test data directory at the smallest scale factor with enough songs for training."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, sample_dir) -> str:
    """Directory with handwritten edge-case tables and the saved models from ``sample_dir``."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), sample_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, sample_dir) -> str:
    """Directory with empty tables and the saved models from ``sample_dir``."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"), sample_dir, empty=True
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def shipped(spark, sample_dir):
    return ModelTables.read(spark, sample_dir).load(CURRENT)


@pytest.fixture(scope="session")
def toy_model(spark):
    return fit(toy_songs.songs(spark), settings=toy_songs.FAST_SETTINGS)

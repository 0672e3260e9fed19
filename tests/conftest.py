import os
from pathlib import Path

import pytest

from reelkin.operators import (
    joins,
    vectors,
)
from reelkin.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "8g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use an unusual time zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataDirs(dict):
    """Dataset directories by name. Requesting an unavailable external dataset skips the test."""

    def __missing__(self, name: str) -> str:
        data_root = os.environ.get("TEST_DATA_DIR")
        if not data_root or not (Path(data_root) / name).is_dir():
            pytest.skip(f"TEST_DATA_DIR does not name a folder that holds {name}")
        return str(Path(data_root) / name)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> DataDirs:
    """Return the directories of the external and synthetic datasets."""
    directories = DataDirs()
    synthetic_datasets = dict(
        awkward=datasets.make_edge_case_tables(),
        lonely=datasets.make_single_row_tables(),
        empty={},
    )
    for name, tables in synthetic_datasets.items():
        directories[name] = datasets.write_tables(tmp_path_factory.mktemp(name), tables)
    return directories


@pytest.fixture(scope="class")
def split_vectors():
    """Lower ``PART_WIDTH`` so that even small vector spaces are split into parts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vectors, "PART_WIDTH", 12)
        yield

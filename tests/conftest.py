"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tasador.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tasador-tests-")
    session = build_session(
        "tasador-tests",
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_raw() -> str:
    """The odd-rows tables as given: NULLs, repeated rows, repeated keys and exact ties."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


@pytest.fixture(scope="session")
def odd(odd_raw) -> str:
    """The odd-rows tables with fetches tied on every ordering column reduced to one.

    Which of two fetches tied on (code, extracted_at, page_num, item_index,
    loaded_at) is kept is left open, so reference SQL cannot predict it;
    those ties are tested on their own against ``odd_raw``.  Everything
    else (NULLs, repeats, keys on several pages) is kept.
    """
    import pandas as pd

    folder = tempfile.mkdtemp(prefix="tasador-odd-")
    for name in os.listdir(odd_raw):
        src = os.path.join(odd_raw, name)
        if name != "listing_extract.parquet":
            os.symlink(src, os.path.join(folder, name))
            continue
        df = pd.read_parquet(src)
        keys = ["propertyCode", "extracted_at", "page_num", "item_index", "loaded_at"]
        df = df.drop_duplicates(subset=keys, keep="first")
        df.to_parquet(os.path.join(folder, name), index=False)
    return folder


@pytest.fixture()
def workdir(tmp_path) -> str:
    return str(tmp_path)

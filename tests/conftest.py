"""Shared fixtures for the Spark session and the input data folders."""

from __future__ import annotations

import pytest

from tests.awkward_inputs import write_edge_case_inputs
from tests.support import as_if_large, get_data_folder, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def spread_out(spark):
    with as_if_large(spark):
        yield

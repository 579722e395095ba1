"""Shared fixtures: one local Spark session, the test table folders and a DuckDB checker."""

from __future__ import annotations

import pytest

from compare import data_root
from cohortflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="cohortflow-tests")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return str(data_root() / "sf0.01")

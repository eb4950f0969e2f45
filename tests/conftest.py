"""Shared fixtures: one local Spark session and a fresh scratch folder per test."""

from __future__ import annotations

import tempfile

import pytest

from testdata import TABLES, data_dir, make_session

__all__ = ["TABLES", "data_dir"]


@pytest.fixture(scope="session")
def spark():
    session = make_session()
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="storefront-run-")

"""Shared fixtures: one local Spark session."""

from __future__ import annotations

import pytest

from syncwright.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="syncwright-tests")
    yield session
    session.stop()

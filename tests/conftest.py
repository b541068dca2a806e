from __future__ import annotations

import pytest

from cartwheel.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "cartwheel-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

"""Fixtures for the corpus operator tests."""

import pytest

from starstreak.operators.lookup import BROADCAST_LIMIT_SETTING
from starstreak.session import session_settings

NO_BROADCASTS = {BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(params=[False, True], ids=["as_is", "as_if_huge"])
def as_if_huge(spark, request):
    """Run a test with broadcasts on, then off. Yields True when off, so it can lower its limits."""
    with session_settings(spark, NO_BROADCASTS if request.param else {}):
        yield request.param

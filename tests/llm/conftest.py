"""Fixtures for the LLM corpus tests."""

from collections.abc import Iterator

import pytest

from gridloom import settings
from gridloom.llm.tables import BROADCAST_ROWS
from tests.conftest import LARGE_DATA_CONF, PLAN_FIXTURES

PLAN_FIXTURES["nothing_is_small"] = {**LARGE_DATA_CONF, BROADCAST_ROWS.key: 1}


@pytest.fixture
def nothing_is_small(spark) -> Iterator[None]:
    """Force small inputs to use the query plans for tables that are too large to broadcast."""
    with settings.overriding(spark, PLAN_FIXTURES["nothing_is_small"]):
        yield

"""Fixtures for the corpus tests. Inputs are a few dozen rows, so two shuffle partitions are enough."""

from collections.abc import Iterator

import pytest

from tests.llm.corpora import SMALL_LIMITS_CONF
from tests.support import session_settings


@pytest.fixture(autouse=True)
def two_partitions(request) -> Iterator[None]:
    if "spark" not in request.fixturenames:
        yield
        return
    with session_settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": 2}
    ):
        yield


@pytest.fixture(params=["usual bounds", "tiny bounds"])
def any_bounds(spark, request) -> Iterator[None]:
    with session_settings(spark, SMALL_LIMITS_CONF if "tiny" in request.param else {}):
        yield

"""Spark configuration for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest


@pytest.fixture(autouse=True)
def few_partitions(request: pytest.FixtureRequest) -> Iterator[None]:
    """Use three shuffle partitions to run fewer tasks while still splitting small groups across partitions."""
    if "spark" not in request.fixturenames:
        yield
        return
    conf = request.getfixturevalue("spark").conf
    original_partitions = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", "3")
    yield
    conf.set("spark.sql.shuffle.partitions", original_partitions)

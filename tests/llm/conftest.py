"""Spark config for the text operator tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use enough shuffle partitions for groups to span them, but few enough to keep iterative jobs fast."""
    configure({"spark.sql.shuffle.partitions": "3"})

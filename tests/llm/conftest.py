"""Spark configuration for the corpus operator tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use few shuffle partitions to keep small stages fast, and disable AQE coalescing to keep multiple tasks."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

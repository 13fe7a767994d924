"""Fixtures for the corpus tests."""

import pytest

from fleetmuster.sources.scratch import ScratchSpace


@pytest.fixture(scope="session")
def spark(spark):
    """Return a session with automatic broadcast joins disabled and small Arrow batches, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return session


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark, "test") as scratch_space:
        yield scratch_space

"""Tests that queries parsing landed files match the reference implementations on the same files."""

import pytest

from fleetmuster.queries import streams
from fleetmuster.reports.profiling import workbook_samples
from fleetmuster.sources.workbooks import ALL_RECORDS
from tests import by_hand
from tests.support import assert_same_dimension, read_stored_rows


@pytest.fixture
def landing(data_dir):
    return read_stored_rows(data_dir, "raw_files")


def test_incremental_refresh_dimension_matches_reference(result_of, landing):
    assert_same_dimension(
        result_of(streams.stream_incremental_refresh), by_hand.dimension(landing)
    )


def test_flat_landing_dimension_matches_reference(result_of, landing):
    assert_same_dimension(
        result_of(streams.stream_flat_landing),
        by_hand.expected_dimension_by_arrival(landing),
    )

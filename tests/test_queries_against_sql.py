"""Compare each query expressible in plain SQL with its reference SQL on realistic, edge-case and empty tables."""

from bisect import bisect_left, bisect_right

import pytest

from fleetmuster.queries import (
    activity,
    dimension,
    dimension_sql,
    feeds,
    feeds_sql,
    matching_sql,
)
from fleetmuster.reports.identity import identity_clusters
from fleetmuster.sources.dataset import Dataset
from tests.support import (
    assert_same_dimension,
    assert_same_rows,
    run_sql,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            dimension.dim_initial_load, dimension_sql.INITIAL_ROWS, id="initial"
        ),
        pytest.param(
            dimension.reconcile_devices, dimension_sql.RECONCILED_ROWS, id="reconciled"
        ),
        pytest.param(
            dimension.replay_nightly_exports, dimension_sql.REPLAYED_ROWS, id="replayed"
        ),
        pytest.param(
            dimension.rollback_dimension, dimension_sql.RESTORED_ROWS, id="restored"
        ),
    ],
)
def test_dimension_matches_sql_ignoring_surrogate_key_order(
    result_of, data_dir, query, sql
):
    assert_same_dimension(result_of(query), run_sql(data_dir, sql))


def test_identity_clusters_match_sql_with_fully_distributed_contraction(
    spark, awkward_dir
):
    clusters_df = identity_clusters(
        Dataset(spark, awkward_dir).exports(), finishing_edges=0
    )
    assert_same_rows(
        clusters_df, run_sql(awkward_dir, matching_sql.DEVICE_IDENTITY_CLUSTERS)
    )


def test_approximate_counts_are_exact_for_small_fleets(result_of, data_dir):
    assert_same_rows(
        result_of(feeds.approx_fleet_size),
        run_sql(data_dir, feeds_sql.EXACT_FLEET_SIZE),
    )
    assert_same_rows(
        result_of(feeds.approx_feed_overlap),
        run_sql(data_dir, feeds_sql.EXACT_FEED_OVERLAP),
    )


def test_checkin_quantiles_are_observed_ages_within_rank_tolerance(result_of, data_dir):
    estimated = to_sorted_tuples(result_of(feeds.approx_checkin_age))
    exact = to_sorted_tuples(run_sql(data_dir, feeds_sql.SORTED_CHECKIN_AGES))
    assert [row[:3] for row in estimated] == [
        (feed, export_date, len(ages)) for feed, export_date, ages in exact
    ]
    for (_, _, count, *quantiles), (_, _, ages) in zip(estimated, exact, strict=True):
        for probability, age in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(bisect_left(ages, age) + 1, bisect_right(ages, age) + 1)
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )

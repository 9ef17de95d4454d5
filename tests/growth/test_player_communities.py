"""Test that community detection shuffles tournament entries only during initialization."""

from tests.growth.support import N_TEAMS, add_league, generate_league, measured
from tests.support import assert_same_rows, collect_rows
from topcut.models.communities import find_communities
from topcut.sources.inputs import read_table
from topcut.tables import APPEARANCES


def test_iterations_do_not_reshuffle_entries(spread_out, source, tmp_path):
    appearances_df = read_table(
        spread_out, add_league(source, generate_league()), APPEARANCES
    )
    with measured(spread_out, tmp_path) as cost:
        actual = collect_rows(find_communities(appearances_df))
    assert cost.rows_shuffled < 8 * N_TEAMS
    assert sum(row.n_events for row in actual) == N_TEAMS
    assert_same_rows(
        find_communities(appearances_df, band_entries=N_TEAMS // 3), actual
    )

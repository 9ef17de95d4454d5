"""Test that lineup families are computed without shuffling member names for every lineup."""

from tests.growth.support import N_TEAMS, add_league, generate_league, measured
from tests.support import collect_rows
from topcut.analytics.lineups import lineup_families


def test_long_names_are_not_shuffled_with_every_lineup(spark, source, tmp_path):
    with measured(spark, tmp_path) as cost:
        actual = collect_rows(
            lineup_families(
                spark, add_league(source, generate_league(name_length=2000))
            )
        )
    assert len(actual) == N_TEAMS
    assert cost.bytes_shuffled < 1000 * N_TEAMS

"""Test that teams made up of frequent members are completed map-side."""

from tests.growth.support import N_TEAMS, add_league, generate_league, measured
from tests.support import assert_same_rows, collect_rows
from topcut.models.completion import complete_teams
from topcut.sources.inputs import read_tables
from topcut.tables import APPEARANCES, TOURNAMENTS


def test_rules_are_not_shuffled_once_per_team(spread_out, source, tmp_path):
    tables = read_tables(
        spread_out, add_league(source, generate_league()), TOURNAMENTS, APPEARANCES
    )
    with measured(spread_out, tmp_path) as cost:
        actual = collect_rows(complete_teams(*tables))
    assert cost.rows_shuffled < 15 * N_TEAMS
    assert len(actual) == 6 * N_TEAMS // 2
    assert_same_rows(complete_teams(*tables, common_cues=30), actual)

"""Test that appends compare keys only for tournaments in both the existing and incoming data."""

from tests.growth.support import (
    FIELD_SIZE,
    N_TEAMS,
    add_league,
    generate_league,
    measured,
)
from tests.support import assert_same_rows, make_timestamp, collect_rows, make_team_rows
from topcut.plans.merges import append_appearances


def test_new_tournament_rows_are_shuffled_only_for_write(spread_out, source, tmp_path):
    teams = generate_league()
    add_league(source, teams[: FIELD_SIZE - 1])
    scraped_rows = [
        (e, make_timestamp(0), n, str(n), player, "Peru", members)
        for e, n, player, members in teams
    ]
    with measured(spread_out, tmp_path) as cost:
        actual = collect_rows(
            append_appearances(
                spread_out, source.add(scraped_standings=scraped_rows).path
            )
        )
    assert sorted(actual) == [
        (0, 234, 6, 234, 240),
        *((n, 0, 240, 0, 240) for n in range(1, 100)),
    ]
    assert cost.rows_shuffled < 14 * N_TEAMS


def test_existing_table_is_scanned_once_to_compare_and_once_to_count(
    spark, source, target, tmp_path
):
    teams = generate_league()
    append_appearances(spark, add_league(source, teams), target)
    scraped_rows = [
        (event_id, make_timestamp(0), n, str(n), player, "Peru", [*members, "Elm"])
        for event_id, n, player, members in (teams[0], teams[-1])
    ]
    source.add(scraped_standings=scraped_rows)
    with measured(spark, tmp_path) as cost:
        actual = collect_rows(append_appearances(spark, source.path, target))
    assert_same_rows(actual, source.stated("append_appearances"))
    assert cost.rows_read < 3 * 6 * N_TEAMS


def test_counts_exclude_null_blank_and_duplicate_standings(spark, source, target):
    duplicate_row = (
        1,
        make_timestamp(0),
        0,
        "1",
        "Ana",
        None,
        ["Elm", "Fern", "Fern", "", None],
    )
    source.add(
        appearances=[
            row
            for event_id in (1, 2, 3)
            for row in make_team_rows(event_id, 1, "Ana", ["Elm"])
        ],
        scraped_standings=[
            duplicate_row,
            duplicate_row,
            (1, make_timestamp(0), 1, "2", None, "Peru", ["Elm"]),
            (2, make_timestamp(0), 0, "1", "ana", "Peru", ["Elm"]),
            (4, make_timestamp(0), 0, "1", "Ana", "Peru", ["Elm"]),
            (5, make_timestamp(0), 0, "1", "Ana", "Peru", None),
            (None, make_timestamp(0), 0, "1", "Ana", "Peru", ["Elm"]),
        ],
    )
    expected_first_run = [
        (1, 1, 1, 1, 2),
        (2, 1, 1, 0, 2),
        (3, 1, 0, 0, 1),
        (4, 0, 1, 0, 1),
    ]
    expected_rerun = [
        (1, 2, 0, 2, 2),
        (2, 2, 0, 1, 2),
        (3, 1, 0, 0, 1),
        (4, 1, 0, 1, 1),
    ]
    assert_same_rows(append_appearances(spark, source.path, target), expected_first_run)
    assert_same_rows(append_appearances(spark, source.path, target), expected_rerun)

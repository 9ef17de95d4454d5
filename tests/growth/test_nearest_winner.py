"""Test that the nearest-winner search shuffles only subsets that can match a winning team."""

from tests.growth.support import N_TEAMS, add_league, generate_league, measured
from tests.support import assert_same_rows, collect_rows
from topcut.models.nearest_winner import approx_nearest_winner


def test_subsets_without_matching_winner_are_not_shuffled(spread_out, source, tmp_path):
    teams = generate_league()
    teams += [
        (event_id, 1, "Few", teams[event_id][3][: 3 + event_id % 2])
        for event_id in range(1, 20)
    ]
    with measured(spread_out, tmp_path) as cost:
        actual = collect_rows(
            approx_nearest_winner(spread_out, add_league(source, teams))
        )
    winners = [
        (event_id, set(members))
        for event_id, placement, _, members in teams
        if placement == 1
    ]

    def get_max_similarity(team_event_id, members):
        similarities = [
            len(members & winner) / len(members | winner)
            for event_id, winner in winners
            if event_id != team_event_id
        ]
        return max(similarities) if max(similarities) >= 0.5 else None

    expected = [
        (*team[:3], get_max_similarity(team[0], set(team[3]))) for team in teams
    ]
    assert_same_rows([(*row[:3], row.similarity) for row in actual], expected)
    assert cost.rows_shuffled < 15 * N_TEAMS

"""Compare player ratings with game-by-game Python reference implementations."""

from statistics import fmean

from tests.support import assert_same_rows, group_rows_by
from topcut.functions.scoring import made_top_cut
from topcut.models.ratings import fit_strengths, player_strength, player_yearly_rating
from topcut.results import best_finishes
from topcut.sources.inputs import read_table
from topcut.tables import APPEARANCES


def compute_reference_strengths(source, iterations):
    games = group_rows_by(source.stated("top_cut_games"), lambda game: game.player)
    wins = {
        p: sum((g.own < g.other) + (g.own == g.other) / 2 for g in games[p])
        for p in games
    }
    strengths = dict.fromkeys(games, 1.0)
    for _ in range(iterations):
        strengths = {
            p: (wins[p] + 1)
            / (2 / (s + 1) + sum(1 / (s + strengths[g.opponent]) for g in games[p]))
            for p, s in strengths.items()
        }
    return [
        (player, len(games[player]), wins[player], strengths[player])
        for player in games
    ]


def test_player_strength_matches_reference(spark, awkward):
    assert_same_rows(
        player_strength(spark, awkward.path), compute_reference_strengths(awkward, 20)
    )


def test_player_strength_handles_event_spanning_multiple_bands(spark, source):
    large_event_rows = [(1, 1 + n * n % 8, f"p{n}", None, "Elm") for n in range(300)]
    source.add(
        appearances=large_event_rows
        + [(2 + n % 9, n % 5, f"p{n}", None, "Elm") for n in range(60)]
    )
    assert_same_rows(
        player_strength(spark, source.path),
        compute_reference_strengths(source, 20),
        1e-12,
    )


def test_strengths_are_independent_of_band_size(spread_out, awkward):
    appearances = read_table(spread_out, awkward.path, APPEARANCES)
    finishes = best_finishes(appearances.filter(made_top_cut()))
    fitted = fit_strengths(finishes, iterations=3, band_size=3)
    assert_same_rows(fitted, compute_reference_strengths(awkward, 3), tolerance=1e-12)


def test_yearly_rating_matches_reference(spark, awkward):
    ratings, expected = {}, []
    dated_teams = [team for team in awkward.stated("teams") if team.played_on]
    for year, teams in sorted(
        group_rows_by(dated_teams, lambda team: team.played_on.year).items()
    ):
        residuals = {}
        for event_teams in group_rows_by(teams, lambda team: team.event_id).values():
            sorted_teams = sorted(event_teams, key=lambda team: -team.placement)
            placements = {team.player_name: team.placement for team in sorted_teams}
            for player, placement in placements.items():
                if opponents := [other for other in placements if other != player]:
                    actual = fmean(
                        (placements[o] > placement) + (placements[o] == placement) / 2
                        for o in opponents
                    )
                    rating_gap = fmean(
                        ratings.get(o, 1500) for o in opponents
                    ) - ratings.get(player, 1500)
                    residuals.setdefault(player, []).append(
                        actual - 1 / (1 + 10 ** (rating_gap / 400))
                    )
        for player, values in residuals.items():
            ratings[player] = ratings.get(player, 1500) + fmean(values) * 32 * min(
                len(values), 10
            )
            expected.append((player, year, len(values), ratings[player]))
    assert_same_rows(player_yearly_rating(spark, awkward.path), expected)

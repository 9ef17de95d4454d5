"""Tests that compare sketches, similarity search and bootstrap estimates with exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    group_rows_by,
    collect_rows,
    session_settings,
    make_team_rows,
)
from topcut.models.nearest_winner import approx_nearest_winner, find_nearest_winners
from topcut.models.sketches import (
    PLAYER_SKETCHES,
    approx_distinct_players,
    approx_finish_quantiles,
)
from topcut.models.uncertainty import ranking_uncertainty
from topcut.results import build_lineups
from topcut.sources.inputs import read_table
from topcut.sources.warehouse import Warehouse
from topcut.tables import APPEARANCES


@pytest.fixture(params=["awkward", "sample"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_player_counts_are_within_five_percent(spark, data, target):
    rows = data.stated("classified_appearances")
    by_era = group_rows_by(rows, lambda row: (row.raw_name, "era", row.era))
    groups = by_era | group_rows_by(rows, lambda row: (row.raw_name, "all", None))
    estimates = collect_rows(approx_distinct_players(spark, data.path, target))
    assert Counter(row[:3] for row in estimates) == Counter(groups.keys())
    for row in estimates:
        n_players = len({r.player_name for r in groups[row[:3]]})
        assert row.n_appearances == len(groups[row[:3]])
        assert abs(row.n_players - n_players) <= 0.05 * n_players
    assert Warehouse(spark, target).read(PLAYER_SKETCHES).count() == len(by_era)


def test_finish_quantile_rank_error_is_within_one_percent(spark, data):
    finishes = {}
    for event_teams in group_rows_by(
        data.stated("teams"), lambda t: t.event_id
    ).values():
        for team in event_teams:
            finish = sum(
                other.placement < team.placement for other in event_teams
            ) / len(event_teams)
            for name in team.members:
                finishes.setdefault(name, []).append(finish)
    estimates = collect_rows(approx_finish_quantiles(spark, data.path))
    assert_same_rows(
        [row[:2] for row in estimates], [(n, len(f)) for n, f in finishes.items()]
    )
    for row in estimates:
        values = np.array(finishes[row.raw_name])
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[2:]):
            assert estimate in values
            assert (
                np.mean(values < estimate) - 0.01
                <= quantile
                <= np.mean(values <= estimate) + 0.01
            )


def assert_teams_match_most_similar_winner(result_df, source):
    teams = {row[:3]: set(row.members) for row in source.stated("teams")}
    winners = {
        (key[0], key[2]): members for key, members in teams.items() if key[1] == 1
    }
    actual = collect_rows(result_df)
    assert sorted(row[:3] for row in actual) == sorted(teams)
    for row in actual:
        lineup = teams[row[:3]]
        similarities = {
            w: len(lineup & m) / len(lineup | m)
            for w, m in winners.items()
            if w[0] != row[0]
        }
        if (max_similarity := max(similarities.values(), default=0)) < 0.5:
            assert row[3:] == (None, None, None)
        else:
            assert (
                row.similarity
                == max_similarity
                == similarities[row.winner_event_id, row.winner_player]
            )


def test_nearest_winner(spark, data):
    assert_teams_match_most_similar_winner(
        approx_nearest_winner(spark, data.path), data
    )


def test_nearest_winner_strategies_agree_at_size_threshold(spread_out, awkward):
    lineups_df = build_lineups(read_table(spread_out, awkward.path, APPEARANCES))
    assert_teams_match_most_similar_winner(
        find_nearest_winners(lineups_df, max_listed=5), awkward
    )


def test_nearest_winner_handles_large_teams(spark, source):
    names = [f"m{n}" for n in range(70)]
    sizes = {1: 70, 2: 40, 3: 13, 4: 7, 5: 6}
    for event_id, size in sizes.items():
        source.add(appearances=make_team_rows(event_id, 1, "Ana", names[:size]))
    assert_teams_match_most_similar_winner(
        approx_nearest_winner(spark, source.path), source
    )


def test_bootstrap_matches_analytic_standard_error(spark, data):
    contributions = {}
    for credit in data.stated("credits"):
        by_event = contributions.setdefault(credit.species_id, Counter())
        by_event[credit.event_id] += credit.earned * (1 + credit.longevity / 10)
    actual = collect_rows(ranking_uncertainty(spark, data.path))
    expected = [
        (row.species_id, row.greatness_metric)
        for row in data.stated("greatness_ranking")
    ]
    assert_same_rows([row[:2] for row in actual], expected)

    def is_within_tolerance(row):
        expected_std = math.hypot(*contributions[row.species_id].values())
        return (
            abs(row.mean_score - float(row.greatness_metric)) <= expected_std / 4
            and abs(row.std_error - expected_std) <= expected_std / 4
            and 2 * expected_std <= row.high_score - row.low_score <= 5 * expected_std
        )

    assert all(0 <= row.low_score <= row.high_score for row in actual)
    assert np.mean([is_within_tolerance(row) for row in actual]) >= 0.99


def test_bootstrap_does_not_depend_on_partitioning(spark, awkward):
    single_partition_rows = collect_rows(ranking_uncertainty(spark, awkward.path))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(
            ranking_uncertainty(spark, awkward.path), single_partition_rows
        )

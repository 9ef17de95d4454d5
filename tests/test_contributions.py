"""Check team member effects on placement against a dense ridge regression solution."""

import random

import numpy as np
import pytest

from tests.support import assert_same_rows, group_rows_by, collect_rows, make_team_rows
from topcut.models.contributions import member_impact
from topcut.operators.regression import fit_additive_effects


def compute_dense_impact(appearances) -> list[tuple]:
    teams = group_rows_by(
        appearances, lambda row: (row.event_id, row.placement, row.player_name)
    )
    scores = {
        team: np.mean(
            [
                (np.sign(opponent[1] - team[1]) + 1) / 2
                for opponent in event_teams
                if opponent != team
            ]
        )
        for event_teams in group_rows_by(teams, lambda key: key[0]).values()
        for team in event_teams
        if len(event_teams) > 1
    }
    member_names = sorted({row.raw_name for key in scores for row in teams[key]})
    players = sorted({key[2] for key in scores})
    design_matrix = np.zeros((len(scores), len(member_names) + len(players)))
    for design_row, key in zip(design_matrix, scores):
        design_row[[member_names.index(row.raw_name) for row in teams[key]]] = 1
        design_row[len(member_names) + players.index(key[2])] = 1
    outcome = np.array(list(scores.values()))
    regularised_gram = design_matrix.T @ design_matrix + 10 * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(regularised_gram, design_matrix.T @ (outcome - 0.5))
    return [
        (
            name,
            int(indicator.sum()),
            float(outcome[indicator > 0].mean()),
            float(0.5 + effect),
        )
        for name, indicator, effect in zip(member_names, design_matrix.T, effects)
    ]


def test_two_team_event_matches_hand_computed_scores(spark, source):
    # Each team has two coefficients sharing an outcome of 0.5 or -0.5, so each is +/-0.5 / (2 + 10).
    # Player Elm and form Elm are separate features. Oak is excluded because it had no opponent.
    rows = [
        *make_team_rows(1, 1, "Ana", ["Elm"]),
        *make_team_rows(1, 2, "Elm", ["Elm "]),
        *make_team_rows(2, 1, "Ana", ["Oak"]),
    ]
    assert_same_rows(
        member_impact(spark, source.add(appearances=rows).path),
        [("Elm", 1, 1.0, 0.5 + 1 / 24), ("Elm ", 1, 0.0, 0.5 - 1 / 24)],
    )


def test_adjusted_score_controls_for_player_strength(spread_out, source):
    rng, rows = random.Random(1), []
    for event_id in range(60):
        for player in range(12):
            is_strong = player < 4
            has_power = rng.random() < 0.3
            members = [f"Form {n}" for n in rng.sample(range(8), rng.randint(1, 3))]
            members += ["Power"] * has_power + ["Mascot"] * (
                is_strong and rng.random() < 0.5
            )
            placement = rng.randint(5, 7) - 3 * is_strong - 3 * has_power
            rows += make_team_rows(event_id, placement, f"Player {player}", members)
    rows += make_team_rows(0, 9, "", [f"Rare {n}" for n in range(300)])
    actual = collect_rows(member_impact(spread_out, source.add(appearances=rows).path))
    assert_same_rows(
        actual, compute_dense_impact(source.rows("appearances")), tolerance=2e-7
    )
    by_name = {row.raw_name: row for row in actual}
    assert (
        by_name["Mascot"].mean_score > 0.7 and by_name["Mascot"].adjusted_score < 0.62
    )
    assert by_name["Power"].adjusted_score > 0.75


def test_fit_raises_on_non_convergence_or_zero_penalty(spark):
    rows = [(1, 1.0, "a"), (1, 1.0, "b"), (2, -3.0, "a")]
    entries_df = spark.createDataFrame(
        rows, "case_id long, outcome double, name string"
    )
    with pytest.raises(RuntimeError, match="not settled"):
        fit_additive_effects(entries_df, penalty=1.0, max_iterations=1)
    with pytest.raises(ValueError, match="positive penalty"):
        fit_additive_effects(entries_df, penalty=0.0)

"""Test that the regression shuffles its input once, regardless of the number of iterations."""

import numpy as np

from tests.growth.support import N_TEAMS, add_league, generate_league, measured
from tests.support import collect_rows
from topcut.models.contributions import member_impact
from topcut.operators.regression import fit_additive_effects


def test_iterations_do_not_reshuffle_teams(spread_out, source, tmp_path):
    with measured(spread_out, tmp_path) as cost:
        actual = collect_rows(
            member_impact(spread_out, add_league(source, generate_league()))
        )
    assert sum(row.n_teams for row in actual) == 6 * N_TEAMS
    assert cost.rows_shuffled < 30 * N_TEAMS


def test_effects_match_closed_form_solution_with_skewed_groups(spark):
    rng, rows = np.random.default_rng(1), []
    design = np.zeros((120, 16))
    outcomes = rng.normal(size=120)
    for case_id, group in enumerate(
        [0] * 60 + [None] * 10 + [1 + n % 9 for n in range(50)]
    ):
        terms = rng.choice(6, 2, replace=False).tolist()
        design[case_id, terms + ([] if group is None else [6 + group])] = 1
        rows += [(case_id, float(outcomes[case_id]), group, term) for term in terms]
    entries_df = spark.createDataFrame(
        rows, "case_id long, outcome double, owner int, term int"
    )
    actual = collect_rows(
        fit_additive_effects(entries_df, 2.0, group="owner", block_entries=50).sort(
            "term"
        )
    )
    expected = np.linalg.solve(design.T @ design + 2 * np.eye(16), design.T @ outcomes)
    np.testing.assert_allclose(
        [row.effect for row in actual], expected[:6], rtol=0, atol=1e-7
    )

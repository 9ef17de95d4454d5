"""Compare exact reports that are hard to express in SQL with Python reference implementations."""

from functools import cache

import numpy as np
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    group_rows_by,
    collect_rows,
    make_team_rows,
    make_tournament_row,
)
from topcut.analytics.identities import resolve_player_identities
from topcut.analytics.lineups import lineup_families
from topcut.analytics.players import player_rivalries
from topcut.analytics.teammates import teammate_centrality
from topcut.quality.teams import unmatched_name_suggestions
from topcut.quality.tournaments import find_copies
from topcut.sources.inputs import read_table
from topcut.tables import APPEARANCES


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_suggests_nearest_species_for_unmatched_names(spread_out, awkward):
    matched_names = {row.raw_name for row in awkward.stated("name_matches")}
    species = [
        row[:2] for row in awkward.rows("species") if row.species_name is not None
    ]
    expected = []
    for name, rows in group_rows_by(
        awkward.rows("appearances"), lambda row: row.raw_name
    ).items():
        if name not in matched_names:
            distance, *nearest = min(
                (edit_distance(name.lower(), s[1].lower()), *s) for s in species
            )
            suggestion = (*nearest, distance) if distance <= 2 else (None,) * 3
            expected.append(
                (name, len(rows), sum(r.placement <= 8 for r in rows), *suggestion)
            )
    assert {row[-1] for row in expected} == {0, 1, 2, None}
    assert_same_rows(unmatched_name_suggestions(spread_out, awkward.path), expected)


def test_duplicate_detection_is_exact_when_all_checksums_collide(spark, awkward):
    duplicates = find_copies(
        read_table(spark, awkward.path, APPEARANCES), lambda *columns: lit(0)
    )
    assert_same_rows(duplicates, awkward.stated("duplicate_tournaments"))


def test_centrality_matches_random_walk_stationary_distribution(spark, awkward):
    lineups = [row.members for row in awkward.stated("teams")]
    names = sorted(set().union(*lineups))
    incidence = np.array(
        [[name in members for name in names] for members in lineups], float
    )
    adjacency = incidence.T @ incidence * (1 - np.eye(len(names)))
    teleport = np.full(len(names), 1 / len(names))
    transitions = np.array(
        [
            0.85 * row / row.sum() + 0.15 * teleport if row.any() else teleport
            for row in adjacency
        ]
    )
    stationary_probs = np.linalg.matrix_power(transitions, 1000)[0].tolist()
    expected = zip(names, stationary_probs, np.count_nonzero(adjacency, axis=1))
    assert_same_rows(teammate_centrality(spark, awkward.path), expected, tolerance=1e-8)


def test_lineup_families_match_single_swap_connected_components(spread_out, awkward):
    unvisited = [
        t for t in awkward.stated("teams") if t.era is not None and len(t.members) == 6
    ]
    expected = []
    while unvisited:
        family = [unvisited.pop()]
        for current in family:
            for candidate in list(unvisited):
                if (
                    candidate.era == current.era
                    and len({*candidate.members} & {*current.members}) >= 5
                ):
                    unvisited.remove(candidate)
                    family.append(candidate)
        summary = (
            *min(t[:3] for t in family),
            len(family),
            len({(*t.members,) for t in family}),
        )
        expected += [(*t[:3], t.era, *summary) for t in family]
    assert max(row[-1] for row in expected) > 5
    assert_same_rows(lineup_families(spread_out, awkward.path), expected)


def test_rivalries_avoid_pair_explosion_on_large_ties(spark, source):
    tied_rows = [(1, 1, f"p{n}", None, "Elm") for n in range(100_000)]
    source.add(
        appearances=tied_rows
        + make_team_rows(2, 1, "p1", ["Elm"])
        + make_team_rows(2, 2, "p2", ["Elm"])
    )
    assert_same_rows(player_rivalries(spark, source.path), [("p1", "p2", 2, 1, 0, 1)])


def test_identity_resolution_handles_tags_and_relocations_and_separates_namesakes(
    spark, source
):
    careers = {
        "respelled": [
            ("Zoë Li", "Peru", 10),
            ("ZOE\N{COMBINING DIAERESIS}  LI", None, 11),
            ("Zoë Li [A | B]", "Chile", 12),
        ],
        "moved": [
            ("Bo", "Peru" if year < 14 else "Chile", year) for year in range(10, 18)
        ],
        "namesake at home": [("Cy", "Peru", year) for year in range(10, 16)]
        + [("Cy", "Togo", 16)],
        "namesake abroad": [("Cy", "Chile", year) for year in range(11, 15)],
        "first generation": [("Di", "Peru", year) for year in range(10, 14)],
        "second generation": [("Di", "Chile", year) for year in range(22, 25)],
        "local": [("Ed", "Peru", 10), ("Ed", "Peru", 11), ("ed", "Peru", 11)],
        "visitor in the same field": [("Ed", "Chile", 11)],
        "only a tag": [("[A]", "", 10)],
        "another tag": [("[B]", None, 99)],
    }
    entries = [(label, *entry) for label, career in careers.items() for entry in career]
    source.add(
        tournaments=[
            make_tournament_row(year, date=f"01 Mar {year}") for year in range(10, 25)
        ],
        appearances=[
            (year, n, name, country, "Elm")
            for n, (_, name, country, year) in enumerate(entries)
        ],
    )
    resolved = collect_rows(resolve_player_identities(spark, source.path))
    label_id_pairs = {(entries[row.placement][0], row.player_id) for row in resolved}
    assert len(resolved) == len(entries)
    assert (
        len(label_id_pairs)
        == len({player_id for _, player_id in label_id_pairs})
        == len(careers)
    )

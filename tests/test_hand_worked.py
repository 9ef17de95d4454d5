"""Report tests on small inputs, with results computed by hand rather than by the library's SQL.

First and second place earn 35 and 20 points at the World Cup, and 14 and 8 at Nationals. First
place earns 7 at tournament 9, which is missing from the tournaments table.
"""

from datetime import date
from decimal import Decimal

import pytest

from tests.awkward_data import EVENTS, RULESET_ERAS
from tests.support import (
    Source,
    assert_same_rows,
    make_timestamp,
    make_tournament_snapshot,
    collect_rows,
    make_team_rows,
    make_tournament_row,
)
from topcut.plans.registry import JOBS

IN_2020 = date(2020, 3, 1)
IN_2021 = date(2021, 3, 1)

SEASONS_INPUT = {
    "species": [
        (1, "Elm", "Grass", None, None),
        (2, "Fern", "Grass", "Ice", None),
        (200, "Iron Fern", None, None, None),
    ],
    "tournaments": [
        make_tournament_row(1, "World Cup", "gen_8", "01 Mar 20"),
        make_tournament_row(2, "Nationals", "gen_9", "2021-03-01"),
        make_tournament_row(3, "Cup", "gen_9", "2022-03-01"),
    ],
    "appearances": [
        *make_team_rows(1, 1, "Ana", ["Elm", "Iron Fern"]),
        *make_team_rows(1, 2, "Bo", ["Elm", "Elm-Wash"], "Chile"),
        *make_team_rows(1, 9, "Cy", ["Fern"]),
        *make_team_rows(2, 1, "Bo", ["Elm Dusk", "Elm-Wash"], "Chile"),
        *make_team_rows(2, 2, "Ana", ["Elm"]),
        *make_team_rows(9, 1, "Cy", ["Fern"]),
    ],
    "ruleset_eras": RULESET_ERAS,
    "scraped_tournaments": [
        make_tournament_snapshot(3, 0),
        make_tournament_snapshot(3, 5),
        make_tournament_snapshot(3, 9, ruleset="Odd", size="?"),
    ],
    "scraped_standings": [
        (9, make_timestamp(0), 0, "1", "Cy", "Peru", ["Fern"]),
        (9, make_timestamp(5), 0, "1", "Cy", "Peru", ["Elm", "Elm"]),
        (9, make_timestamp(5), 1, "DQ", None, None, []),
    ],
    "site_pages": [
        (1, EVENTS + "7/", make_timestamp(1), "old"),
        (2, EVENTS + "7/", make_timestamp(1), "😀"),
        (3, EVENTS + "7/", make_timestamp(2), None),
        (4, EVENTS + "0/", make_timestamp(0), ""),
        (5, EVENTS + "?page=2", make_timestamp(0), "ab"),
        (6, EVENTS + "8/", make_timestamp(0), None),
    ],
}

SEASONS_EXPECTED = {
    "page_scan": [
        (EVENTS + "7/", 2, make_timestamp(1), "event", 7, 1, 3),
        (EVENTS + "0/", 4, make_timestamp(0), "other", None, 0, 1),
        (EVENTS + "?page=2", 5, make_timestamp(0), "index", None, 2, 1),
    ],
    "affix_join": [
        ("Elm", 1, "Elm", "exact", 1, 3),
        ("Elm Dusk", 1, "Elm", "prefix", 1, 1),
        ("Elm-Wash", None, None, "none", 0, 2),
        ("Fern", 2, "Fern", "exact", 1, 2),
        ("Iron Fern", 2, "Fern", "suffix", 2, 1),
        ("Iron Fern", 200, "Iron Fern", "exact", 2, 1),
    ],
    "name_scores": [
        ("Elm", 1, "Grass", None, 3, 2, 75.6),
        ("Elm Dusk", None, None, None, 1, 1, 15.4),
        ("Elm-Wash", None, None, None, 2, 2, 40.8),
        ("Fern", 2, "Grass", "Ice", 1, 0, 7.0),
        ("Iron Fern", 200, None, None, 1, 1, 38.5),
    ],
    "species_titles": [
        (1, "Elm", 1, 1, 0, 0, 0, 1),
        (2, "Fern", 1, 0, 0, 0, 0, 2),
        (200, "Iron Fern", 1, 0, 0, 0, 0, 3),
    ],
    "ranking_history": [
        (2020, 1, 60.5, 1, 1),
        *((year, 1, 91.0, 2, 1) for year in (2021, 2022)),
        *(
            (year, species_id, 38.5, 1, 2)
            for year in (2020, 2021, 2022)
            for species_id in (2, 200)
        ),
    ],
    "ranking_changes": [
        (1, "Elm", 91.0, 99.4, 8.4, 1, 1, "same"),
        (2, "Fern", 45.5, 38.5, -7.0, 2, 2, "same"),
        (200, "Iron Fern", 38.5, 38.5, 0.0, 3, 2, "up"),
    ],
    "ranking_merged_forms": [
        (1, "Elm", 4, 2, 2, 92.4, 1),
        (200, "Iron Fern", 1, 1, 1, 38.5, 2),
        (2, "Fern", 1, 1, 0, 7.0, 3),
    ],
    "weight_sensitivity": [
        (1, 1, 1, 1, 1.0, 70),
        (2, 2, 2, 2, 2.0, 70),
        (200, 3, 3, 3, 3.0, 70),
    ],
    "score_breakdown": [
        (1, "Elm", 75.6, 2, 75.6 / 91, False, 1, 55),
        (1, "Elm Dusk", 15.4, 1, 15.4 / 91, False, 2, 14),
        (2, "Fern", 7.0, 0, 7 / 45.5, False, 9, 7),
        (2, "Iron Fern", 38.5, 1, 38.5 / 45.5, True, 1, 35),
        (200, "Iron Fern", 38.5, 1, 1.0, True, 1, 35),
    ],
    "era_leaderboards": [
        ("gen_8", "world", 1, "Elm", 55, 2, 1, 1),
        ("gen_8", "world", 2, "Fern", 35, 1, 1, 2),
        ("gen_8", "world", 200, "Iron Fern", 35, 1, 1, 2),
        ("gen_9", "national", 1, "Elm", 22, 2, 1, 1),
    ],
    "type_gen_era_cube": [
        (0, "Grass", 1, "gen_8", 3, 90, 2),
        (0, "Grass", 1, "gen_9", 2, 22, 1),
        (0, "Grass", 1, None, 1, 7, 1),
        (0, "Ice", 1, "gen_8", 1, 35, 1),
        (0, "Ice", 1, None, 1, 7, 1),
        (0, None, 2, "gen_8", 1, 35, 1),
        (1, "Grass", 1, None, 6, 119, 2),
        (1, "Ice", 1, None, 2, 42, 1),
        (1, None, 2, None, 1, 35, 1),
        (2, "Grass", None, "gen_8", 3, 90, 2),
        (2, "Grass", None, "gen_9", 2, 22, 1),
        (2, "Grass", None, None, 1, 7, 1),
        (2, "Ice", None, "gen_8", 1, 35, 1),
        (2, "Ice", None, None, 1, 7, 1),
        (2, None, None, "gen_8", 1, 35, 1),
        (3, "Grass", None, None, 6, 119, 2),
        (3, "Ice", None, None, 2, 42, 1),
        (3, None, None, None, 1, 35, 1),
        (4, None, 1, "gen_8", 3, 90, 2),
        (4, None, 1, "gen_9", 2, 22, 1),
        (4, None, 1, None, 1, 7, 1),
        (4, None, 2, "gen_8", 1, 35, 1),
        (5, None, 1, None, 6, 119, 2),
        (5, None, 2, None, 1, 35, 1),
        (6, None, None, "gen_8", 4, 125, 3),
        (6, None, None, "gen_9", 2, 22, 1),
        (6, None, None, None, 1, 7, 1),
        (7, None, None, None, 7, 154, 3),
    ],
    "player_ranking": [
        ("Ana", 2, 1, 2, 51.6, 1),
        ("Bo", 2, 1, 2, 40.8, 2),
        ("Cy", 1, 1, 0, 7.0, 3),
    ],
    "country_medal_table": [
        ("Peru", 4, 2, 2, 1, 0, 50, 1, 1),
        ("Chile", 2, 1, 1, 1, 0, 34, 0, 2),
    ],
    "points_audit": [
        ("gen_8", "world", 110, 20, 35, 125),
        ("gen_9", "national", 36, 14, 0, 22),
        (None, None, 7, 0, 0, 7),
    ],
    "finals_matchups": [
        ("Elm-Wash", "Iron Fern", 0, 1),
        ("Elm", "Elm Dusk", 0, 1),
        ("Elm", "Elm-Wash", 0, 1),
    ],
    "player_careers": [
        ("Ana", IN_2020, IN_2021, 2, 2, 2, 365, 1.0),
        ("Bo", IN_2020, IN_2021, 2, 2, 2, 365, 1.0),
        ("Cy", IN_2020, IN_2020, 1, 0, 0, None, None),
    ],
    "player_rolling_points": [
        ("Ana", IN_2020, 35, 35, 1),
        ("Ana", IN_2021, 8, 8, 1),
        ("Bo", IN_2020, 20, 20, 1),
        ("Bo", IN_2021, 14, 14, 1),
        ("Cy", IN_2020, 0, 0, 1),
    ],
    "player_rivalries": [("Ana", "Bo", 2, 1, 1, 0)],
    "player_retention": [(2020, 0, 3, 3, 1.0), (2020, 1, 2, 3, 2 / 3)],
    "usage_by_era": [
        ("gen_8", 1, 2, 2 / 3, 2, 1.0, 1.5),
        ("gen_8", 2, 2, 2 / 3, 1, 0.5, 0.75),
        ("gen_8", 200, 1, 1 / 3, 1, 1.0, 1.5),
        ("gen_9", 1, 2, 1.0, 2, 1.0, 1.0),
    ],
    "monthly_usage_trend": [
        ("Elm", IN_2020, 2, 2 / 3, None, 2 / 3),
        *(
            (name, IN_2020, 1, 1 / 3, None, 1 / 3)
            for name in ("Elm-Wash", "Fern", "Iron Fern")
        ),
        *(
            (name, IN_2021, 1, 0.5, None, 0.5)
            for name in ("Elm", "Elm Dusk", "Elm-Wash")
        ),
    ],
    "tournament_calendar": [
        (2020, "world", 1, 1, 8, 8.0),
        (2021, "national", 1, 1, 8, 8.0),
        (2022, "other", 1, 1, 8, 8.0),
    ],
    "reconcile_tournaments": [
        (1, "linked", 3, 1, True, True),
        (2, "linked", 2, 1, False, True),
        (3, "no_results", 0, 0, None, None),
        (9, "orphan", 1, 1, None, None),
    ],
    "team_audit": [
        (1, 1, "Ana", 2, 0, 0, 0),
        (1, 2, "Bo", 2, 1, 0, 0),
        (1, 9, "Cy", 1, 0, 0, 0),
        (2, 1, "Bo", 2, 1, 0, 0),
        (2, 2, "Ana", 1, 0, 0, 0),
        (9, 1, "Cy", 1, 0, 0, 0),
    ],
    "check_primary_keys": [
        ("tournaments", 3, None, None, None, None, "duplicate", 3),
        ("appearances", 9, make_timestamp(5), "1", "Cy", "Elm", "duplicate", 2),
        ("appearances", 9, make_timestamp(5), "DQ", None, None, "null_key", 1),
    ],
    "check_domains": [
        ("scraped_tournaments", "ruleset", "Odd", 1, 1),
        ("scraped_tournaments", "num_players", "?", 1, 1),
        ("scraped_standings", "placement", "DQ", 1, 1),
    ],
    "tournament_versions": [
        (
            3,
            1,
            make_timestamp(0),
            make_timestamp(9),
            2,
            "01 Mar 20",
            "Peru",
            "Cup",
            "8",
            "Ana",
            "New Rules",
        ),
        (
            3,
            2,
            make_timestamp(9),
            None,
            1,
            "01 Mar 20",
            "Peru",
            "Cup",
            "?",
            "Ana",
            "Odd",
        ),
    ],
    "standings_corrections": [
        (9, make_timestamp(5), make_timestamp(0), "removed", "1", "Cy", "Peru", "Fern"),
        (9, make_timestamp(5), make_timestamp(0), "added", "1", "Cy", "Peru", "Elm"),
        (9, make_timestamp(5), make_timestamp(0), "added", "DQ", None, None, ""),
    ],
}

# A duplicated tournament in which every team uses A, B and C, plus one team at a third tournament.
DUPLICATES_INPUT = {
    "tournaments": [make_tournament_row(event_id) for event_id in (1, 2, 3)],
    "appearances": [
        row
        for event_id in (1, 2)
        for placement, player in [(1, "Ana"), (2, "Bo"), (9, "Cy")]
        for row in make_team_rows(event_id, placement, player, "ABC")
    ]
    + make_team_rows(3, 1, " ANA", "AD"),
}

DUPLICATES_EXPECTED = {
    "duplicate_tournaments": [(1, 1, 2, 9), (2, 1, 2, 9)],
    "teammate_pairs": [
        ("A", "B", 6, 4, 6 / 7, 1.0, 1.0),
        ("A", "C", 6, 4, 6 / 7, 1.0, 1.0),
        ("B", "C", 6, 4, 1.0, 1.0, 7 / 6),
    ],
    "frequent_cores": [
        *(("gen_9", pair, 2, 6, 6 / 7) for pair in ("A|B", "A|C", "B|C")),
        ("gen_9", "A|B|C", 3, 6, 6 / 7),
    ],
    "approx_heavy_trios": [("A", "B", "C", 6)],
    "popular_lineups": [("A|B|C", 6, 3, 2, 1, IN_2020, "Ana")],
    "player_spellings": [
        ("Ana", "ana", "Ana", 2, 2),
        (" ANA", "ana", "Ana", 1, 2),
        ("Bo", "bo", "Bo", 2, 1),
        ("Cy", "cy", "Cy", 2, 1),
    ],
}


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    seasons, duplicates = (
        Source(tmp_path_factory.mktemp("hand")).add(**t)
        for t in (SEASONS_INPUT, DUPLICATES_INPUT)
    )
    return dict.fromkeys(SEASONS_EXPECTED, seasons) | dict.fromkeys(
        DUPLICATES_EXPECTED, duplicates
    )


@pytest.mark.parametrize("name", SEASONS_EXPECTED | DUPLICATES_EXPECTED)
def test_job_matches_hand_computed_rows(spark, sources, name):
    rows = collect_rows(JOBS[name](spark, sources[name].path))
    actual = [[float(v) if isinstance(v, Decimal) else v for v in row] for row in rows]
    assert_same_rows(actual, (SEASONS_EXPECTED | DUPLICATES_EXPECTED)[name])

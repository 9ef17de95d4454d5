"""Ranking tests: a hand-calculated example, custom scoring and incremental updates."""

from decimal import Decimal

import pytest

from tests.awkward_data import RULESET_ERAS
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_tournament_snapshot,
    make_team_rows,
    make_tournament_row,
)
from topcut.functions.scoring import WIN_COLUMNS, Scoring
from topcut.quality.impact import ranking_after_repairs
from topcut.ranking.greatness import (
    greatness_ranking,
    rank_species,
    ranking_documented_rules,
)
from topcut.ranking.incremental import incremental_ranking
from topcut.sources.inputs import read_tables
from topcut.tables import RANKING, RANKING_INPUTS

SPECIES_NAMES = {
    1: "Aster",
    151: "Birch",
    152: "Cedar",
    386: "Dahlia",
    494: "Elm",
    905: "Fern",
}
SPECIES_NAMES |= {906: "Iron Fern", 1000: "Gorse"}


@pytest.fixture
def example(source):
    """Build the example dataset. Event 99 is intentionally missing from `tournaments`."""
    return source.add(
        species=[
            (number, name, "Grass", None, f"{number}.png")
            for number, name in SPECIES_NAMES.items()
        ],
        ruleset_eras=RULESET_ERAS,
        tournaments=[
            make_tournament_row(1, "World Championships", "gen_8"),
            make_tournament_row(2, "Europe International Championships", "gen_9"),
            make_tournament_row(3, "Japan Nationals", "gen_7"),
            make_tournament_row(4, "Lille Regional", "gen_9"),
            make_tournament_row(5, "Lima Special Event", "gen_9"),
            make_tournament_row(6, "Players Cup", "gen_8"),
        ],
        appearances=[
            *make_team_rows(1, 1, "Ana", ["Aster", "Birch"]),
            *make_team_rows(1, 2, "Bo", ["Aster"]),
            *make_team_rows(1, 9, "Cy", ["Dahlia"]),
            *make_team_rows(2, 1, "Bo", ["Aster", "Alpine Cedar"]),
            *make_team_rows(2, 3, "Cy", ["Birch"]),
            *make_team_rows(2, 8, "Di", ["Birch"]),
            *make_team_rows(3, 1, "Cy", ["Cedar", "Elm-Wash"]),
            *make_team_rows(3, 9, "Ana", ["Aster"]),
            *make_team_rows(4, 1, "Di", ["Iron Fern"]),
            *make_team_rows(4, 2, "Ana", ["Cedar Dusk Form"]),
            *make_team_rows(5, 1, "Ana", ["Fern"]),
            *make_team_rows(6, 1, "Bo", ["Cedar"]),
            *make_team_rows(99, 1, "Cy", ["Elm"]),
            *make_team_rows(99, 2, "Di", ["Birch"]),
        ],
    )


def collect_scores(ranking):
    return {row.species_name: float(row.greatness_metric) for row in ranking.collect()}


def test_ranking_matches_expected_rows_and_order(spark, example):
    ranking = greatness_ranking(spark, example.path)
    assert ranking.dtypes == list(RANKING.columns.items())
    actual = ranking.select(
        "species_name", "greatness_metric", "gen", "longevity", *WIN_COLUMNS
    )
    assert [tuple(row) for row in actual.collect()] == [
        ("Aster", Decimal("91.20"), 1, 2, 1, 0, 1, 0, 0),
        ("Birch", Decimal("54.00"), 1, 2, 1, 0, 0, 0, 0),
        ("Cedar", Decimal("52.70"), 2, 2, 0, 1, 1, 0, 1),
        ("Fern", Decimal("15.40"), 8, 1, 0, 0, 0, 1, 1),
        ("Iron Fern", Decimal("7.70"), 9, 1, 0, 0, 0, 1, 0),
        ("Elm", Decimal("7.00"), 5, 0, 0, 0, 0, 0, 0),
    ]


def test_documented_rules_reorder_ranking_and_label_wins_correctly(spark, example):
    ranking = ranking_documented_rules(spark, example.path).orderBy("sort_position")
    assert list(collect_scores(ranking).items()) == [
        *[("Aster", 99.6), ("Cedar", 73.2), ("Birch", 56.4)],
        *[("Fern", 23.1), ("Iron Fern", 15.4), ("Elm", 7.0)],
    ]
    assert ranking.select("times_won_international", "times_won_national").first() == (
        1,
        0,
    )


def test_weights_and_points_are_configurable(spark, example):
    titles_only = Scoring(weights={}, points={"winner": 10})
    scores = collect_scores(greatness_ranking(spark, example.path, scoring=titles_only))
    assert (scores["Aster"], scores["Birch"], scores["Elm"]) == (24.0, 12.0, 10.0)


@pytest.mark.parametrize(
    "settings",
    [{"weights": {"worlds": 5}}, {"weights": {"world": 2.5}}, {"points": {"other": 1}}],
)
def test_scoring_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Scoring(**settings)


def test_sample_ranking_matches_reference_sql(spark, sample):
    assert_same_rows(
        greatness_ranking(spark, sample.path), sample.stated("greatness_ranking")
    )


def test_ranking_scans_once_with_column_pruning_and_filter_pushdown(
    spark, example, capsys
):
    rank_species(*read_tables(spark, example.path, *RANKING_INPUTS)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        plan.count("ReadSchema: struct<event_id:bigint,placement:int,raw_name:string>")
        == 1
    )
    assert "LessThanOrEqual(placement,8)" in plan
    assert not any(
        operator in plan for operator in ("NestedLoop", "Cartesian", "Python", "Window")
    )


def test_incremental_ranking_retracts_eras_and_species_and_is_idempotent(
    spark, example, target
):
    example.add(
        scraped_tournaments=[
            make_tournament_snapshot(1, 0, "World Championships", "New Rules")
        ],
        scraped_standings=[(99, make_timestamp(0), 0, "1", "Cy", "Peru", ["Gorse"])],
    )
    initial_scores = collect_scores(incremental_ranking(spark, example.path, target))
    assert (
        initial_scores["Aster"],
        initial_scores["Gorse"],
        initial_scores.get("Elm"),
    ) == (83.6, 7.0, None)
    assert (
        collect_scores(incremental_ranking(spark, example.path, target))
        == initial_scores
    )

    example.add(scraped_tournaments=[make_tournament_snapshot(2, 5, ruleset="")])
    updated_ranking = incremental_ranking(spark, example.path, target)
    assert collect_scores(updated_ranking)["Aster"] == 68.2
    assert_same_rows(updated_ranking, example.stated("incremental_ranking"))


def test_repairs_remove_duplicates_fix_typos_and_impute_eras(spark, example):
    duplicate_event_rows = make_team_rows(50, 1, "Ana", ["Fern"])
    example.add(
        appearances=duplicate_event_rows + make_team_rows(6, 2, "Cy", ["gorze"])
    )
    changes = {
        row.species_name: (
            row.old_metric and float(row.old_metric),
            float(row.new_metric),
        )
        for row in ranking_after_repairs(spark, example.path).collect()
    }
    assert changes["Aster"] == (91.2, 91.2)
    assert changes["Fern"] == (23.1, 15.4)
    assert changes["Gorse"] == (None, 4.4)
    assert changes["Elm"] == (7.0, 7.7)


def test_deduplication_keeps_tournament_with_most_complete_metadata(spark, source):
    source.add(
        species=[(1, "Elm", None, None, None)],
        tournaments=[
            make_tournament_row(20, era=None),
            make_tournament_row(50, "World Championships"),
        ],
        appearances=[
            row
            for event_id in (5, 20, 50)
            for row in make_team_rows(event_id, 1, "Ana", ["Elm"])
        ],
    )
    assert ranking_after_repairs(spark, source.path).first().new_metric == Decimal(
        "38.50"
    )

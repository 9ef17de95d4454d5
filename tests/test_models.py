"""Tests that models beat their baselines on held-out data, avoid leakage and handle edge cases."""

import math
from collections import Counter
from itertools import product
from statistics import fmean

import numpy as np

from tests.support import (
    Source,
    assert_same_rows,
    group_rows_by,
    collect_rows,
    session_settings,
    make_team_rows,
    make_tournament_row,
)
from topcut.models.archetypes import team_archetypes
from topcut.models.communities import player_communities
from topcut.models.completion import required_rule_keys, team_completion
from topcut.models.eras import infer_missing_era
from topcut.models.forecasts import attendance_forecast, top_cut_forecast
from topcut.models.substitutes import (
    FORM_VECTORS,
    member_substitutes,
    build_teammate_profiles,
)
from topcut.operators.spectral import find_most_similar
from topcut.sources.inputs import read_table
from topcut.sources.warehouse import Warehouse
from topcut.tables import APPEARANCES


def split_at_2024(rows):
    dated_rows = [row for row in rows if row.played_on]
    train = [row for row in dated_rows if row.played_on.year < 2024]
    return train, [row for row in dated_rows if row.played_on.year >= 2024]


def test_top_cut_forecast_beats_event_size_baseline(spark, sample):
    _, holdout = split_at_2024(sample.stated("teams"))
    event_sizes = Counter(team.event_id for team in holdout)
    actual = collect_rows(top_cut_forecast(spark, sample.path))
    assert_same_rows(
        [row[:4] for row in actual], [(*t[:3], t.placement <= 8) for t in holdout]
    )

    def log_loss(predict):
        return -fmean(
            math.log(predict(r) if r.made_top8 else 1 - predict(r)) for r in actual
        )

    baseline = log_loss(lambda row: min(max(8 / event_sizes[row.event_id], 0.01), 0.99))
    assert log_loss(lambda row: row.probability) <= 0.97 * baseline


def test_top_cut_forecast_has_no_label_leakage(spark, awkward, source):
    holdout_ids = {team.event_id for team in split_at_2024(awkward.stated("teams"))[1]}
    inverted_rows = [
        (event_id, ~placement if event_id in holdout_ids else placement, *rest)
        for event_id, placement, *rest in awkward.rows("appearances")
    ]
    source.add(tournaments=awkward.rows("tournaments"), appearances=inverted_rows)
    predictions = collect_rows(top_cut_forecast(spark, awkward.path).drop("made_top8"))
    assert predictions and all(0.01 <= row.probability <= 0.99 for row in predictions)
    expected = [(row[0], ~row[1], *row[2:]) for row in predictions]
    assert_same_rows(
        top_cut_forecast(spark, source.path).drop("made_top8"), expected, 1e-6
    )


def test_forecasts_without_training_data(spark, source):
    source.add(
        tournaments=[make_tournament_row(1, date="2024-05-01")],
        appearances=make_team_rows(1, 1, "Ana", "AB"),
    )
    assert_same_rows(top_cut_forecast(spark, source.path), [(1, 1, "Ana", True, 0.99)])
    assert_same_rows(attendance_forecast(spark, source.path), [(1, 8, None)])
    assert_same_rows(
        team_completion(spark, source.path), [(1, 1, "Ana", m, None) for m in "AB"]
    )


def test_attendance_forecast_beats_geometric_mean_baseline(spark, sample):
    train, holdout = split_at_2024(sample.stated("classified_tournaments"))
    geometric_mean = math.exp(
        fmean(math.log(t.num_players) for t in train if (t.num_players or 0) > 0)
    )
    actual = collect_rows(attendance_forecast(spark, sample.path))
    assert_same_rows(
        [row[:2] for row in actual], [(t.event_id, t.num_players) for t in holdout]
    )

    def log_rmse(predict):
        return math.sqrt(
            fmean(math.log(predict(r) / r[1]) ** 2 for r in actual if (r[1] or 0) > 0)
        )

    assert log_rmse(lambda row: row.predicted_players) <= 0.95 * log_rmse(
        lambda row: geometric_mean
    )


def test_attendance_forecast_handles_edge_cases_and_single_training_row(
    spark, awkward, source
):
    actual = collect_rows(attendance_forecast(spark, awkward.path))
    assert actual and all(0 < row.predicted_players < math.inf for row in actual)
    far_future_event = make_tournament_row(2, None, date="9999-01-01", size=None)
    source.add(tournaments=[make_tournament_row(1, size=20), far_future_event])
    assert_same_rows(attendance_forecast(spark, source.path), [(2, None, 20.0)])


def test_attendance_forecast_learns_rare_country_despite_large_vocabulary(
    spark, source
):
    words = ["".join(letters) for letters in product("bcdfghjklmpqs", repeat=3)][:2000]
    train = [
        make_tournament_row(n, " ".join(words[n % 100 :: 100]), size=20)
        for n in range(2000)
    ]
    rare_country_rows = [
        (-n, "01 Mar 20", "Nauru", train[n][3], 400, None, None) for n in range(1, 16)
    ]
    host_countries = {-20: "Nauru", -21: "Peru"}
    holdout = [
        (n, "2024-03-01", country, train[50][3], None, None, None)
        for n, country in host_countries.items()
    ]
    source.add(tournaments=train + rare_country_rows + holdout)
    predictions = dict(
        collect_rows(attendance_forecast(spark, source.path).drop("num_players"))
    )
    assert predictions[-20] > 250 and predictions[-20] > 3 * predictions[-21]


def test_era_inference_is_accurate_on_held_out_tournaments(spark, sample):
    actual = collect_rows(infer_missing_era(spark, sample.path))
    assert_same_rows(
        [r[:2] for r in actual], {(t.event_id, t.era) for t in sample.stated("teams")}
    )
    assert all(row.predicted_era for row in actual)
    assert (
        fmean(row.predicted_era == row.known_era for row in actual if row.known_era)
        >= 0.9
    )


def test_era_inference_has_no_label_leakage(spark, source):
    eras = {1: "old", 2: "old", 3: "new", 4: "new", 5: "one-off", 6: None}
    members = {1: "AB", 2: "AB", 3: "XY", 4: "XY", 5: "XYZ", 6: "A", 7: "Q"}
    source.add(
        appearances=[
            r
            for n, names in members.items()
            for r in make_team_rows(n, 1, "Ana", names)
        ]
    )
    assert_same_rows(
        infer_missing_era(spark, source.path), [(n, None, None) for n in members]
    )
    source.add(tournaments=[make_tournament_row(n, era=era) for n, era in eras.items()])
    predictions = dict(
        collect_rows(infer_missing_era(spark, source.path).drop("known_era"))
    )
    assert predictions.pop(7) in ("old", "new", "one-off")
    assert predictions == {1: "old", 2: "old", 3: "new", 4: "new", 5: "new", 6: "old"}


def get_archetypes_by_era(spark, source: Source):
    """Assert that each team has one archetype and return lineups grouped by era and archetype."""
    teams = {
        t[:4]: tuple(t.members) for t in source.stated("teams") if t.era is not None
    }
    actual = collect_rows(team_archetypes(spark, source.path))
    assert sorted(row[:4] for row in actual) == sorted(teams)
    assert {row.archetype for row in actual} <= set(range(8))
    assignments = {(row.era, teams[row[:4]], row.archetype) for row in actual}
    assert len(assignments) == len({assignment[:2] for assignment in assignments})
    return [
        [
            [teams[row[:4]] for row in rows]
            for rows in group_rows_by(era_rows, lambda r: r.archetype).values()
        ]
        for era_rows in group_rows_by(actual, lambda row: row.era).values()
    ]


def test_archetypes_explain_at_least_ten_percent_of_variance_per_era(spark, sample):
    def sum_squared_errors(lineups):
        usage = Counter(name for members in lineups for name in members)
        return sum(n - n * n / len(lineups) for n in usage.values())

    for archetypes in get_archetypes_by_era(spark, sample):
        assert sum(map(sum_squared_errors, archetypes)) <= 0.9 * sum_squared_errors(
            sum(archetypes, [])
        )


def test_archetypes_handle_small_eras_and_unusual_era_names(spark, awkward):
    assert get_archetypes_by_era(spark, awkward)


def test_archetypes_handle_eras_with_fewer_lineups_than_clusters(spark, source):
    lineups = ["ABC", "ABC", "ABD", "BCD"]
    small_era_rows = [
        row
        for n, names in enumerate(lineups)
        for row in make_team_rows(1, n, "", names)
    ]
    events = [make_tournament_row(1, era="few"), make_tournament_row(2, era="one")]
    source.add(
        tournaments=events, appearances=small_era_rows + make_team_rows(2, 1, "", "A")
    )
    assert sorted(map(len, get_archetypes_by_era(spark, source))) == [1, 3]


def test_archetypes_separate_teams_by_rare_names_in_large_vocabulary(spark, source):
    common_names = [f"common {n}" for n in range(2100)]
    lineups = [
        common_names + [f"rare {cluster} {n}" for n in range(20)]
        for cluster in (0, 0, 1, 1, 2, 2)
    ]
    rows = [
        row
        for n, names in enumerate(lineups)
        for row in make_team_rows(1, n, "", names)
    ]
    source.add(tournaments=[make_tournament_row(1)], appearances=rows)
    assert list(map(len, get_archetypes_by_era(spark, source))) == [3]


def count_completion_hits(spark, source: Source):
    """Validate the suggestions and return hit counts for the model and a popularity baseline."""
    train, holdout = split_at_2024(source.stated("teams"))
    usage = Counter(name for team in train for name in team.members)
    by_popularity = sorted(usage, key=lambda name: (-usage[name], name))
    queries = {
        (*t[:3], m): {*t.members} - {m}
        for t in holdout
        if t.members[1:]
        for m in t.members
    }
    actual = collect_rows(team_completion(spark, source.path))
    assert actual and sorted(row[:4] for row in actual) == sorted(queries)
    assert all(
        r.suggested_name in usage and r.suggested_name not in queries[r[:4]]
        for r in actual
    )
    baseline = sum(
        next(n for n in by_popularity if n not in visible) == key[3]
        for key, visible in queries.items()
    )
    return sum(row.suggested_name == row.hidden_name for row in actual), baseline


def test_team_completion_beats_popularity_baseline(spark, sample):
    hits, baseline = count_completion_hits(spark, sample)
    assert hits >= 1.2 * baseline


def test_team_completion_handles_edge_cases(spread_out, awkward):
    count_completion_hits(spread_out, awkward)


def test_suggestions_do_not_depend_on_partitioning(spread_out, awkward):
    def collect_suggestions(num_partitions):
        with session_settings(
            spread_out, {"spark.sql.shuffle.partitions": num_partitions}
        ):
            return collect_rows(team_completion(spread_out, awkward.path))

    assert_same_rows(collect_suggestions("1"), collect_suggestions("64"))


def test_large_team_does_not_inflate_rule_keys_of_other_teams(spark):
    sizes = {"huge": 2000, "usual": 6}
    members_df = spark.createDataFrame(
        [
            (1, 1, player, size, n, f"m{n}")
            for player, size in sizes.items()
            for n in range(size)
        ],
        "event_id long, placement int, player_name string, size int, slot int, name string",
    )
    rule_keys_df = required_rule_keys(members_df).selectExpr(
        "player_name", "spark_partition_id() AS task"
    )
    assert dict(collect_rows(rule_keys_df.groupBy("player_name").count())) == {
        "huge": 4_002_000,
        "usual": 42,
    }
    assert (
        max(n for _, n in collect_rows(rule_keys_df.groupBy("task").count()))
        < 1_000_000
    )


def test_same_visible_members_get_same_suggestion(spark, awkward):
    lineups = {t[:3]: frozenset(t.members) for t in awkward.stated("teams")}
    actual = collect_rows(team_completion(spark, awkward.path))
    by_visible = group_rows_by(
        actual, lambda row: lineups[row[:3]] - {row.hidden_name}
    ).values()
    assert any(len({row.hidden_name for row in rows}) > 1 for rows in by_visible)
    assert all(len({row.suggested_name for row in rows}) == 1 for rows in by_visible)


def test_suggestion_does_not_depend_on_hidden_member(spark, source):
    lineups = ["ABC", "ABC", "AD", "DE", "DE"]
    train = [
        r for n, names in enumerate(lineups) for r in make_team_rows(1, n, "", names)
    ]
    holdout = [
        r
        for n, hidden in enumerate("CDEZ")
        for r in make_team_rows(2, n, "", ["A", "B", hidden])
    ]
    events = [make_tournament_row(1), make_tournament_row(2, date="2024-01-01")]
    source.add(tournaments=events, appearances=train + holdout)
    actual = collect_rows(team_completion(spark, source.path))
    assert {row.suggested_name for row in actual if row.hidden_name in "CDEZ"} == {"C"}


def test_synthetic_communities_are_detected_despite_shared_tournament(spark, source):
    players = {
        f"{prefix}{n}": community
        for community, prefix in enumerate("abc")
        for n in range(8)
    }
    local_rows = [
        (10 * community + n, 1, p, None, "Elm")
        for p, community in players.items()
        for n in range(4)
    ]
    shared_rows = [(99, 1, player, None, "Elm") for player in players]
    source.add(
        appearances=local_rows
        + shared_rows
        + make_team_rows(200, 1, "", ["Elm", "Fern"])
    )
    actual = collect_rows(player_communities(spark, source.path))
    communities = group_rows_by(actual, lambda row: row.community_id).values()
    assert sorted(
        "".join({row.player_name[:1] for row in rows}) for rows in communities
    ) == ["", *"abc"]
    assert {row[2:] for row in actual} == {(8, 5, 0.8), (1, 1, 1.0)} | {(8, 5, 1.0)}


def test_communities_beat_random_baseline(spark, sample):
    actual = collect_rows(player_communities(spark, sample.path))
    community_by_player = {row.player_name: row.community_id for row in actual}

    def same_community_rate(entries):
        sizes = Counter(
            community_by_player[entry.player_name] for entry in entries
        ).values()
        return sum(n * (n - 1) for n in sizes) / (len(entries) * (len(entries) - 1))

    teams = sample.stated("teams")
    event_groups = [
        group
        for group in group_rows_by(teams, lambda t: t.event_id).values()
        if group[1:]
    ]
    assert fmean(map(same_community_rate, event_groups)) > 3 * same_community_rate(
        teams
    )


def test_community_detection_converges(spark, sample):
    entries = {(team.event_id, team.player_name) for team in sample.stated("teams")}
    community_by_player = {
        r.player_name: r.community_id
        for r in collect_rows(player_communities(spark, sample.path))
    }
    ids_df = spark.createDataFrame(
        [(n,) for n in set(community_by_player.values())], "id long"
    )
    tie_breakers = dict(collect_rows(ids_df.selectExpr("id", "xxhash64(id)")))

    def propagate_labels(edges, labels):
        volume = Counter(labels[neighbour] for _, neighbour in edges)

        def select_label(node_edges):
            label_counts = Counter(labels[neighbour] for _, neighbour in node_edges)
            gain = {
                label: n * len(edges) - len(node_edges) * volume[label]
                for label, n in label_counts.items()
            }
            return max(gain, key=lambda label: (gain[label], tie_breakers[label]))

        return {
            node: select_label(node_edges)
            for node, node_edges in group_rows_by(edges, lambda edge: edge[0]).items()
        }

    assert (
        propagate_labels(
            [entry[::-1] for entry in entries],
            propagate_labels(entries, community_by_player),
        )
        == community_by_player
    )


def test_substitutes_are_found_for_1100_equally_rare_roles(spark, source):
    lineups = [
        [f"A{n}", f"B{n}", f"{substitute}{n}"]
        for n in range(1100)
        for substitute in "XY"
    ] * 3
    source.add(
        appearances=[
            r
            for n, names in enumerate(lineups)
            for r in make_team_rows(1, n, "", names)
        ]
    )
    actual = collect_rows(member_substitutes(spark, source.path))
    top_substitutes = {
        row.raw_name: row.substitute for row in actual if row.substitute_rank == 1
    }
    assert top_substitutes == {
        f"{a}{n}": f"{b}{n}" for n in range(1100) for a, b in ("XY", "YX")
    }


def test_substitutes_share_teammates_but_never_co_occur(spark, source, target):
    roles = {"AB": "XY", "CD": "VW", "EF": "TU"}
    lineups = [
        core + substitute
        for core, substitutes in roles.items()
        for substitute in substitutes
    ] * 10 + ["Z"]
    source.add(
        appearances=[
            r
            for n, names in enumerate(lineups)
            for r in make_team_rows(1, n, "", names)
        ]
    )
    actual = collect_rows(member_substitutes(spark, source.path, target))
    top_substitutes = {
        row.raw_name: row.substitute for row in actual if row.substitute_rank == 1
    }
    assert top_substitutes == {
        "X": "Y",
        "Y": "X",
        "V": "W",
        "W": "V",
        "T": "U",
        "U": "T",
    }
    vectors = dict(collect_rows(Warehouse(spark, target).read(FORM_VECTORS)))
    assert np.allclose(vectors["X"], vectors["Y"])
    assert abs(np.dot(vectors["X"], vectors["V"])) < 1e-6


def test_substitutes_are_ranked_by_similarity(spark, sample):
    actual = collect_rows(member_substitutes(spark, sample.path))
    for name, rows in group_rows_by(sorted(actual), lambda row: row.raw_name).items():
        assert [row.substitute_rank for row in rows] == list(range(1, len(rows) + 1))
        assert sorted(rows, key=lambda row: -row.similarity) == rows
        assert name not in [row.substitute for row in rows]


def brute_force_top_five(vectors, excluded_pairs):
    names = sorted(vectors)
    matrix = np.array([vectors[name] for name in names])
    for a, dot_products in zip(names, np.round(matrix @ matrix.T, 9).tolist()):
        candidates = [
            (-p, b)
            for b, p in zip(names, dot_products)
            if b != a and (a, b) not in excluded_pairs
        ]
        yield from (
            (a, rank, b, -p)
            for rank, (p, b) in enumerate(sorted(candidates)[:5], 1)
            if p < 0
        )


def test_substitutes_match_brute_force_search(spark, sample, target):
    actual_df = member_substitutes(spark, sample.path, target)
    vectors = dict(collect_rows(Warehouse(spark, target).read(FORM_VECTORS)))
    profiles_df = build_teammate_profiles(read_table(spark, sample.path, APPEARANCES))
    teammate_pairs = {(row.a, row.b) for row in collect_rows(profiles_df)}
    assert_same_rows(actual_df, list(brute_force_top_five(vectors, teammate_pairs)))


def test_similarity_search_does_not_depend_on_tile_size(spark):
    rng = np.random.default_rng(0)
    vectors = {
        f"{'aZé'[n % 3]}{n}": (rng.integers(-1, 2, 3) / 2).tolist() for n in range(24)
    }
    excluded_pairs = {
        pair for pair in product([*vectors, "absent"], repeat=2) if rng.random() < 0.2
    }
    members = [(name, vector, len(name)) for name, vector in vectors.items()]
    vectors_df = spark.createDataFrame(
        members, "a string, vector array<double>, group int"
    )
    excluded_df = spark.createDataFrame(list(excluded_pairs), "a string, b string")
    cross_group_pairs = {
        (a, b) for a, b in product(vectors, repeat=2) if len(a) != len(b)
    }
    expected = list(brute_force_top_five(vectors, excluded_pairs | cross_group_pairs))
    for tile_size in (1, 10, 100):
        assert_same_rows(
            find_most_similar(vectors_df, 5, excluded_df, tile_size), expected
        )

"""Test that incremental updates touch only changed data and a full refresh resets their state."""

from pathlib import Path

import pytest

from tests.awkward_data import (
    EVENTS,
    RULESET_ERAS,
    make_single_win_tables,
    render_site_page,
    render_standings_row,
)
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_tournament_snapshot,
    collect_rows,
    make_team_rows,
    make_tournament_row,
)
from topcut.ingest.rejects import STANDINGS_REJECTS, TOURNAMENT_REJECTS
from topcut.plans.merges import (
    append_appearances,
    replace_event_results,
    upsert_tournaments,
)
from topcut.ranking.incremental import incremental_ranking
from topcut.sources.warehouse import Warehouse
from topcut.streaming.page_ingest import stream_page_ingest
from topcut.streaming.readings import LIVE_STANDINGS_REJECTS, stream_new_appearances
from topcut.streaming.runner import STATE_STORE_CONFIG

LOWEST, MIDDLE, HIGHEST = 1, 5000, 9000
MIDDLE_PARTITION = "bucket=4"
CATALOG = [(1, "Elm", None, None, None), (2, "Old", None, None, None)]


def collect_scores(ranking):
    return {
        row.species_name: float(row.greatness_metric) for row in collect_rows(ranking)
    }


def add_scraped_batch(source, event_ids, minute, member):
    page = render_site_page([render_standings_row("1", "Ana", "Peru", [member])])
    source.add(
        scraped_tournaments=[
            make_tournament_snapshot(event_id, minute) for event_id in event_ids
        ],
        scraped_standings=[
            (n, make_timestamp(minute), 0, "1", "Ana", "Peru", [member])
            for n in event_ids
        ],
        site_pages=[
            (n + minute, f"{EVENTS}{n}/", make_timestamp(minute), page)
            for n in event_ids
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        replace_event_results,
        append_appearances,
        upsert_tournaments,
        incremental_ranking,
        stream_page_ingest,
        stream_new_appearances,
    ],
)
def test_updating_min_and_max_ids_skips_intermediate_partitions(
    spark, source, target, job
):
    event_ids = [LOWEST, MIDDLE, HIGHEST]
    source.add(
        species=CATALOG,
        ruleset_eras=RULESET_ERAS,
        tournaments=[make_tournament_row(event_id) for event_id in event_ids],
        appearances=[
            row
            for event_id in event_ids
            for row in make_team_rows(event_id, 1, "Ana", ["Old"])
        ],
    )
    if job in (stream_page_ingest, stream_new_appearances):
        add_scraped_batch(source, event_ids, 0, "Old")
    job(spark, source.path, target)

    def get_middle_paths():
        paths = Warehouse(spark, target).paths.values()
        return {
            path
            for table_paths in paths
            for path in table_paths
            if path.endswith(MIDDLE_PARTITION)
        }

    # Corrupt the middle partition's files so that any job that reads them fails.
    paths_before = get_middle_paths()
    release = Warehouse(spark, target).release
    for path in paths_before:
        for file in Path(target, path).glob("*.parquet"):
            file.write_bytes(b"not Parquet")
    add_scraped_batch(source, [LOWEST, HIGHEST], 5, "Elm")
    result = job(spark, source.path, target)
    assert (
        paths_before
        and get_middle_paths() == paths_before
        and Warehouse(spark, target).release == release + 1
    )
    if job is incremental_ranking:
        assert collect_scores(result) == {"Elm": 15.4, "Old": 7.7}


@pytest.fixture
def updated(spark, source, target):
    """Build a source with an old stored result and a newly crawled one, then update the target."""
    source.add(
        species=CATALOG,
        tournaments=[make_tournament_row(1)],
        appearances=make_team_rows(1, 1, "Ana", ["Old"]),
        **make_single_win_tables(),
    )
    assert collect_scores(incremental_ranking(spark, source.path, target)) == {
        "Old": 7.7
    }
    return source


def test_update_rebuilds_from_replaced_tables_and_quarantines_invalid_rows(
    spark, updated, target
):
    updated.add(
        appearances=make_team_rows(1, 2, "Bo", ["Elm"]),
        scraped_tournaments=[make_tournament_snapshot(1, 0, ruleset="Odd")],
        scraped_standings=[(2, make_timestamp(0), 0, "DQ", "Cy", "Peru", ["Elm"])],
    )
    assert collect_scores(incremental_ranking(spark, updated.path, target)) == {
        "Old": 7.7,
        "Elm": 4.4,
    }
    for table, invalid_value in [
        (TOURNAMENT_REJECTS, "Odd"),
        (STANDINGS_REJECTS, "DQ"),
    ]:
        assert_same_rows(
            Warehouse(spark, target).read(table).select("offender"), [(invalid_value,)]
        )


def test_stream_deduplicates_rejects_and_reprocesses_after_refresh(
    spark, source, target
):
    rows = [
        (1, make_timestamp(0), 0, "1", "Ana", "Peru", ["Elm"]),
        (1, make_timestamp(0), 1, "DQ", "Bo", "Peru", ["Elm"]),
    ]

    def run_and_check_output():
        assert_same_rows(
            stream_new_appearances(spark, source.path, target), [(1, 1, "Ana", "Elm")]
        )
        rejects = Warehouse(spark, target).read(LIVE_STANDINGS_REJECTS)
        assert_same_rows(rejects.select("offender"), [("DQ",)])

    for _ in range(2):
        source.add(scraped_standings=rows)
        run_and_check_output()
    Warehouse(spark, target).start_over()
    run_and_check_output()
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONFIG)

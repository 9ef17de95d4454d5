"""Tests for quarantine, strict mode and idempotency in the load and merge jobs."""

from pathlib import Path

import pytest

from tests import brute_force
from tests.awkward_data import (
    RULESET_ERAS,
    SPECIES_ROWS,
)
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_tournament_snapshot,
    collect_rows,
    make_team_rows,
)
from topcut import tables
from topcut.ingest.rejects import (
    STANDINGS_REJECTS,
    TOURNAMENT_REJECTS,
    RejectedInputError,
)
from topcut.plans import loads, merges
from topcut.sources.warehouse import Warehouse


def read_quarantined_rows(spark, target, table):
    return Warehouse(spark, target).read(table).select("event_id", "reason", "offender")


def test_rejected_tournaments_are_quarantined_or_fail_a_strict_load(
    spark, source, target
):
    official = make_tournament_snapshot(1, 0)
    unofficial = make_tournament_snapshot(2, 0, ruleset="")
    source.add(ruleset_eras=RULESET_ERAS, scraped_tournaments=[official, unofficial])
    assert loads.load_tournaments(spark, source.path, target, strict=True).count() == 1

    source.add(
        scraped_tournaments=[make_tournament_snapshot(1, 5, ruleset="new rules")]
    )
    with pytest.raises(RejectedInputError, match="'new rules'"):
        loads.load_tournaments(spark, source.path, target, strict=True)
    assert Warehouse(spark, target).read(tables.TOURNAMENTS).count() == 1

    source.add(
        scraped_tournaments=[
            make_tournament_snapshot(3, 0, size="1,024"),
            make_tournament_snapshot(4, 0, ruleset=None),
        ]
    )
    assert loads.load_tournaments(spark, source.path, target).count() == 0
    assert_same_rows(
        read_quarantined_rows(spark, target, TOURNAMENT_REJECTS),
        [
            (1, "unknown_ruleset", "new rules"),
            (3, "bad_num_players", "1,024"),
            (4, "missing_ruleset", None),
        ],
    )


def test_load_keeps_first_duplicate_and_quarantines_invalid_standings(
    spark, source, target
):
    page_rows = [
        ("1", "Ana", None, ["Elm", "", "Elm"]),
        (" 1", "Ana", "Chile", ["Elm", "Fern"]),
        ("DQ", "Bo", "Peru", ["Elm"]),
        ("3", None, "Peru", ["Elm"]),
        ("4", "Cy", "Peru", []),
    ]
    source.add(
        scraped_standings=[
            (1, make_timestamp(0), n, *row) for n, row in enumerate(page_rows)
        ][::-1]
    )
    assert_same_rows(
        loads.load_appearances(spark, source.path, target),
        [(1, 1, "Ana", None, "Elm"), (1, 1, "Ana", "Chile", "Fern")],
    )
    assert_same_rows(
        read_quarantined_rows(spark, target, STANDINGS_REJECTS),
        [
            (1, "bad_placement", "DQ"),
            (1, "missing_player", "3"),
            (1, "empty_team", "Cy"),
        ],
    )


def test_upsert_is_idempotent(spark, awkward, target):
    first_run = collect_rows(merges.upsert_tournaments(spark, awkward.path, target))
    assert {row.merge_action for row in first_run} == {
        "inserted",
        "updated",
        "unchanged",
    }
    second_run_df = merges.upsert_tournaments(spark, awkward.path, target)
    assert_same_rows(second_run_df, [(*row[:-1], "unchanged") for row in first_run])


def test_replace_results_is_idempotent_after_interruption(
    spark, awkward, target, monkeypatch
):
    original_publish = Warehouse.publish

    def fail_after_initial_publish(warehouse, *staged_tables):
        if warehouse.release:
            raise InterruptedError
        original_publish(warehouse, *staged_tables)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish", fail_after_initial_publish)
        merges.replace_event_results(spark, awkward.path, target)
    assert_same_rows(
        Warehouse(spark, target).read(tables.APPEARANCES), awkward.rows("appearances")
    )
    for _ in range(2):
        replaced_df = merges.replace_event_results(spark, awkward.path, target)
        assert_same_rows(replaced_df, awkward.stated("replace_event_results"))


def test_append_skips_existing_keys_and_is_idempotent(spark, source, target):
    source.add(
        appearances=make_team_rows(1, 1, "Ana", ["Elm"]),
        scraped_standings=[
            (1, make_timestamp(0), 0, "1", "Ana", "Chile", ["Elm", "Fern"])
        ],
    )
    assert_same_rows(
        merges.append_appearances(spark, source.path, target), [(1, 1, 1, 1, 2)]
    )
    assert_same_rows(
        merges.append_appearances(spark, source.path, target), [(1, 2, 0, 2, 2)]
    )
    assert_same_rows(
        Warehouse(spark, target).read(tables.APPEARANCES),
        make_team_rows(1, 1, "Ana", ["Elm"])
        + make_team_rows(1, 1, "Ana", ["Fern"], "Chile"),
    )


def test_catalog_merge_deletes_no_rows_and_is_idempotent(spark, awkward, target):
    existing = {row[0]: row for row in SPECIES_ROWS}
    incoming = {row[0]: row for row in brute_force.parse_catalog(awkward)}

    def get_merge_action(species_id, target_rows):
        if species_id not in incoming or species_id not in target_rows:
            return "inserted" if species_id in incoming else "missing"
        return (
            "unchanged"
            if incoming[species_id] == target_rows[species_id]
            else "updated"
        )

    for target_rows in (existing, existing | incoming):
        expected = [
            (*row, get_merge_action(species_id, target_rows))
            for species_id, row in (existing | incoming).items()
        ]
        assert_same_rows(merges.merge_catalog(spark, awkward.path, target), expected)


def test_page_files_are_imported_byte_for_byte(spark, tmp_path):
    crawl_dir = tmp_path / "crawl ü"
    (crawl_dir / "pages").mkdir(parents=True)
    contents = {1: "\ufeff<p>é😀\r\n\n</p>\n", 2: "", 9: "never listed"}
    for page_id, html in contents.items():
        (crawl_dir / "pages" / f"{page_id}.html").write_bytes(html.encode())
    (crawl_dir / "fetches").write_text(
        "page_id,url,fetched_at\n"
        '1," a,""b""\n",2025-09-01T00:00:00.000001Z\n'
        '2,"",2025-09-01T02:00:00.000000+02:00\n'
        "3,c\\d,2025-09-01T00:00:00.000000Z\n"
    )
    assert_same_rows(
        loads.import_page_files(spark, str(crawl_dir)),
        [
            (1, ' a,"b"\n', make_timestamp(1e-6 / 60), contents[1]),
            (2, "", make_timestamp(0), ""),
            (3, "c\\d", make_timestamp(0), None),
        ],
    )

"""Test that streaming output matches batch output regardless of arrival order or restarts."""

from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import EVENTS, render_site_page, render_standings_row
from tests.brute_force import ParsedSite
from tests.support import Source, assert_same_rows, make_timestamp
from topcut.sources.warehouse import Warehouse
from topcut.streaming.page_changes import stream_page_changes
from topcut.streaming.page_ingest import LIVE_PAGE_REJECTS, stream_page_ingest
from topcut.streaming.runner import TriggerConfig

STREAM_INPUT_TABLES = {
    "stream_page_changes": ["site_pages"],
    "stream_ranking": ["appearances"],
    "stream_upsert_tournaments": ["scraped_tournaments"],
    "stream_new_appearances": ["scraped_standings"],
    "stream_standings_join": ["scraped_standings", "scraped_tournaments"],
    "stream_usage_windows": ["scraped_standings"],
}


@pytest.fixture
def run_with_stops(spark, awkward, source, target, monkeypatch):
    """Feed input in three batches, injecting one failure just before a publish and one after."""
    source.add(
        **{
            name: awkward.rows(name)
            for name in ("tournaments", "species", "ruleset_eras")
        }
    )
    original_publish = Warehouse.publish

    def fail_before_publish(warehouse, *drafts, **metadata):
        raise InterruptedError

    def fail_after_publish(warehouse, *drafts, **metadata):
        original_publish(warehouse, *drafts, **metadata)
        raise InterruptedError

    def run(job, tables):
        for batch_index, failing_publish in enumerate(
            [None, fail_before_publish, fail_after_publish]
        ):
            source.add(**{name: awkward.rows(name)[batch_index::3] for name in tables})
            if failing_publish:
                with monkeypatch.context() as patch:
                    patch.setattr(Warehouse, "publish", failing_publish)
                    with pytest.raises(
                        StreamingQueryException, match="InterruptedError"
                    ):
                        job(spark, source.path, target)
            yield job(spark, source.path, target)

    return run


def test_page_ingest_reflects_latest_pages(run_with_stops, source, tmp_path_factory):
    for result in run_with_stops(stream_page_ingest, ["site_pages"]):
        site = ParsedSite(source)
        standings = [(row[0], make_timestamp(0), *row[1:]) for row in site.standings]
        scraped = Source(tmp_path_factory.mktemp("scraped")).add(
            scraped_standings=standings
        )
        expected = scraped.stated("load_appearances")
        assert_same_rows(
            result, [(*row, site.page_of_event[row.event_id]) for row in expected]
        )


def test_late_page_does_not_overwrite_newer_page_without_results(spark, source, target):
    url = EVENTS + "7/"
    page = render_site_page([render_standings_row("1", "Ana", "Peru", ["Elm"])])
    for fetch in [
        (1, url, make_timestamp(0), page),
        (2, url, make_timestamp(9), "<h1>Gone</h1>"),
        (3, url, make_timestamp(5), page),
    ]:
        source.add(site_pages=[fetch])
    assert (
        stream_page_ingest(
            spark, source.path, target, TriggerConfig(files_per_batch=1)
        ).count()
        == 0
    )
    warehouse = Warehouse(spark, target)
    assert warehouse.release == 4
    assert_same_rows(
        warehouse.read(LIVE_PAGE_REJECTS).select("reason"), [("no_table",)]
    )


def test_page_changes_merge_late_fetches_with_existing_history(spark, source):
    """Cover every five-fetch sequence, one per URL. The third and fourth fetches arrive late."""
    histories = list(product(["a", "b", None], repeat=5))
    for batch_minutes in ([0, 1], [4], [2], [3]):
        source.add(
            site_pages=[
                (10 * n + minute, f"url {n}", make_timestamp(minute), pages[minute])
                for n, pages in enumerate(histories)
                for minute in batch_minutes
            ]
        )
    result = stream_page_changes(
        spark, source.path, pace=TriggerConfig(files_per_batch=1)
    )
    assert_same_rows(result, source.stated("stream_page_changes"))


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "site_pages.parquet").mkdir()
    assert stream_page_changes(spark, str(tmp_path)).collect() == []

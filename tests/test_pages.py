"""Tests that compare the HTML parsing jobs with a direct traversal of each page's DOM tree."""

import pytest

from tests import brute_force
from tests.awkward_data import EVENTS, render_catalog_table
from tests.brute_force import ParsedSite, parse_event_id, tree
from tests.support import assert_same_rows, group_rows_by
from topcut.ingest import pages
from topcut.plans.loads import ingest_catalog
from topcut.quality.crawl import catalog_losses, crawl_gaps, page_rejects
from topcut.tables import APPEARANCES, SPECIES, TOURNAMENTS


@pytest.fixture(params=["awkward", "sample"])
def data(request):
    return request.getfixturevalue(request.param)


def test_table_cells(spark, data):
    expected = [
        (
            page.page_id,
            table_no,
            row_no,
            cell_no,
            cell.text,
            cell.first("span").get("title"),
        )
        + (cell.first("a").get("href"), cell.first("img").get("src"))
        for page in data.rows("site_pages")
        for table_no, table in enumerate(tree(page.html).all("table"))
        for row_no, row in enumerate(table.all("tr"))
        for cell_no, cell in enumerate(row.all("td"))
    ]
    assert_same_rows(pages.html_table_cells(spark, data.path), expected)


def test_element_text(spark, data):
    expected = [
        (page.page_id, root.first("title").text, root.first_of_class("ad").text)
        + (root.first("nav").first("a").text, root.first("body").text)
        for page in data.rows("pages")
        for root in [tree(page.html)]
    ]
    assert_same_rows(pages.html_element_text(spark, data.path), expected)


def test_link_lists(spark, data):
    expected = [
        (
            page.page_id,
            link_no,
            link.get("href"),
            tree(page.html).first("a").get("href"),
        )
        for page in data.rows("pages")
        for link_no, link in enumerate(tree(page.html).all("a"))
    ]
    assert_same_rows(pages.html_link_lists(spark, data.path), expected)


def test_page_rejects(spark, data):
    assert_same_rows(page_rejects(spark, data.path), ParsedSite(data).rejects)


def test_edge_case_pages_cover_every_reject_reason(awkward):
    reasons = {
        "no_table",
        "no_tbody",
        "cell_count",
        "no_flag",
        "bad_link",
        "untitled_member",
    }
    assert {reject[-1] for reject in ParsedSite(awkward).rejects} == reasons


def test_crawl_gaps(spark, data):
    site = ParsedSite(data)
    fetches = group_rows_by(
        data.rows("site_pages"), lambda fetch: parse_event_id(fetch.url)
    )
    passing_ids_by_check = {
        "unlisted": site.listed_ids,
        "never_fetched": fetches,
        "fetch_failed": site.page_of_event,
        "no_standings": {row[0] for row in site.standings},
    }
    expected = []
    for event_id in site.listed_ids | fetches.keys() - {None}:
        fetch_times = [fetch.fetched_at for fetch in fetches.get(event_id, [])]
        if failed_checks := [
            check
            for check, passing_ids in passing_ids_by_check.items()
            if event_id not in passing_ids
        ]:
            url = f"{EVENTS}{event_id}/"
            expected.append(
                (
                    event_id,
                    url,
                    failed_checks[0],
                    len(fetch_times),
                    max(fetch_times, default=None),
                )
            )
    assert {row[2] for row in expected} == set(passing_ids_by_check)
    assert_same_rows(crawl_gaps(spark, data.path), expected)


def test_catalog(spark, data):
    assert_same_rows(ingest_catalog(spark, data.path), brute_force.parse_catalog(data))


def test_species_after_malformed_row_are_reported_unless_listed_elsewhere(
    spark, awkward, source
):
    source.add(catalog_pages=awkward.rows("catalog_pages"))
    assert_same_rows(catalog_losses(spark, source.path), [(152, "Cedar", 1, 1, 5, 4)])
    source.add(
        catalog_pages=[
            (9, "d", render_catalog_table(["#152", "<img src=x>", "Cedar", "Grass"]))
        ]
    )
    assert_same_rows(catalog_losses(spark, source.path), [])

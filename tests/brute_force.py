"""Brute-force reference page parsers, using a tree built with the standard library's HTMLParser."""

import re
from functools import cache
from html.parser import HTMLParser

from tests.awkward_data import EVENTS
from tests.support import Source, make_timestamp

VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    def __init__(self, name=None, attributes=()):
        self.name = name
        self.attributes = {key: value or "" for key, value in attributes}
        self.children = []

    def __bool__(self):
        return self.name is not None

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def all(self, name):
        return [element for element in self.descendants() if element.name == name]

    def first(self, name):
        return next(iter(self.all(name)), Element())

    def first_of_class(self, class_name):
        matches = (
            e
            for e in self.descendants()
            if class_name in (e.get("class") or "").split()
        )
        return next(matches, Element())

    def get(self, attribute):
        return self.attributes.get(attribute)

    @property
    def text(self):
        if self:
            return "".join(c if isinstance(c, str) else c.text for c in self.children)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("")]

    def handle_startendtag(self, tag, attrs):
        self.path[-1].children.append(Element(tag, attrs))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag):
        if depths := [
            depth for depth, element in enumerate(self.path) if element.name == tag
        ]:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].name not in ("script", "style"):
            self.path[-1].children.append(data)


@cache
def tree(html) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


class ParsedSite:
    """Records parsed from the latest non-null fetch of each page in a source."""

    def __init__(self, source: Source):
        self.listed = []
        self.standings = []
        self.rejects = []
        self.rulesets, self.page_of_event = {}, {}
        fetches = sorted(
            source.rows("site_pages"), key=lambda f: (f.fetched_at, f.page_id)
        )
        for page in {f.url: f for f in fetches if f.html is not None}.values():
            if page.url.startswith(EVENTS + "?"):
                self._read(page, "index")
            elif (event_id := parse_event_id(page.url)) is not None:
                self.page_of_event[event_id] = page.page_id
                infobox = tree(page.html).first_of_class("infobox-text")
                self.rulesets[event_id] = infobox.first("a").text
                self._read(page, "event")
        self.listed = [(*row, self.rulesets.get(row[2])) for row in self.listed]
        self.listed_ids = {row[2] for row in self.listed}
        self.listed_standings = [
            row for row in self.standings if row[0] in self.listed_ids
        ]

    def _read(self, page, page_type):
        def reject(row_no, reason):
            self.rejects.append((page.page_id, row_no, page.url, page_type, reason))

        table = tree(page.html).first_of_class("table")
        if not table.first("tbody"):
            reject(-1, "no_tbody" if table else "no_table")
        for row_no, row in enumerate(table.first("tbody").all("tr")):
            cells = row.all("td")
            texts = [cell.text for cell in cells]
            if len(cells) != 5:
                reject(row_no, "cell_count")
            elif (
                country := cells[1 if page_type == "index" else 2]
                .first("span")
                .get("title")
            ) is None:
                reject(row_no, "no_flag")
            elif page_type == "index":
                raw_id = (cells[2].first("a").get("href") or "").split("/")[-1]
                if re.fullmatch("[0-9]{1,18}", raw_id):
                    row_key = (page.page_id, row_no, int(raw_id))
                    self.listed.append((*row_key, texts[0], country, *texts[2:]))
                else:
                    reject(row_no, "bad_link")
            elif None in (
                members := [span.get("title") for span in cells[3].all("span")]
            ):
                reject(row_no, "untitled_member")
            else:
                self.standings.append(
                    (parse_event_id(page.url), row_no, *texts[:2], country, members)
                )


def parse_event_id(url):
    match = re.fullmatch(re.escape(EVENTS) + "([1-9][0-9]{0,17})/", url)
    return match and int(match[1])


def parse_catalog(source: Source) -> list[tuple]:
    species_by_id = {}
    for page in sorted(source.rows("catalog_pages")):
        for table in tree(page.html).all("table"):
            for row in table.all("tr")[1:]:
                cells = row.all("td")
                if (
                    len(cells) < 4
                    or (image_url := cells[1].first("img").get("src")) is None
                ):
                    break
                raw_id = cells[0].text.replace("#", "").strip(" \t\n\r\f\v")
                if not re.fullmatch("[0-9]{1,18}", raw_id):
                    break
                types = [cell.text.replace("\n", "") for cell in cells[3:]] + [None]
                species_by_id.setdefault(
                    int(raw_id), (int(raw_id), cells[2].text, *types[:2], image_url)
                )
    return list(species_by_id.values())


def populate_scraped_source(source: Source, target: Source) -> Source:
    """Populate `target` with records parsed from the source's pages, simulating scraper output."""
    site = ParsedSite(source)
    listing_by_event = {
        row[2]: row for row in sorted(site.listed, key=lambda row: (row[0], -row[1]))
    }
    return target.add(
        scraped_tournaments=[
            (row[2], make_timestamp(0), *row[3:]) for row in listing_by_event.values()
        ],
        scraped_standings=[
            (row[0], make_timestamp(0), *row[1:]) for row in site.listed_standings
        ],
        species=parse_catalog(source),
        ruleset_eras=source.rows("ruleset_eras"),
    )

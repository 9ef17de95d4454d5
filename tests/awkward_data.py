"""Small edge-case tables. All names, pages and defects are synthetic test data."""

import random
from html import escape

from tests.support import make_timestamp, make_team_rows

EVENTS = "https://results.example.com/events/"

SPECIES_ROWS = [
    (1, "Aster", "Grass", "Poison", "1.png"),
    (151, "Birch", "Psychic", None, "151.png"),
    (152, "Cedar", None, "Grass", None),
    (386, "Dahlia", None, None, ""),
    (494, "Elm", "Ghost", "Ghost", "494.png"),
    (495, "Elm", "", "Fire", "495.png"),
    (650, "a%b", "Fire", None, "650.png"),
    (651, "x_y\\", "Fire", None, "651.png"),
    (722, "Tail\n", "Rock", None, "722.png"),
    (810, None, "Rock", None, "810.png"),
    (811, "", "Rock", None, "811.png"),
    (905, "Fern", "Fairy", None, "905.png"),
    (906, "Iron Fern", "Steel", "Fairy", "906.png"),
    (2**40, "🌿 Ñandú", "Grass", None, "big.png"),
]
COMMON_NAMES = [
    "Aster",
    "Birch",
    "Cedar",
    "Elm",
    "Fern",
    "Iron Fern",
    "Alpine Cedar",
    "Dahlia",
]
EDGE_CASE_NAMES = [
    *(
        "Elm Elm",
        "Red Elm Form",
        "Elm-Wash",
        "elm",
        "Elm ",
        " Elm",
        "Elm\xa0X",
        "Aster Birch",
    ),
    *(
        "a%b",
        "axb",
        "x_y\\",
        "Tail\n",
        "Tail",
        "",
        " ",
        "Astr",
        "Birhc",
        "DAHLIAAA",
        "A|B",
        "Ｚ",
    ),
    *("🌿 Ñandú", "Old 🌿 Ñandú", "🌱 ñandu", "Great " * 300 + "Iron Fern"),
]
PLAYERS = [
    *(
        "Ana",
        "ana",
        "Ana ",
        "\tANA\r\n",
        "Zoë",
        "Zoe\u0308",
        "Bo Li",
        "Bo\xa0 Li",
        "",
        " ",
    ),
    *("Cy", "Di", "Ｅｄ", "😀", "O'Neil", "Мария"),
]
COUNTRIES = ["Peru", "Peru", "Chile", "chile", "Åland & Co", "", None]
TITLES = [
    *(
        "World Finals",
        "Underworld Cup",
        "INTERNATIONAL Open",
        "inter-national",
        "Special National",
    ),
    *("Regional", "REGIONAL WORLD Qualifier", "Specialists", "Cup", "", None),
]
DATES = [
    *(
        "07 Mar 19",
        "2019-03-07",
        "29 Feb 20",
        "06 Mar 20",
        "05 Mar 20",
        "31 Dec 21",
        "01 Jan 22",
    ),
    *("15 Feb 22", "2023-12-31", "01 Jan 24", "2025-06-01", "01 Jan 99", "1999-01-01"),
]
INVALID_DATES = [
    *(
        "29 Feb 19",
        "07 MAR 19",
        "7 Mar 19",
        "07 Mar 19\n",
        "2019-3-7",
        "2019-13-01",
        "00 Jan 20",
    ),
    *("0000-01-01", "٠٧ Mar ١٩", "TBA", "", None),
]
ERAS = [
    "gen_4",
    "gen_8",
    "gen_9",
    "gen_9",
    "gen_9",
    "gen_10",
    "gen_4\n",
    "a/b=c",
    "",
    None,
]
PLACEMENTS = [1, 1, 2, 2, 3, 5, 8, 9, 17, 0, -1, 2**31 - 1, -(2**31)]
NUMERIC_STRINGS = [
    *(
        "1",
        "1",
        "2",
        "3",
        "8",
        "9",
        " 1",
        "+2",
        "-1",
        "007\n",
        "2147483647",
        "0" * 30 + "4",
    ),
    *("2147483648", "5.0", "1,024", "1e2", "١", "\xa01", "DQ", "", None),
]
RULESET_ERAS = [("Old Rules", "gen_4"), ("New Rules", "gen_9"), ("A & B", "gen_8")]
RULESETS = [
    *(label for label, _ in RULESET_ERAS * 4),
    "",
    "",
    "new rules",
    "New Rules ",
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    event_ids = [*range(36), -5, 2**62]
    site_pages = _generate_site_pages(rng)
    return {
        "species": SPECIES_ROWS,
        "ruleset_eras": RULESET_ERAS,
        "tournaments": [
            _generate_tournament(rng, event_id, i)
            for i, event_id in enumerate(event_ids[3:] + [77])
        ],
        "appearances": _generate_appearances(rng, event_ids),
        "scraped_tournaments": _generate_scraped_tournaments(rng),
        "scraped_standings": _generate_scraped_standings(rng),
        "site_pages": site_pages,
        "catalog_pages": _make_catalog_pages(),
        "pages": [
            (i, "u", html) for i, html in enumerate([*WEB_PAGES, site_pages[0][3]])
        ],
    }


def _generate_tournament(rng, event_id, index):
    date = (
        INVALID_DATES[index]
        if index < len(INVALID_DATES)
        else DATES[index % len(DATES)]
    )
    size = rng.choice([None, 0, -3, 2, 7, 8, 30, 2**31 - 1])
    winner = rng.choice([*PLAYERS, None])
    country = rng.choice(COUNTRIES)
    title = rng.choice(TITLES)
    return event_id, date, country, title, size, winner, rng.choice(ERAS)


def _generate_members(rng):
    names = COMMON_NAMES if rng.random() < 0.5 else COMMON_NAMES + EDGE_CASE_NAMES
    return rng.sample(names, rng.choice([1, 2, 3, 5, 6, 6, 6, 6, 7, 8]))


def _generate_appearances(rng, event_ids):
    country_by_key = {}
    for event_id in event_ids:
        for _ in range(70 if event_id == 20 else rng.randint(1, 7)):
            placement = rng.choice(PLACEMENTS)
            player = rng.choice(PLAYERS)
            for name in _generate_members(rng):
                country_by_key[event_id, placement, player, name] = rng.choice(
                    COUNTRIES
                )
    rows = [(*key[:3], country, key[3]) for key, country in country_by_key.items()]
    template_rows = [row[1:] for row in rows if row[0] == 21]
    rows += [
        (new_event_id, *row) for new_event_id in (100, 101) for row in template_rows
    ]
    rows += [(102, *row) for row in template_rows[1:]]
    return rows + make_team_rows(103, 1, "Ana", ["Loner"])


def _generate_scraped_tournaments(rng):
    rows = []
    for event_id in range(18, 48):
        versions = [
            (rng.choice(DATES), rng.choice(COUNTRIES), rng.choice(TITLES))
            + (rng.choice(NUMERIC_STRINGS), rng.choice(PLAYERS), rng.choice(RULESETS))
            for _ in range(2)
        ] + [(None,) * 6] * (event_id % 5 == 0)
        n_snapshots = 25 if event_id == 20 else rng.randint(1, 4)
        for minutes in rng.sample(range(0, 1500, 30), n_snapshots):
            rows.append((event_id, make_timestamp(minutes), *rng.choice(versions)))
    return _simulate_delivery(rng, rows)


def _generate_standing(rng):
    members = rng.choice(
        [_generate_members(rng)] * 6 + [None, [], [""], [None, "Elm", "", "Elm", " "]]
    )
    placement = rng.choice(NUMERIC_STRINGS)
    player = rng.choice([*PLAYERS[:5], "", None])
    return placement, player, rng.choice(COUNTRIES), members


def _generate_scraped_standings(rng):
    rows = []
    for event_id in [20, *range(28, 52)]:
        standings = [_generate_standing(rng) for _ in range(9)]
        standings.append((*standings[0][:2], "Elsewhere", standings[0][3]))
        n_snapshots = 12 if event_id == 20 else rng.randint(1, 3)
        for minutes in rng.sample(range(0, 1500, 30), n_snapshots):
            scraped_at = make_timestamp(minutes + rng.choice([0, 0, 1e-6 / 60]))
            snapshot = rng.sample(standings, rng.randint(1, len(standings)))
            rows += [
                (event_id, scraped_at, row_no, *row)
                for row_no, row in enumerate(snapshot)
            ]
    return _simulate_delivery(
        rng, rows + [(22, make_timestamp(5), 0, "DQ", "Ana", "Peru", ["Elm"])]
    )


def _simulate_delivery(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def flag(title):
    return (
        "<span></span>" if title is None else f'<span title="{escape(title)}"></span>'
    )


def render_table_row(*cells):
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def render_index_row(href, title="Cup", size="8", country="Peru", date="01 Mar 20"):
    return render_table_row(
        date, flag(country), f'<a href="{href}">{escape(title)}</a>', size, "Ana"
    )


def render_standings_row(placement, player, country, members):
    return render_table_row(
        placement, escape(player), flag(country), "".join(map(flag, members)), "list"
    )


def render_site_page(rows, ruleset=None):
    links = "" if ruleset is None else f"<a>{escape(ruleset)}</a><a>Map</a>"
    infobox = links and f'<p class="x infobox-text">{links}</p>'
    unrelated_html = '<!-- <i class="table"> --><table class="data-table"><tbody><tr><td>Day 1</table>'
    return f'<body>{infobox}{unrelated_html}<table class="wide table"><tbody>{"".join(rows)}</tbody></table>'


def _maybe_corrupt_html(rng, html):
    nested_table = "<td><table><tbody><tr><td>inner</td></tr></tbody></table>"
    return rng.choice(
        [html] * 8
        + [
            None,
            "",
            "<h1>Not found</h1>",
            html.replace("<tbody>", ""),
            html[: html.rfind("<td>")],
            html.replace("<td>", "<TD align=left>").replace("</tr>", "</i></TR>"),
            html.replace("<td>list", nested_table, 1),
            html.replace("</td></tr>", "", 1),
        ]
    )


def _generate_site_pages(rng):
    def generate_index_row(event_id):
        edge_case_links = [f"x/00{event_id}", f"/{event_id}/", "/" + "9" * 19]
        href = rng.choice([f"/{event_id}"] * 8 + edge_case_links)
        title = rng.choice(TITLES) or ""
        size = rng.choice(NUMERIC_STRINGS[:14])
        return render_index_row(href, title, size, rng.choice(COUNTRIES))

    def generate_standings_row():
        placement, player, country, members = _generate_standing(rng)
        return render_standings_row(
            placement or "", player or "", country, members or []
        )

    fetches = []
    for i in range(14):
        html = render_site_page(
            generate_index_row(event_id) for event_id in rng.choices(range(32), k=12)
        )
        fetches.append(
            (f"{EVENTS}?page={i}" if i < 6 else f"{EVENTS}?show=latest", html)
        )
    urls = [f"{EVENTS}{event_id}/" for event_id in [0, *range(4, 36)]]
    urls += [
        f"{EVENTS}07/",
        f"{EVENTS}7",
        f"{EVENTS}7/\n",
        f"{EVENTS}7/teams/",
        EVENTS,
        "",
    ]
    for url in urls:
        versions = [
            render_site_page(
                [generate_standings_row() for _ in range(6)], rng.choice(RULESETS)
            )
            for _ in range(2)
        ]
        fetches += [(url, rng.choice(versions)) for _ in range(rng.randint(1, 4))]
    fetches = [(url, _maybe_corrupt_html(rng, html)) for url, html in fetches] + [
        (f"{EVENTS}3/", None)
    ]
    fetches.append(
        (
            f"{EVENTS}?page=all",
            render_site_page([render_index_row("/2"), render_index_row("/3")]),
        )
    )
    rng.shuffle(fetches)
    return [
        (i, url, make_timestamp(rng.randrange(4)), html)
        for i, (url, html) in enumerate(fetches)
    ]


def render_catalog_table(*rows):
    return (
        "<table><tr><th>No.</th></tr>"
        + "".join(render_table_row(*row) for row in rows)
        + "</table>"
    )


def make_single_win_tables() -> dict[str, list[tuple]]:
    """Return the pages for one tournament won with Elm, plus the reference data to load them."""
    page = render_site_page(
        [render_standings_row("1", "Ana", "Peru", ["Elm"])], "New Rules"
    )
    return {
        "ruleset_eras": RULESET_ERAS,
        "catalog_pages": [
            (1, "c", render_catalog_table(["#1", "<img src=x>", "Elm", "Ice"]))
        ],
        "site_pages": [
            (
                1,
                EVENTS + "?",
                make_timestamp(0),
                render_site_page([render_index_row("/7")]),
            ),
            (2, EVENTS + "7/", make_timestamp(0), page),
        ],
    }


def _make_catalog_pages():
    image = '<a><img alt="" src="1.png"></a>'
    first_page = render_catalog_table(["A to Z"]) + render_catalog_table(
        ["#0001", image, "Aster", "Grass\n", "Poi\nson"],
        [" ##151\n", "<img src>", "Birch", "Psychic"],
        ["#905", image, "Fern", "Fairy", "", "extra"],
        ["#????", image, "Unknown", "None"],
        ["#152", image, "Cedar", "Grass"],
    )
    nested_table = render_catalog_table(
        ["#494", image, "Elm", "Ghost"], ["#906", image, "Iron Fern\n", "Steel"]
    )
    second_page = (
        f"<table><tr><td>{nested_table}</td></tr></table>"
        + render_catalog_table(
            ["#1", image, "Later Aster", "Fire"], ["#1200", image, "Elm", "Ice"]
        )
        + render_catalog_table(["#7", '<img><img src="x">', "No Picture", "Ice"])
        + render_catalog_table(["#8", image, "Three Cells"])
        + render_catalog_table(["#" + "1" * 19, image, "Long Id", "Ice"])
    )
    return [
        (2, "b", second_page),
        (1, "a", first_page),
        (3, "a", first_page),
        (4, "c", None),
    ]


WEB_PAGES = [
    None,
    "",
    "just text, 1 < 2 &amp; more",
    "<TITLE></TITLE><body><div class='AD bad'>no</div><p class='x\tad'>yes<br>&eacute;<b>!",
    "<nav></nav><nav><a href=/second>second</a></nav><a>bare</a><a href>empty</a>",
    "<body><a name=x>one</a><a href='1' HREF=\" 2&amp;3 \">two<a href='>'/>three</body>after",
    "<body>a<script>'<a href=no>'</script>b<!-- <a href=no> -->c<style>p{}</STYLE>d</p></body>",
]

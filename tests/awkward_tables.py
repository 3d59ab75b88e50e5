"""A small set of input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed XML, HTML and JSON.
"""

import json
import random
from datetime import date, datetime, timedelta
from itertools import product
from xml.sax.saxutils import escape, quoteattr

from corpusflow import schemas
from corpusflow.functions.periods import INTERVALS, PERIODS

RNG = random.Random(7)
DUMP_DATES = [date(2025, month, 1) for month in (1, 2, 3)]
NOON = datetime(2025, 3, 31, 12)
MAX_INT = 2**31 - 1

WORDS = "river stone cloud forest ember ΟΔΟΣ İstanbul naïve 東京 𠮟 x_y 42 ½".split()


def prose(num_sentences: int) -> str:
    return " ".join(
        " ".join(RNG.choices(WORDS, k=9)) + "." for _ in range(num_sentences)
    )


TEXTS = [
    None,
    "",
    " \n\t\u00a0\u3000\u0085",
    "{{only|{{a template}}}}",
    "?! ...",
    "null",
    'quote " backslash \\ slash / \u2028 tree 🌲 zero\u200bwidth &amp;lt;',
    "a {{open [[Link|label]] <!-- {{ --> b {{closed|{{{p|}}}}} [[never closed",
    "== Head ==\n* one\n#: two\n{| x\n|+ cap\n! a !! b\n|-\n| c || d\n|}\n[[File:x|[[y]]]] end",
    "x<ref name=a/>y<ref>note</ref>z [https://a.example b c] [http://d.example] <b>'''e'''</b>",
    "w" * 2500,
    prose(60),
    prose(25) + "\n\n" + prose(30),
]


def make_article(page_id, revision_id, text, title="Title"):
    is_anonymous = page_id % 3 == 0
    return {
        "page_id": page_id,
        "title": title,
        "revision_id": revision_id,
        "timestamp": (
            None if page_id % 4 == 0 else f"2024-03-10 02:{page_id % 60:02d}:00"
        ),
        "contributor_id": None if is_anonymous else 2**62,
        "contributor_name": ["Bot", "bot", "", None][page_id % 4],
        "text": text,
        "text_length": None if text is None or page_id == 5 else len(text),
        "comment": None if is_anonymous else "",
    }


def make_snapshots():
    histories = list(product(["absent", None, 1, 2], repeat=len(DUMP_DATES)))
    for page_id, revision_ids in enumerate(histories):
        for dump_index, (dump_date, revision_id) in enumerate(
            zip(DUMP_DATES, revision_ids)
        ):
            if revision_id != "absent":
                text = TEXTS[(page_id + dump_index) % len(TEXTS)]
                row = {
                    **make_article(page_id, revision_id, text, f"00{dump_index}"),
                    "dump_date": dump_date,
                }
                yield from [row] * (1 + page_id % 2)
    yield {
        **make_article(-1, 1, "control \x1c\x1f\x0b and\r\nreturn\r"),
        "dump_date": DUMP_DATES[-1],
    }


def make_changes():
    change_types = ["insert", "update_preimage", "update_postimage", "delete"]
    for page_id, version, change_type in product(
        range(24), [0, 3, 12, 13, 25_000, 2**40], change_types
    ):
        if RNG.random() < 0.3:
            row = make_article(
                page_id, RNG.choice([None, 1, 2]), RNG.choice(TEXTS), f"v{version}"
            )
            commit = {
                "_commit_version": version,
                "_commit_timestamp": datetime(2024, 3, 10, 2, 30),
            }
            yield from [{**row, "_change_type": change_type, **commit}] * RNG.choice(
                [1, 1, 3]
            )


def revision(
    number, text="words", time="2024-03-10T02:30:00Z", by="<ip>192.0.2.1</ip>"
):
    timestamp_xml = f"<timestamp>{time}</timestamp>" if time else ""
    text_xml = (
        '<text deleted="deleted"/>'
        if text is None
        else f'<text bytes="1">{escape(text)}</text>'
    )
    return f"<revision><id>{number}</id>{timestamp_xml}<contributor>{by}</contributor>{text_xml}</revision>"


def make_page_xml(page_id, title, *revisions, ns=0, to=None):
    redirect = "" if to is None else f"<redirect title={quoteattr(to)}/>"
    header = f"<title>{escape(title)}</title><ns>{ns}</ns><id>{page_id}</id>{redirect}"
    return f"<page>\n{header}{''.join(revisions)}\n</page>"


def make_dump_file(*pages):
    header = (
        '<mediawiki version="0.11">\n<siteinfo><sitename>Test</sitename></siteinfo>'
    )
    return "\n  ".join([header, *pages, "</mediawiki>\n"]).encode()


def make_dump_records():
    registered_user = "<username>007</username><id>9</id>"
    initial_pages = [
        make_page_xml(n, f"Text {n}", revision(n, text)) for n, text in enumerate(TEXTS)
    ]
    initial_pages += [
        make_page_xml(
            20,
            "007",
            revision(2, by=registered_user),
            revision(1, None, "2025-01-01T00:00:00Z"),
        ),
        make_page_xml(
            21, "Ties", *map(revision, [5, 6, 6], "abc"), revision(9, "d", time="")
        ),
        make_page_xml(22, "Twice", revision(2, "newer")),
        make_page_xml(22, "Twice", revision(1, "older")),
        make_page_xml(23, "Bare"),
        make_page_xml(24, "Talk", revision(1), ns=1),
        make_page_xml(25, "Talk redirect", ns=1, to="Bare"),
        make_page_xml(26, 'A & "B"', revision(1, by=""), ns=" 0 "),
        make_page_xml(30, "Self", to="Self"),
        make_page_xml(31, "Into loop", to="Ring 0"),
        make_page_xml(32, "Dangling", to="Talk"),
        make_page_xml(34, "🌲 𠮟 🌲", to="🌲 𠮟"),
        make_page_xml(35, "🌲 𠮟"),
        make_page_xml(33, "Escaped", to='A & "B"'),
        *(
            make_page_xml(40 + n, f"Ring {n}", to=f"Ring {(n + 1) % 3}")
            for n in range(3)
        ),
        *(
            make_page_xml(50 + n, f"Hop {n}", to=f"Hop {n - 1}" if n else "Bare")
            for n in range(9)
        ),
        make_page_xml(60, "No end tag", revision(1)).removesuffix("</page>"),
        make_page_xml(61, "After the cut", revision(1)),
        make_page_xml(62, "Cut in text", revision(1)).replace("</text></revision>", ""),
        make_page_xml(63, "Bad entity", revision(1)).replace("words", "&nbsp;"),
        make_page_xml(64, "Trailing", revision(1)) + "junk",
    ]
    updated_pages = [
        make_page_xml(11, "Renamed only", revision(11, "unseen text")),
        make_page_xml(12, "Shortened", revision(3, "short")),
        make_page_xml(20, "007", to="Twice"),
        make_page_xml(70, "New", revision(1, prose(30))),
    ]
    dump_dates = [date(2024, 11, 1), date(2024, 12, 1), *DUMP_DATES[:2]]
    dumps = zip(
        dump_dates,
        [
            [make_page_xml(11, "Emptied later", revision(11))],
            ["<page><title>"],
            initial_pages,
            updated_pages,
        ],
    )
    records = [(dump_date, xml) for dump_date, pages in dumps for xml in pages]
    return [
        (record_id, dump_date, xml)
        for record_id, (dump_date, xml) in enumerate(records)
    ]


HTML_PAGES = [
    "",
    "no tags, 1 < 2 > 0 river",
    "<TITLE> A &amp;\n B </TITLE><P>river<B>bank</B><br/>stone<span class=x>s</span><abbr>x</abbr>",
    "<head><title></title></head><header>top</header><article>cloud<article>in</article>out",
    "<article>never closed <p>ember</p>",
    "<article></article><p>outside river</p>",
    "<!-- <script> --><p>kept</p><script>'<!--</p><img src=\"no\">'</script>"
    "after<style>a>b{}</style>",
    "<h2 id=x>Head <a href='/a?x=1&amp;y=2'>link <i>it</i></a></h2><ul><li>one<li> <li><p>two</ul>",
    '<p><a href="1">unclosed <a name=n>plain</a> <a data-href="no" HREF = "2"></a> '
    '<a href="3">x<p></a>',
    "<p>&amp;lt; &#x1F332; &#8212; &#146; &apos; &check; &bogus; a&#10;b &nbsp;</p>"
    "<h7>no</h7><h1>&nbsp;",
    """<img data-src="lazy"><IMG alt='say src="x"' SRC="a&amp;b"><img src=""><img src='c'/>"""
    """<link rel="touch-icon" href="t"><LINK HREF='i.png' REL="shortcut ICON">"""
    """<link rel="icon" href="j">""",
    '<p title="<b>">odd</p><<b>p>left',
    f"<article><p>{prose(40)}</p><p>{prose(50)}</p></article><footer>forest</footer>",
    f'<img src="data:{"A" * 50_000}"><p>{"<b>x</b> " * 5000}</p>',
    *[f"<article>{prose(8)}</article>"] * 3,
]


def make_fetches():
    rows = [
        (f"https://site.example/{n}", NOON, html) for n, html in enumerate(HTML_PAGES)
    ]
    rows += [
        ("https://site.example/2", NOON + timedelta(days=1), None),
        ("https://site.example/3", NOON - timedelta(days=1), "<p>outdated river</p>"),
        ("https://site.example/tie", NOON, "first"),
        ("https://site.example/tie", NOON, "second stone"),
        ("https://site.example/failed", NOON, None),
    ]
    topics = ["news", "finance", None, "general"]
    return [
        (n, url, fetched_at, topics[n % 4], html)
        for n, (url, fetched_at, html) in enumerate(rows)
    ]


COMPANIES = [
    (f"{n:04d}", f"Shell {n % 7} LTD", "active", None, "1 Road") for n in range(130)
]
COMPANIES += [
    ("7", "Café  & café-bar ltd.", None, "2001-01-01", None),
    ('Q"\\', "CAFE LTD LTD", "dissolved", None, 'a "b"\n'),
    ("", "?!", None, None, None),
]


def make_officers():
    appointments = [(n, f"{n + offset:04d}") for n in range(40) for offset in (0, 1)]
    appointments += [(900, f"{n:04d}") for n in range(60, 100)] + [
        (None, "0100"),
        (None, "0101"),
    ]
    appointments += [(901, "0102"), (901, "ghost"), (902, "ghost"), (902, "0103")]
    rows = [
        (company_number, officer_id, "Name", None, date(2020, 1, 1), None)
        for officer_id, company_number in appointments
    ]
    for n in range(300):
        appointed_on = None if n % 9 == 0 else date(2020, 1, 1 + n % 5)
        rows.append(("7", 900, "Many", "director", appointed_on, date(2019, 1, 1)))
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::7]


def make_filings():
    company_numbers = ["7"] * 275 + ["0001"] * 25 + ["ghost"] * 26
    filing_dates = [None, date(2021, 5, 1), date(2020, 2, 29)]
    filing_types = [None, "AA"]
    rows = [
        (n - 99, number, filing_dates[n % 3], filing_types[n % 2], "")
        for n, number in enumerate(company_numbers)
    ]
    return [*rows, *rows[::5], (1000, "0002", None, "CS", None)]


def ticks():
    latest_ts = datetime(2024, 3, 31, 2, 30, 15, 500)
    boundaries = [
        latest_ts - timedelta(days=days)
        for days in (1, 5, 21, 31, 91, 183, 366, 731, 1827, 3653)
    ]
    boundaries += [
        datetime(2024, 1, 1),
        datetime(1970, 1, 1),
        datetime(2023, 11, 5, 1, 30),
    ]
    timestamps = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0, 0, 1)
    ]
    trades = [
        ("EDGE", ts, RNG.uniform(1, 9), RNG.choice([None, 2**33])) for ts in timestamps
    ]
    trades += [
        ("EDGE", latest_ts, 5.0, 1),
        ("EDGE", latest_ts + timedelta(days=9), None, 1),
    ]
    trades += [("ZERO", NOON, 0.0, None), ("ZERO", NOON + timedelta(days=2), -1.0, 0)]
    trades += [("NULLS", NOON, None, 5), ('Q"\\', NOON, 1e-7, 1)]
    RNG.shuffle(trades)
    rows_with_ids = [(n, *trade) for n, trade in enumerate(trades)]
    return rows_with_ids + rows_with_ids[::3]


def facts():
    year_ends = [date(year, 12, 31) for year in (2019, 2022, 2023, 2024)]
    rows = [
        ("EDGE", "income", day, "Total Revenue", n * 5.0)
        for n, day in enumerate(year_ends)
    ]
    rows += [
        ("EDGE", "income", year_ends[0], "Net Income", 1.0),
        ("EDGE", "income", year_ends[1], "Net Income", 2.0),
        ("EDGE", "income", year_ends[1], "Net Income", None),
        ("EDGE", "income", year_ends[2], 'net "income"', -3.0),
        ("EDGE", "balance", date(2023, 6, 30), None, 4.0),
        ("ZERO", "cashflow", year_ends[0], "Total Revenue", 1e21),
        ("NULLS", "dividend", year_ends[0], None, 1.0),
        ("NULLS", "dividend", year_ends[0], None, None),
        ("ZERO", "dividend", date(2025, 4, 1), None, 0.5),
    ]
    dividends = {
        date(1960, 1, 1): 0.1,
        date(2023, 4, 1): 0.2,
        date(2023, 4, 2): 0.3,
        year_ends[2]: 99.0,
    }
    dividends |= {
        date(2024, 3, 30): 0.4,
        date(2024, 3, 31): -1.0,
        date(2030, 1, 1): 0.5,
        year_ends[0]: 0.0,
    }
    rows += [
        ("EDGE", "dividend", day, None, amount) for day, amount in dividends.items()
    ]
    ratings = [
        ("A", "sell"),
        ("A", " STRONG_BUY "),
        ("B", "buy"),
        ("B", None),
        (None, "hold"),
    ]
    rows += [
        ("EDGE", "rating", year_ends[0], None, None, *rating) for rating in ratings
    ]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::2]


def make_responses():
    valid_quote = {
        "shortName": "café LTD",
        "sector": "S",
        "marketCap": 2**53 + 1,
        "regularMarketPrice": 5,
    }
    wrong_types = {
        "regularMarketPrice": 1.5,
        "trailingPE": "Infinity",
        "marketCap": "12",
    }
    wrong_types |= {
        "currentPrice": {"raw": 1},
        "dividendYield": True,
        "listing": {"sector": "no"},
    }
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        "[]",
        '[{"regularMarketPrice": 1}]',
        '{"sector": "cut", ',
    ]
    invalid_bodies += ['{"sector": "x"} tail', '{"a": 1}}', '{"a": 1},{}']
    invalid_bodies += ["{'sector': 'x'}", '{"a": "\\x"}']
    invalid_bodies += [
        '{"error": "HTTP 401", "message": "{"a":1}"}',
        '{"sector": "line\nbreak"}',
    ]
    quotes = [
        ("EDGE", json.dumps(valid_quote)),
        ("EDGE", json.dumps({**valid_quote, "error": "late failure"})),
    ]
    quotes += [("EDGE", body) for body in invalid_bodies]
    quotes += [
        ("ZERO", json.dumps(wrong_types, indent=1)),
        ("NULLS", json.dumps(valid_quote)),
        (
            "NULLS",
            '{"regularMarketPrice": "5", "error": null, "shortName": "ltd", "SECTOR": "x"}',
        ),
        ("EMPTY", "{}"),
        ('Q"\\', json.dumps({**valid_quote, "shortName": "?!"})),
    ]
    items = [{"company_number": "007", "title": "é\n"}, {}, None, 5, [], {"Title": "x"}]
    search_results = [
        {"items": items, "total_results": 9},
        {"items": [], "total_results": 0},
        {"error": ""},
    ]
    search_results += [
        {"items": None, "total_results": 3},
        {"items": items[:1] * 2, "total_results": "2"},
    ]
    rows = [("quote", *quote) for quote in quotes]
    rows += [
        ("company_search", "q", body)
        for body in [*map(json.dumps, search_results), *invalid_bodies]
    ]
    return [
        (n, kind, subject, NOON, body) for n, (kind, subject, body) in enumerate(rows)
    ]


def make_tool_requests(tool, **choices):
    """Build one request for each combination of argument values in ``choices``."""
    return [
        {"tool": tool, **dict(zip(choices, values))}
        for values in product(*choices.values())
    ]


def assign_request_ids(requests, **extra_fields):
    with_duplicates = requests + requests[::9]
    return [
        {**request, "request_id": n, **extra_fields}
        for n, request in enumerate(with_duplicates)
    ]


PAGING_CHOICES = {
    "items_per_page": [None, -1, 0, 3, MAX_INT],
    "start_index": [None, -2, 127, 300, MAX_INT],
}
QUERIES = [None, "", '"?!" \\', "river", " RIVER\triver "]
QUERIES += ["stone, οδος İstanbul", "nowhere", "x 42"]


def lookup_requests():
    company_numbers = [
        "7",
        "0001",
        "0002",
        "0129",
        "1",
        "7 ",
        "ghost",
        'Q"\\',
        'x"',
        "",
    ]
    symbols = ["EDGE", "edge", "ZERO", "NULLS", "EMPTY", 'Q"\\', "100%s"]
    urls = sorted({url for _, url, *_ in make_fetches()} | {'"missing"'})
    requests = make_tool_requests("get_company_profile", subject=company_numbers)
    requests += make_tool_requests(
        "get_company_officers", subject=company_numbers, **PAGING_CHOICES
    )
    requests += make_tool_requests(
        "get_filing_history", subject=company_numbers, **PAGING_CHOICES
    )
    for tool in ("get_stock_info", "get_recommendations", "get_dividends"):
        requests += make_tool_requests(tool, subject=symbols)
    history_options = {
        "period": [*PERIODS, "2wk", None],
        "interval_val": [*INTERVALS, "1D", None],
    }
    requests += make_tool_requests(
        "get_stock_history", subject=["EDGE"], **history_options
    )
    requests += make_tool_requests(
        "get_stock_history", subject=symbols, period=["max"], interval_val=["1d"]
    )
    statement_types = ["income", "balance", "cashflow", "Income", "rating", None]
    requests += make_tool_requests(
        "get_financials", subject=symbols, statement_type=statement_types
    )
    format_options = {"extract_depth": [None, "advanced"], "format": ["text", "other"]}
    media_options = {
        "include_images": [True],
        "include_favicon": [True],
        "timeout": ["5"],
    }
    requests += make_tool_requests(
        "extract",
        subject=urls,
        query=[None, "river stone"],
        **format_options,
        **media_options,
    )
    limits = {"chunks_per_source": [None, -1, 0, MAX_INT]}
    requests += make_tool_requests(
        "extract", subject=["https://site.example/12"], query=QUERIES, **limits
    )
    return assign_request_ids(requests, requested_at=NOON)


def search_requests():
    company_names = [
        None,
        "?!",
        "ltd",
        "LTD ltd. shell",
        "CAFÉ",
        "cafe",
        "shell café",
        "shell nowhere",
    ]
    requests = make_tool_requests("similarity_search", search_query=QUERIES)
    requests += make_tool_requests(
        "search_companies", search_query=company_names, **PAGING_CHOICES
    )
    depths = {"search_depth": [None, "advanced"]}
    flags = ["answer", "raw_content", "images", "image_descriptions", "favicon"]
    flag_options = {f"include_{flag}": [True] for flag in flags} | {
        "auto_parameters": [True]
    }
    requests += make_tool_requests(
        "search",
        search_query=QUERIES,
        topic=[None, "news", "x"],
        **depths,
        **flag_options,
    )
    limits = {"max_results": [-1, 0, 2, MAX_INT], "chunks_per_source": [0, 1, MAX_INT]}
    return assign_request_ids(
        requests
        + make_tool_requests("search", search_query=["river"], **depths, **limits)
    )


def make_embeddings():
    vectors = [[RNG.gauss(0, 1) for _ in range(4)] for _ in range(60)]
    vectors += [[1.0, 2.0, 0.0, 0.0]] * 9 + [[4.0, 8.0, 0.0, 0.0], [0.0] * 4, [0.0] * 4]
    vectors += [[1.0], [1.0, 0.0], [-1.0, 0.0], [0.0, 0.0]]
    vectors += [None, [], [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    RNG.shuffle(vectors)
    return list(enumerate(vectors))


EDGE_CASE_TABLES = {
    "dump_pages": (schemas.DUMP_RECORD, make_dump_records()),
    "article_snapshots": (schemas.ARTICLE_SNAPSHOT, list(make_snapshots())),
    "article_changes": (schemas.ARTICLE_CHANGE, list(make_changes())),
    "web_pages": (schemas.WEB_FETCH, make_fetches()),
    "companies": (schemas.COMPANY, COMPANIES),
    "officers": (schemas.OFFICER, make_officers()),
    "filings": (schemas.FILING, make_filings()),
    "price_ticks": (schemas.PRICE_TICK, ticks()),
    "symbol_facts": (schemas.SYMBOL_FACT, facts()),
    "api_responses": (schemas.API_RESPONSE, make_responses()),
    "lookup_requests": (schemas.LOOKUP_REQUEST, lookup_requests()),
    "search_requests": (schemas.SEARCH_REQUEST, search_requests()),
    "documents": ("doc_id bigint, text string", list(enumerate(TEXTS))),
    "embeddings": ("vec_id bigint, embedding array<float>", make_embeddings()),
}

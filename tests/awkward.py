"""Generate a small landing dataset dominated by ties, duplicates, nulls and boundary values.

All data is synthetic, including the corrupted payloads and files.
"""

import json
import math
import random
from datetime import date, timedelta

from tests import rows
from tests.rows import at

TICKERS = ["AAA", "BB", "C", "GO", "D.X", "É", "EEEEEE", "FFF ", "ZZZ"]
WATCHLIST_TICKERS = [
    "bb",
    "AAA",
    None,
    "c",
    "Go",
    "d.x",
    "é",
    "aaa",
    "EEEEEE",
    "FFF ",
    "NONE",
    "",
    "Aaa",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
BLANKS = [None, "", " ", "\xa0\x1f"]
DATE_STRINGS = [
    *(
        "2025-06-03T09:05:00",
        "2025-06-03T09:05:00.5Z",
        "2025-06-03T23:59:59.999999-18:00",
    ),
    *("2025-06-03T09:05:00+18:01", "2025-06-03T09:05:00+05:60", "2025-02-29T00:00:00"),
    *(
        "2025-06-03T24:00:00",
        "2025-06-03T09:05:60",
        "2025-06-03T09:05:00.1234567",
        "2025-06-03",
    ),
    *(
        "2025-03-09T02:30:00",
        "2025-06-03T09:05:00-00:30",
        "2025-06-03T09:05:00Z\n",
        "",
        "soon",
    ),
    *(
        "Tue, 03 Jun 2025 09:05:00 -0430",
        "Mon, 3 Jun 2025 09:05:00 GMT",
        "0000-01-01T00:00:00",
    ),
    *(
        "Tue, 31 Jun 2025 09:05:00 GMT",
        "Tue, 03 jun 2025 09:05:00 GMT",
        " 2025-06-03T09:05:00",
    ),
    *(
        "Tue, 03 Jun 2025 09:05:00 +1900",
        "Tue, 03 Jun 2025 09:05:00 UTC",
        "2025-05-04T00:00:00",
    ),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    extra_feeds = [
        dict(
            feed_id=3,
            feed_kind=0,
            feed_name="By Symbol",
            url_template="{ticker}/$1/{ticker}",
        ),
        dict(feed_id=4, feed_kind=1, feed_name="", url_template="{ticker}"),
        dict(feed_id=5, feed_kind=2, feed_name="Retired", url_template=""),
    ]
    return {
        "watchlist": rows.watchlist(*WATCHLIST_TICKERS),
        "feeds": rows.FEEDS + extra_feeds,
        "quote_payloads": _with_duplicates(
            rng, [_random_payload(rng, n) for n in range(150)]
        ),
        "price_bars": _with_duplicates(
            rng, [bar for n in range(0, 150, 3) for bar in _random_bars(rng, n)]
        ),
        "feed_entries": _with_duplicates(
            rng, [entry for n in range(60) for entry in _random_entries(rng, n)]
        ),
        "article_pages": [_random_page(rng, n) for n in range(80)],
        "filing_files": [_random_file(rng, n) for n in range(300)],
        "stored_stocks": [
            _random_stock(rng, ticker)
            for ticker in [*TICKERS[1:], *map("s{}".format, range(40))]
        ],
        "stored_news": [_random_article(rng, n) for n in range(0, 360, 3)],
        "stored_filings": [_random_filing(rng, n) for n in range(0, 300, 5)],
    }


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    return rng.sample(records + records[::5], len(records) + len(records[::5]))


def _random_time(rng: random.Random):
    return at(rng.randint(2, 5), rng.choice([0, 0, 1, 6, 12, 12.00001, 23.5]))


def _random_number(rng: random.Random, edge_case_rate: float = 0.2) -> float | None:
    return rng.choice(
        EDGE_CASE_NUMBERS if rng.random() < edge_case_rate else [9.5, 10.0, 10.5, 21.0]
    )


def _random_url(rng: random.Random) -> str:
    return f"u{rng.randrange(50)}"


def _random_payload(rng: random.Random, fetch_id: int) -> dict:
    edge_case_values = [
        None,
        "",
        0,
        0.0,
        "0",
        "1.5",
        "Infinity",
        "N/A",
        " 1",
        False,
        [],
        {"raw": 1},
        12.5,
    ]
    values_by_field = {
        "symbol": [None],
        "shortName": ["Short", "", " "],
        "longName": ["Long", ""],
        "sector": ["Mining"],
        "currentPrice": [100, 105, 95.0, 101, 0],
        "previousClose": [99.5, 0],
        "trailingPE": [1e21, "Infinity", "-.5"],
        "recommendationKey": ["buy", None],
        "numberOfAnalystOpinions": [12, 12.0, "12"],
        "companyOfficers": [
            [
                {"name": "Kim", "title": "Chair", "totalPay": 5},
                {"name": "Kim"},
                3,
                None,
            ],
            [
                {"name": ""},
                {"name": 1},
                {"name": "Lee", "totalPay": "5"},
                {"name": " ", "title": ""},
            ],
        ],
    }
    json_fields = [
        f'"{key}": {json.dumps(rng.choice(edge_case_values if rng.random() < 0.08 else candidates))}'
        for key, candidates in list(values_by_field.items()) * rng.choice([1, 1, 2])
        if rng.random() < 0.7
    ]
    payload = "{" + ", ".join(json_fields) + "}"
    malformed_payloads = [
        None,
        "",
        "null",
        f"[{payload}]",
        payload[:-1],
        f"{payload} x",
        payload * 2,
        f"{payload},{payload}",
    ]
    payload = rng.choice(malformed_payloads) if rng.random() < 0.15 else payload
    return rows.payload(
        fetch_id, TICKERS[fetch_id // 3 % len(TICKERS)], payload, _random_time(rng)
    )


def _random_bars(rng: random.Random, fetch_id: int) -> list[dict]:
    recent_dates = [
        date(2025, 6, 7) - timedelta(n)
        for n in [*range(20), *range(32, 40), *range(58, 70)]
    ]
    prior_year_dates = [date(2024, 6, 1) + timedelta(n) for n in range(9)]
    days = rng.sample(
        recent_dates
        + prior_year_dates
        + ["2025-02-30", "NaT", "2025-3-04", "2025-03-4"],
        18,
    )
    bar_times = [f"{day} 00:00:00+09:00" for day in days] + [
        f"{days[0]} 15:59:00+09:00"
    ]
    ticker = TICKERS[fetch_id // 3 % len(TICKERS)]
    fetched_at = _random_time(rng)
    volumes = [7.9, 100.0] * 12 + [-7.9, 2.0**63, 1e30, *EDGE_CASE_NUMBERS]
    return [
        rows.bar(
            fetch_id,
            ticker,
            "",
            _random_number(rng, 0.1),
            bar_time=bar_time,
            fetched_at=fetched_at,
        )
        | dict(volume=rng.choice(volumes), low_price=_random_number(rng))
        | dict(
            dividends=_random_number(rng, 0.95), stock_splits=_random_number(rng, 0.95)
        )
        for bar_time in bar_times
    ]


def _random_entries(rng: random.Random, fetch_id: int) -> list[dict]:
    titles = [
        " AAA and BB's Q1 ",
        "GO C2 aaa",
        "ÉAAA D.X EEEEEE",
        "AAAB",
        "BB BB\x85",
        *BLANKS[::3],
    ]
    request_fields = dict(
        feed_id=rng.randint(1, 6),
        feed_ticker=rng.choice([*TICKERS, None, "aaa"]),
        fetched_at=_random_time(rng),
    )
    return [
        rows.entry(fetch_id, position, None, rng.choice(titles))
        | request_fields
        | dict(link=rng.choice([_random_url(rng)] * 9 + BLANKS))
        | dict(guid=rng.choice([f"u{rng.randrange(40, 140)}", None, "", None]))
        | {
            name: rng.choice([f" {name} ", None, *BLANKS])
            for name in ("summary", "description", "published", "source_title")
        }
        for position in (0, 1, 2, 3, 49, 50)
    ]


def _random_page(rng: random.Random, request_id: int) -> dict:
    bodies = [
        None,
        "",
        "no paragraph",
        f"<P>Page {request_id} &amp;lt;<p>&nbsp;</p><p>cut",
    ]
    status = rng.choice([200, 200, 399, 400, None])
    body = rng.choice(bodies + bodies[-1:] * 3)
    return rows.page(
        request_id,
        _random_url(rng),
        body,
        http_status=status,
        fetched_at=_random_time(rng),
    )


def _random_file(rng: random.Random, file_id: int) -> dict:
    accession = rng.randrange(14)
    path_parts = [
        rng.choice(["AAA", "BB", "É", "ZZZ"]),
        rng.choice(["10-K", "10-Q", "8-K", "10-k"]),
        f"acc{accession}",
        rng.choice(
            [
                "a.htm",
                "b.htm",
                "a.html",
                "a.txt",
                "a.HTM",
                "a.xml",
                "x/a.htm",
                "",
                ".txt",
            ]
        ),
    ]
    bodies = [
        f"<COMPANY-CONFORMED-NAME>\r\nNext line\r<filed-as-of-date>202505019<p>Report {file_id}",
        b"<p>bad \xff\xe2\x80 bytes, real \xef\xbf\xbd</p>PERIOD-OF-REPORT:\xc2\xa020250331",
        "FILED AS OF DATE: 20250501 COMPANY-CONFORMED-NAME: <b title='>'>a < b</b><script>x",
        "<td>1,200&nbsp;(5%)</td><STYLE>words</style>",
        "<p>&amp;</p>",
    ]
    return rows.file(
        file_id,
        "/".join(path_parts),
        rng.choice(bodies),
        size_bytes=rng.choice([1000, 1001, 2000, 2000]),
        listing_seq=accession // 5 + rng.choice([0, 0, 1]),
        fetched_at=at(rng.randint(2, 4), rng.randrange(3)),
    )


def _random_stock(rng: random.Random, ticker: str) -> dict:
    days = [
        "2025-06-01",
        "2025-06-01",
        "2023-01-05",
        "2023-02-30",
        "2023-01-06 00:00",
        None,
    ]
    history = [
        dict(
            date=day,
            high=_random_number(rng),
            low=_random_number(rng),
            close=_random_number(rng),
            volume=n,
        )
        for n, day in enumerate(rng.sample(days, rng.randrange(len(days))))
    ]
    numeric_columns = """
        current_price fifty_two_week_high fifty_two_week_low market_cap trailing_pe revenue_growth
        profit_margins return_on_equity debt_to_equity beta target_mean_price
    """
    return rows.stock(
        ticker,
        company_name=rng.choice(["Short", "", " "]),
        sector=rng.choice(["Mining", "Mining", "Mining", "unknown", "", None]),
        industry=rng.choice(["Gold", "", None]),
        business_summary=rng.choice(["Digs gold", "123", *BLANKS]),
        recommendation=rng.choice(["buy", "strong_buy", "BUY", "sell", None]),
        price_history=history + [None] * rng.randrange(2),
        **{name: _random_number(rng) for name in numeric_columns.split()},
    )


def _random_article(rng: random.Random, article_id: int) -> dict:
    published_date = (date(2025, 6, 16) - timedelta(rng.randrange(90))).isoformat()
    return rows.article(
        f"u{article_id}" if article_id else "",
        rng.choices([*TICKERS, None, "aaa", "Q", ""], k=rng.randrange(4)),
        title=rng.choice(
            ["", "Supply of AAA", "SUPPLY supply2tariff", "resupply écall"]
        ),
        content=rng.choice([*BLANKS, "A recall"]),
        published_at=rng.choice(
            [
                DATE_STRINGS[article_id // 3 % len(DATE_STRINGS)],
                f"{published_date}T00:00:00",
            ]
        ),
        source_name=rng.choice(["Wire", "wire", ""]),
        fetched_at=_random_time(rng),
    )


def _random_filing(rng: random.Random, accession: int) -> dict:
    dates = [
        "20250601",
        "20250530",
        "20250512",
        "20250330",
        "20250230",
        "2025061",
        "",
        "20250601 ",
    ]
    return rows.filing(
        f"acc{accession}",
        rng.choice(TICKERS[:4]),
        rng.choice(["10-K", "10-Q", "8-K", "10-k"]),
        filed_date=rng.choice(dates),
        period_of_report=rng.choice(dates),
        content=" ".join(
            rng.choices(["Supply", "supply,", "fell", "é1"], k=rng.randrange(9))
        ),
        fetched_at=at(rng.choice([1, 2, 9, 1, 1])),
    )

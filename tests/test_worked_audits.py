"""Tests for audit and screening jobs on small inputs with hand-computed expected results."""

import math

from tests import rows
from tests.rows import at
from tests.test_worked_cases import assert_job_output, may_date


def test_article_ticker_links(make_lake):
    lake = make_lake(
        watchlist=rows.watchlist("a", "B"),
        stored_news=[rows.article("u", ["A", "A", "X"])],
        feed_entries=[
            rows.entry(1, 0, "u", "A, B"),
            rows.entry(2, 0, "u", "A", fetched_at=at(3)),
        ],
    )
    expected = [("u", "A", True, 2, at(1)), ("u", "B", False, 1, at(2))]
    assert_job_output("article_ticker_links", lake, expected)


def test_filing_lag_summary(make_lake):
    # The reporting period ends on March 31.
    filings = [
        rows.filing(day, "A", filed_date=day)
        for day in ("20250501", "20250410", "20250301")
    ]
    lake = make_lake(
        stored_stocks=[rows.stock("A", sector="Tech")],
        stored_filings=[*filings, rows.filing("e", "B", "8-K", filed_date="20250431")],
    )
    expected = [
        ("Tech", "10-K", 3, 2, 20.5, 20.5, 31),
        ("unknown", "8-K", 1, 0, None, None, None),
    ]
    assert_job_output("filing_lag_summary", lake, expected)


def test_filing_outcomes(make_lake):
    files = [
        rows.file(1, "Z/S-1/z/a.htm"),
        rows.file(2, "A/S-1/s/a.htm"),
        rows.file(3, "A/10-K/old/a.htm"),
        rows.file(4, "A/10-K/new/a.htm"),
        rows.file(5, "A/10-K/new/b.xml", size_bytes=3000, listing_seq=2),
        rows.file(6, "A/10-Q/q/a.htm", size_bytes=1000),
        rows.file(7, "A/8-K/e/a.htm", "123"),
        rows.file(8, "A/8-K/stray.htm"),
    ]
    expected = [
        ("Z", "S-1", "z", 1, 2000, "unwatched"),
        ("A", "S-1", "s", 1, 2000, "other_form"),
        ("A", "10-K", "old", 1, 2000, "not_newest"),
        ("A", "10-K", "new", 2, 5000, "offered"),
        ("A", "10-Q", "q", 1, 1000, "no_candidate"),
        ("A", "8-K", "e", 1, 2000, "noise"),
    ]
    lake = make_lake(watchlist=rows.watchlist("a"), filing_files=files)
    assert_job_output(
        "filing_outcomes", lake, [(at().date(), *row) for row in expected]
    )


def test_filing_text_changes(make_lake):
    filings = [
        rows.filing("k0", "A", filed_date="", content="b c d"),
        rows.filing("k2", "A", filed_date="20240501", content="a b c d"),
        rows.filing("k1", "A", content="B, C-d 7 e f"),
        *(
            rows.filing(accession, "A", "10-Q", content="too short")
            for accession in ("q1", "q2")
        ),
    ]
    expected = [
        ("k1", "A", "10-K", "k2", 2, 1, 1, 0.75),
        ("q2", "A", "10-Q", "q1", 0, 0, 0, None),
    ]
    assert_job_output(
        "filing_text_changes", make_lake(stored_filings=filings), expected
    )


def test_headline_revisions(make_lake):
    titles = ["One", " One\xa0", "Two", ""]
    entries = [
        rows.entry(n, 0, "u", title, fetched_at=at(n))
        for n, title in enumerate(titles, 1)
    ]
    entries.append(rows.entry(0, 99, "", "One", guid="u", fetched_at=at(5)))
    expected = [("u", 1, "One", "Two", at(3)), ("u", 2, "Two", "One", at(5))]
    assert_job_output(
        "headline_revisions", make_lake(feed_entries=entries * 2), expected
    )


def test_merge_preview(make_lake):
    lake = make_lake(
        watchlist=rows.watchlist("A", "a"),
        quote_payloads=[rows.quote(1, "A")],
        stored_news=[rows.article("u", [])],
        feed_entries=[rows.entry(1, 0, "u", "A gains")],
        filing_files=[
            rows.file(1, "A/10-K/k/a.htm"),
            rows.file(2, "A/8-K/e/a.htm", "123"),
        ],
    )
    expected = [
        *(("Stock", "A", 0, at(), "insert"), ("Stock", "A", 1, at(), "replace")),
        *(("RSS News", "u", 0, at(), "skip"), ("RSS News", "u", 1, at(), "skip")),
        *(
            ("SEC Filings", "k", 0, at(), "insert"),
            ("SEC Filings", "k", 1, at(), "skip"),
        ),
    ]
    assert_job_output("merge_preview", lake, expected)


def test_peer_ranking(make_lake):
    fundamentals = [
        "A S 10 .1 .1",
        "B S 20 .2 .1",
        "C S 30 0 0",
        "D S -1 9 9",
        "E T 5 0 0",
    ]
    columns = ("trailing_pe", "revenue_growth", "return_on_equity")
    stocks = [
        rows.stock(
            ticker,
            sector=sector,
            **dict(zip(columns, map(float, metrics), strict=True))
        )
        for ticker, sector, *metrics in map(str.split, fundamentals)
    ]
    expected = [
        ("A", "S", 2, 2, 1, 1, 4 / 6, 1),
        ("B", "S", 2, 1, 2, 1, 4 / 6, 1),
        ("C", "S", 2, 0, 0, 0, 0.0, 3),
        ("E", "T", 0, 0, 0, 0, None, 1),
    ]
    assert_job_output("peer_ranking", make_lake(stored_stocks=stocks), expected)


def test_price_monthly_bars(make_lake):
    bars = [
        rows.bar(1, "A", may_date(1), 10.0, volume=100.9),
        *(
            rows.bar(1, "A", may_date(2), 99.0),
            rows.bar(2, "A", may_date(2), 20.0, volume=300.0),
        ),
        *(rows.bar(1, "A", may_date(3), 5.0), rows.bar(2, "A", may_date(3), 0.0)),
        rows.bar(1, "A", may_date(33), 7.0, volume=0.0),
    ]
    expected = [
        ("A", may_date(1), 10, 20, 10, 20, 400, 2, 17.5),
        ("A", may_date(32), 7, 7, 7, 7, 0, 1, None),
    ]
    assert_job_output("price_monthly_bars", make_lake(price_bars=bars), expected)


def test_price_restatements(make_lake):
    closes_by_day = {1: (10.0, 5.0, 10.0), 2: (0.0, 4.0), 3: (3.0, math.nan)}
    bars = [
        rows.bar(n, "A", may_date(d), close)
        for d in closes_by_day
        for n, close in enumerate(closes_by_day[d])
    ]
    expected = [
        ("A", may_date(1), 2, 3, 10, 10, 1),
        ("A", may_date(2), 2, 2, 0, 4, None),
    ]
    assert_job_output("price_restatements", make_lake(price_bars=bars * 2), expected)


def test_sector_valuation(make_lake):
    columns = (
        "sector",
        "industry",
        "market_cap",
        "trailing_pe",
        "profit_margins",
        "recommendation",
    )
    fundamentals = {
        "A": ("S", "I", 10.0, 10.0, 0.1, "buy"),
        "B": ("S", "I", math.inf, 20.0, 0.3, "Buy"),
        "C": (None, None, None, -5.0, math.nan, None),
    }
    stocks = [
        rows.stock(t, **dict(zip(columns, fundamentals[t], strict=True)))
        for t in fundamentals
    ]
    expected = [
        ("industry", "S", "I", 2, 10.0, 15.0, 0.2, 0.5),
        ("sector", "S", "", 2, 10.0, 15.0, 0.2, 0.5),
        ("industry", "unknown", "unknown", 1, None, None, None, 0.0),
        ("sector", "unknown", "", 1, None, None, None, 0.0),
        ("all", "", "", 3, 10.0, 15.0, 0.2, 1 / 3),
    ]
    assert_job_output("sector_valuation", make_lake(stored_stocks=stocks), expected)


def test_unlisted_symbols(make_lake):
    lake = make_lake(
        watchlist=rows.watchlist("a", None),
        stored_stocks=[rows.stock("X")],
        stored_news=[
            rows.article("u", ["X", "A", "X", None]),
            rows.article("v", ["A", "X", "a"], source_name="Daily", fetched_at=at(2)),
        ],
    )
    expected = [("X", 2, 1, 2, at(1), at(2), True), ("a", 1, 0, 1, at(2), at(2), False)]
    assert_job_output("unlisted_symbols", lake, expected)

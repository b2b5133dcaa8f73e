"""Test report jobs against small inputs with hand-calculated expected results."""

import math
from datetime import date, timedelta

from tests import rows
from tests.compare import assert_rows_equal
from tests.rows import at, values
from tickerloom.plans.catalog import discover_jobs


def may_date(day):
    return date(2025, 4, 30) + timedelta(day)


def make_price_bars(ticker, close_by_day):
    return [
        rows.bar(ord(ticker[0]), ticker, may_date(day), close)
        for day, close in close_by_day.items()
    ]


def make_article(url, tags, day, **overrides):
    return rows.article(
        url, tags, published_at=f"{may_date(day)}T12:00:00", **overrides
    )


def assert_job_output(job_name, lake, expected):
    assert_rows_equal(values(discover_jobs()[job_name](lake.spark, lake)), expected)


def test_context_search(make_lake):
    lake = make_lake(
        stored_stocks=[rows.stock("A")],
        stored_news=[
            rows.article("u", ["A", "A"], title="Supply", content="SUPPLY"),
            rows.article("v", ["A"], title="resupply is no word"),
        ],
        stored_filings=[rows.filing("k", "A", content="a tariff on the supply chain")],
    )
    # Three documents of 2, 4 and 6 words. Two contain "supply" and one contains "tariff".
    supply_idf = math.log(1 + 1.5 / 2.5)
    tariff_idf = math.log(1 + 2.5 / 1.5)
    expected = [
        ("A", 1, "filing", "k", (supply_idf + tariff_idf) * 2.2 / (1 + 1.2 * 1.375)),
        ("A", 2, "news", "u", supply_idf * 4.4 / (2 + 1.2 * 0.625)),
    ]
    assert_job_output("context_search", lake, expected)


def test_risk_profile(make_lake):
    # A alternates +25% and -20% returns, ten of each. B is flat, so the market return is half A's.
    bars = make_price_bars("A", {day: (80.0, 100.0)[day % 2] for day in range(21)})
    bars += make_price_bars("B", dict.fromkeys(range(21), 5.0)) + make_price_bars(
        "C", {30: 1.0, 31: 2.0}
    )
    lake = make_lake(price_bars=bars, stored_stocks=[rows.stock("A", beta=1.1)])
    volatility = 0.225 * math.sqrt(20 / 19 * 252)
    expected = [("A", 20, volatility, 0.2, 2.0, 1.1), ("B", 20, 0.0, 0.0, 0.0, None)]
    assert_job_output("risk_profile", lake, expected)


def test_news_price_reaction(make_lake):
    lake = make_lake(
        watchlist=rows.watchlist("a"),
        price_bars=make_price_bars("A", {1: 10.0, 8: 0.0, 15: 12.0}),
        stored_news=[make_article(f"u{day}", ["A", "B"], day) for day in (7, 8, 9, 15)],
    )
    expected = [
        ("u7", "A", may_date(7), 10.0, None, None, None),
        ("u8", "A", may_date(8), 10.0, 12.0, may_date(15), 0.2),
        ("u9", "A", may_date(9), None, 12.0, may_date(15), None),
        ("u15", "A", may_date(15), None, 12.0, may_date(15), None),
    ]
    assert_job_output("news_price_reaction", lake, expected)


def test_filing_price_reaction(make_lake):
    # A doubles every trading day. B's only return is 0% on May 2, making that market return 50%.
    bars = make_price_bars("A", {1: 1.0, 2: 2.0, 3: 4.0, 5: 8.0, 6: 16.0, 17: 32.0})
    filed_dates = {
        "first": "20250502",
        "edge": "20250507",
        "late": "20250518",
        "unreal": "20250532",
    }
    lake = make_lake(
        price_bars=bars + make_price_bars("B", {1: 3.0, 2: 3.0}),
        stored_filings=[
            rows.filing(name, "A", filed_date=day) for name, day in filed_dates.items()
        ],
    )
    expected = [
        ("first", "A", "10-K", may_date(2), 3, 3.0, 0.5),
        ("edge", "A", "10-K", may_date(7), 1, 1.0, 0.0),
        ("late", "A", "10-K", may_date(18), 0, None, None),
    ]
    assert_job_output("filing_price_reaction", lake, expected)


def test_filing_news_window(make_lake):
    day_by_url = {"a": 6, "b": 7, "c": 9, "z": 10, "y": 10, "d": 13, "e": 14}
    lake = make_lake(
        stored_filings=[rows.filing(t.lower(), t, filed_date="20250510") for t in "AB"],
        stored_news=[
            make_article(url, ["A", "A"], day) for url, day in day_by_url.items()
        ],
    )
    expected = [
        ("a", "A", may_date(10), 2, 3, "y"),
        ("b", "B", may_date(10), 0, 0, None),
    ]
    assert_job_output("filing_news_window", lake, expected)


def test_price_gaps(make_lake):
    bars = make_price_bars("A", dict.fromkeys([2, 7, 8], None)) + [
        rows.bar(1, "A", may_date(5), volume=None)
    ]
    lake = make_lake(
        price_bars=bars + make_price_bars("B", dict.fromkeys([1, 2, 3, 5, 8, 9], 1.0))
    )
    assert_job_output(
        "price_gaps",
        lake,
        [("A", may_date(3), may_date(5), 2), ("B", may_date(7), may_date(7), 1)],
    )


def test_news_volume_spikes(make_lake):
    daily_counts = {1: 28, 29: 3, 30: 3, 31: 2}
    news = [
        make_article(f"{day}/{n}", ["A"], day, source_name=f"Outlet {n % 2}")
        for day, count in daily_counts.items()
        for n in range(count)
    ]
    expected = [
        ("A", may_date(1), 28, 2, 0, True),
        ("A", may_date(29), 3, 2, 28, False),
        ("A", may_date(30), 3, 2, 3, True),
        ("A", may_date(31), 2, 2, 6, False),
    ]
    lake = make_lake(watchlist=rows.watchlist("A"), stored_news=news)
    assert_job_output("news_volume_spikes", lake, expected)


def test_feed_overlap(make_lake):
    fetches = [
        (1, "u", 1),
        (2, "u", 2),
        (2, "u", 0),
        (1, "v", 3),
        (2, "v", 3),
        (1, "w", 1),
    ]
    fetches += [(2, "w", 2), (1, "x", 0), (3, "y", 0), (1, "", 0), (3, "", 0)]
    entries = [
        rows.entry(n, 0, url, None, feed_id=feed_id, fetched_at=at(2, hour))
        for n, (feed_id, url, hour) in enumerate(fetches)
    ]
    assert_job_output(
        "feed_overlap", make_lake(feed_entries=entries * 2), [(1, 2, 3, 0.75, 1, 1)]
    )


def test_fetch_counts_rollup(make_lake):
    lake = make_lake(
        watchlist=rows.watchlist("AAA", "aaa"),
        feed_entries=[
            rows.entry(1, 0, "u", "Own feed", feed_ticker="AAA"),
            rows.entry(2, 0, "u", "AAA again, in the same run"),
            rows.entry(3, 0, "u", "Next run", feed_ticker="AAA", fetched_at=at(3)),
        ],
        filing_files=[
            rows.file(1, "AAA/10-K/k/a.htm"),
            rows.file(2, "AAA/8-K/e/a.htm", "1 2 3"),
        ],
    )
    news_counts = [(False, "By Symbol", 2), (False, "Front Page", 0), (True, "", 2)]
    filing_counts = [
        (False, "10-K", 1),
        (False, "10-Q", 0),
        (False, "8-K", 0),
        (True, "", 1),
    ]
    expected = [("AAA", "RSS News", *row) for row in news_counts]
    expected += [("AAA", "SEC Filings", *row) for row in filing_counts]
    assert_job_output("fetch_counts_rollup", lake, expected)

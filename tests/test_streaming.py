"""Tests for streaming jobs: late data, duplicates, restarts and replayed batches."""

import pytest
from pyspark.errors import StreamingQueryException

from tests import rows
from tests.rows import at, append_to_landing, values
from tickerloom.ingest import summaries
from tickerloom.ingest.rejects import get_rejects_spec
from tickerloom.schemas import STOCKS
from tickerloom.store.table import Table
from tickerloom.streaming.alerts import PRICE_ALERTS
from tickerloom.streaming.catalog import run_stream


@pytest.fixture
def run_with_crash(monkeypatch):
    """Return a function that crashes a stream after its first table write, then restarts it."""
    original_add = Table.add

    def add_and_crash(*args, **kwargs):
        original_add(*args, **kwargs)
        raise OSError("the machine is gone")

    def run(lake, name):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="gone"
        ):
            patch.setattr(Table, "add", add_and_crash)
            run_stream(lake, name)
        return run_stream(lake, name)

    return run


def test_late_payload_never_overwrites_a_newer_one(make_lake):
    lake = make_lake(
        watchlist=rows.watchlist("AAA", "BBB"),
        stored_stocks=[rows.stock("AAA", fetched_at=at(30))],
        quote_payloads=[
            rows.quote(5, "AAA", at(3), shortName="newest"),
            rows.quote(1, "BBB"),
        ],
        price_bars=[rows.bar(5, "AAA", "2025-06-03"), rows.bar(4, "AAA", "2025-06-02")],
    )
    run_stream(lake, "stocks")
    late_payloads = [
        rows.quote(4, "AAA", at(3)),
        rows.quote(9, "AAA", at(2)),
        rows.payload(6, "AAA", "{", at(9)),
    ]
    append_to_landing(
        lake.landing,
        "quote_payloads",
        [*late_payloads, rows.quote(2, "BBB", shortName="second")],
    )
    stocks = values(run_stream(lake, "stocks"), "company_name", "price_history.date")
    assert stocks == [("newest", ["2025-06-03"]), ("second", [])]
    assert values(lake.table(get_rejects_spec(STOCKS)).read(), "raw", "reason") == [
        ("{", "unreadable")
    ]


def test_news_batch_replay_is_idempotent(make_lake, run_with_crash):
    first_run = [rows.entry(1, 0, "u", "BBB first")]
    lake = make_lake(watchlist=rows.watchlist("AAA", "BBB"), feed_entries=first_run)
    assert run_with_crash(lake, "news").count() == 1
    second_run = [
        rows.entry(2, n, url, "AAA later", fetched_at=at(3))
        for n, url in enumerate("uv")
    ]
    append_to_landing(lake.landing, "feed_entries", first_run + second_run)
    stored = values(run_stream(lake, "news"), "url", "title")
    assert stored == [("u", "BBB first"), ("v", "AAA later")]
    assert values(summaries(lake), "total_saved") == [(1,), (1,)]


def test_filing_is_stored_by_the_first_run_that_yields_text(make_lake):
    first_run = [
        rows.file(1, "AAA/10-K/k/a.htm", "First"),
        rows.file(2, "AAA/8-K/e/a.htm", "123"),
    ]
    lake = make_lake(watchlist=rows.watchlist("AAA"), filing_files=first_run)
    run_stream(lake, "filings")
    second_run = [
        rows.file(f["file_id"] + 2, f["file_path"], "Again", fetched_at=at(3))
        for f in first_run
    ]
    append_to_landing(lake.landing, "filing_files", second_run)
    stored = values(run_stream(lake, "filings"), "accession_number", "content")
    assert stored == [("e", "Again"), ("k", "First")]


def test_mention_windows_include_late_rows_and_deduplicate_urls(
    make_lake, run_with_crash
):
    def make_entry(url, hours):
        return rows.entry(
            int(hours), 99, url, "AAA, AAA and aaa", fetched_at=at(2, hours)
        )

    lake = make_lake(
        watchlist=rows.watchlist("aaa"),
        feed_entries=[make_entry("u", 6), make_entry("far", 600)],
    )
    run_stream(lake, "mention_windows")
    append_to_landing(
        lake.landing,
        "feed_entries",
        [
            make_entry("u", 6),
            make_entry("u", 7),
            make_entry("v", 5.9),
            make_entry("", 6),
        ],
    )
    windows = run_with_crash(lake, "mention_windows").orderBy("window_start").collect()
    assert [window.articles for window in windows] == [1, 2, 2, 2, 1, 1, 1, 1, 1]
    assert tuple(windows[0]) == ("AAA", at(1, 6), at(2, 6), 1)


def test_rows_later_than_max_delay_are_dropped(make_lake):
    def make_entry(day):
        return rows.entry(day, 0, f"u{day}", "AAA", fetched_at=at(day))

    lake = make_lake(
        watchlist=rows.watchlist("AAA"), feed_entries=[make_entry(1), make_entry(20)]
    )
    settings = dict(length="1 day", step="1 day", max_delay="4 days")
    run_stream(lake, "mention_windows", **settings)
    append_to_landing(lake.landing, "feed_entries", [make_entry(2), make_entry(18)])
    windows = run_stream(lake, "mention_windows", **settings)
    assert sorted(values(windows, "window_start")) == [(at(1),), (at(18),), (at(20),)]


def test_late_article_merges_two_bursts(make_lake, run_with_crash):
    def make_article(hours, source_name="Wire"):
        return rows.article(
            str(hours), ["AAA", "AAA"], fetched_at=at(2, hours), source_name=source_name
        )

    lake = make_lake(
        watchlist=rows.watchlist("AAA"),
        stored_news=[make_article(1), make_article(25), make_article(37.01)],
    )
    assert run_stream(lake, "news_bursts").count() == 3
    append_to_landing(
        lake.landing,
        "stored_news",
        [make_article(13, "Daily"), make_article(0), make_article(25)],
    )
    assert values(run_with_crash(lake, "news_bursts")) == [
        ("AAA", at(2, 0), at(2, 25), 4, 2),
        ("AAA", at(2, 37.01), at(2, 37.01), 1, 1),
    ]


def test_entry_joins_first_page_fetched_within_one_hour(make_lake, run_with_crash):
    def make_entry(fetch_id, hours, **overrides):
        return rows.entry(fetch_id, 0, "u", "", fetched_at=at(2, hours), **overrides)

    def make_page(request_id, hours, **overrides):
        return rows.page(request_id, "u", fetched_at=at(2, hours), **overrides)

    lake = make_lake(
        feed_entries=[
            make_entry(1, 0.5),
            make_entry(2, 5),
            make_entry(3, 0.5, summary=" "),
            make_entry(4, 1.75),
        ],
        article_pages=[
            make_page(10, 1.5),
            make_page(11, 0.49),
            make_page(12, 5, http_status=500),
        ],
    )
    pairs = values(run_stream(lake, "entry_pages"), "fetch_id", "request_id")
    assert pairs == [(1, 10), (2, None), (4, None)]
    append_to_landing(
        lake.landing, "feed_entries", [make_entry(1, 0.5), make_entry(5, 0.49)]
    )
    append_to_landing(
        lake.landing,
        "article_pages",
        [make_page(9, 1.5), make_page(13, 5), make_page(14, 2.76)],
    )
    pairs = values(run_with_crash(lake, "entry_pages"), "fetch_id", "request_id")
    assert pairs == [(1, 9), (2, 13), (4, None), (5, 11)]


def test_late_quote_adds_and_withdraws_alerts(make_lake, run_with_crash):
    def make_quote(hour, price):
        return rows.quote(hour, "AAA", at(2, hour), currentPrice=price)

    on_time_quotes = [
        make_quote(0, 50),
        make_quote(1, 100),
        make_quote(3, 106),
        make_quote(6, 107),
    ]
    lake = make_lake(quote_payloads=on_time_quotes)
    assert values(run_stream(lake, "price_alerts"), "fetch_id") == [(1,), (3,)]
    append_to_landing(
        lake.landing,
        "quote_payloads",
        [make_quote(2, 103), make_quote(4, 90), make_quote(5, -1), on_time_quotes[2]],
    )
    alerts = values(run_with_crash(lake, "price_alerts"), "fetch_id", "previous_price")
    assert alerts == [(1, 50), (4, 106), (6, 90)]
    assert values(lake.table(PRICE_ALERTS).read().filter("withdrawn"), "fetch_id") == [
        (3,)
    ]

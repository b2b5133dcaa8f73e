"""Test source ingestion: per-table load rules, run summaries, rejects, reruns and resuming."""

import json
import math
from datetime import date

import pytest

from tests import rows
from tests.rows import at, values
from tickerloom import TableSpec
from tickerloom.ingest import (
    Registry,
    Source,
    filings_source,
    ingest,
    run_source,
    stock_source,
    summaries,
)
from tickerloom.ingest.rejects import get_rejects_spec
from tickerloom.operators.conform import SchemaMismatch
from tickerloom.operators.filing_text import TRUNCATION_MARKER, HeaderLabels
from tickerloom.plans.loads.health import store_validation
from tickerloom.plans.news.upkeep import news_content_repair
from tickerloom.plans.prices.history import price_archive_merge, split_adjusted_bars
from tickerloom.schemas import FILINGS, STOCKS


def test_stock_ingest_applies_rules_and_records_rejects_idempotently(make_lake):
    lake = make_lake(
        watchlist=rows.watchlist("ABC", "abc", "KEEP"),
        stored_stocks=[
            rows.stock("ABC", sector="Old", fetched_at=at(30)),
            rows.stock("KEEP"),
        ],
        quote_payloads=[
            rows.payload(
                2, "ABC", '{"symbol": null, "currentPrice": 0, "previousClose": 9.5}'
            ),
            rows.quote(1, "ABC", shortName="Earlier"),
            rows.quote(3, "ABC", at(3), forwardPE="N/A"),
            rows.payload(4, "KEEP", '{"longName": "L"}'),
        ],
        price_bars=[
            *[rows.bar(2, "ABC", "2025-06-02", math.nan, volume=7.9)] * 2,
            *(
                rows.bar(2, "ABC", day)
                for day in ("2024-06-02", "2024-06-03", "2025-06-03")
            ),
            rows.bar(2, "ABC", "2025-01-01", volume=math.nan),
        ],
    )
    for _ in range(2):
        summary = run_source(lake, stock_source())
        assert (summary.tickers_count, summary.total_saved, summary.table_rows) == (
            3,
            4,
            2,
        )
        columns = "company_name sector current_price source price_history.date price_history.volume"
        assert values(lake.stocks(), *columns.split()) == [
            ("KEEP", None, None, "earlier", [], []),
            ("abc", None, 9.5, "yfinance", ["2024-06-03", "2025-06-02"], [100, 7]),
        ]
        rejects = values(
            lake.table(get_rejects_spec(STOCKS)).read(), "fetch_id", "reason", "raw"
        )
        assert [row[:2] for row in rejects] == [
            (2, "bad_volume"),
            (3, "bad_type"),
            (4, "no_identity"),
        ]
        assert json.loads(rejects[1][2])["forwardPE"] == "N/A"
    assert values(summaries(lake), "version", "total_saved") == [(1, 4), (2, 4)]


def test_invalid_bars_from_all_landed_fetches_are_rejected_and_not_counted_as_offered(
    make_lake,
):
    lake = make_lake(
        watchlist=rows.watchlist("ABC"),
        quote_payloads=[
            rows.quote(1, "ABC"),
            rows.quote(2, "ABC"),
            rows.quote(4, "ABC"),
        ],
        price_bars=[
            *[rows.bar(1, "ABC", "2025-02-30")] * 2,
            *(rows.bar(n, "ABC", "2025-01-01", volume=math.nan) for n in (1, 3, 4)),
            rows.bar(2, "ABC", "2025-01-01"),
        ],
    )
    summary = run_source(lake, stock_source())
    assert (summary.offered, summary.inserted, summary.table_rows) == (3, 1, 1)
    assert values(lake.stocks(), "ticker", "price_history") == [("ABC", [])]
    assert values(
        lake.table(get_rejects_spec(STOCKS)).read(), "fetch_id", "ticker", "reason"
    ) == [
        (1, "ABC", "bad_date"),
        (1, "ABC", "bad_volume"),
        (4, "ABC", "bad_volume"),
    ]


def test_filing_length_limit_and_header_labels_are_configurable(make_lake):
    lake = make_lake(
        watchlist=rows.watchlist("AAA"),
        filing_files=[
            rows.file(
                1, "AAA/10-K/k/a.htm", "<!-- FILED AS OF DATE: 20251031 -->😀bcde"
            ),
            rows.file(2, "AAA/8-K/e/a.htm", "😀bcdef"),
        ],
    )
    labels = HeaderLabels(filed_date="FILED AS OF DATE")
    run_source(lake, filings_source(max_characters=5, labels=labels))
    assert values(lake.filings(), "filed_date", "company_name", "content") == [
        ("", "AAA", "😀bcde" + TRUNCATION_MARKER),
        ("20251031", "AAA", "😀bcde"),
    ]


def test_filings_can_be_repaired_during_ingest(make_lake):
    # A synthetic uuencoded attachment and an unclosed HTML comment.
    body = "<p>Report</p>\nbegin 644 logo.jpg\n#86)C\n`\nend\n<!-- <p>goes on"
    files = [rows.file(1, "AAA/10-K/k/a.txt", body)]
    lake = make_lake(watchlist=rows.watchlist("AAA"), filing_files=files)
    run_source(lake, filings_source(mend=True))
    assert values(lake.filings(), "content") == [("Report goes on",)]


def test_unknown_source_raises_before_any_source_runs(make_lake):
    lake = make_lake()
    with pytest.raises(ValueError, match="Unknown source 'Tweets'"):
        ingest(lake, ["SEC", "Tweets"])
    assert lake.table(FILINGS).version.number == 0


def test_empty_ticker_list_warns_and_saves_nothing(make_lake, caplog):
    lake = make_lake(filing_files=[rows.file(1, "AAA/10-K/k/a.htm")])
    (summary,) = ingest(lake)
    assert (summary.source, summary.offered, summary.total_saved) == (
        "SEC Filings",
        0,
        0,
    )
    assert "ticker list is empty" in caplog.text


def test_custom_source_is_validated_and_merged_on_its_keys(spark, make_lake):
    notes = [
        ("AAA", "x", "1", at(2)),
        ("AAA", "x", "2", at(3)),
        ("AAA", "y", "?", at(2)),
    ]
    notes += [("AAA", "y", "4", at(3)), ("UNWATCHED", "x", "5", at(2))]
    make_schema = (
        "ticker string, topic string, score {}, fetched_at timestamp_ntz".format
    )
    lake = make_lake(watchlist=rows.watchlist("aaa"))
    lake = lake.using(notes=rows.frame(spark, notes, make_schema("string")))
    spec = TableSpec(
        "scores", make_schema("int"), keys=("ticker", "topic"), mode="keep"
    )
    source = Source(
        "Notes", spec, landed="notes", documents=lambda lake: lake.read("notes")
    )

    (summary,) = ingest(lake, ["Notes"], Registry().register(source))
    assert (summary.offered, summary.inserted, summary.skipped) == (3, 2, 1)
    assert values(lake.table(spec).read(), "topic", "score") == [("x", 1), ("y", 4)]
    assert values(lake.table(get_rejects_spec(spec)).read(), "reason") == [
        ("bad_type:score",)
    ]


def test_rows_failing_validation_after_complete_step_are_rejected(make_lake):
    lake = make_lake(
        watchlist=rows.watchlist("AAA", "BBB"),
        quote_payloads=[rows.payload(1, "AAA", "7"), rows.payload(2, "BBB", None)],
    )
    source = Source(
        "Sizes",
        TableSpec(
            "sizes",
            "ticker string, size int NOT NULL",
            keys=("ticker",),
            mode="replace",
        ),
        landed="quote_payloads",
        documents=lambda lake: lake.read("quote_payloads"),
        complete=lambda _, df: df.withColumn("size", df.payload),
    )
    assert run_source(lake, source).total_saved == 1
    assert values(lake.table(source.table).read()) == [("AAA", 7)]
    rejects_df = lake.table(get_rejects_spec(source.table)).read()
    assert values(rejects_df, "ticker", "reason") == [("BBB", "missing:size")]


def test_fallbacks_skip_false_and_empty_containers(make_lake):
    quote = rows.quote(
        1, "AAA", shortName=[], longName={}, currentPrice=False, previousClose=3
    )
    lake = make_lake(watchlist=rows.watchlist("aaa"), quote_payloads=[quote])
    run_source(lake, stock_source())
    assert values(lake.stocks(), "company_name", "current_price") == [("aaa", 3)]


def test_price_archive_merge_is_idempotent(spark, make_lake):
    history = [dict(date=day, close=1.0) for day in ("2023-01-02", "2025-06-01")]
    lake = make_lake(
        stored_stocks=[rows.stock("AAA", price_history=history)],
        price_bars=[
            rows.bar(1, "AAA", "2025-06-01", None),
            rows.bar(1, "AAA", "2025-06-02"),
        ],
    )
    first_df = price_archive_merge(spark, lake)
    second_df = price_archive_merge(spark, lake)
    assert values(first_df, "action", "close") == [
        ("inserted", 10),
        ("kept", 1),
        ("replaced", None),
    ]
    assert values(second_df, "action", "close") == [
        ("kept", 1),
        ("replaced", 10),
        ("replaced", None),
    ]


def test_bars_fetched_before_stock_split_are_adjusted(spark, make_lake):
    older = [rows.bar(1, "AAA", day, 30.0) for day in ("2025-05-01", "2025-05-02")]
    newer = [
        rows.bar(2, "AAA", "2025-05-02"),
        rows.bar(2, "AAA", "2025-05-03", stock_splits=3.0),
    ]
    adjusted_df = split_adjusted_bars(spark, make_lake(price_bars=older + newer))
    assert values(adjusted_df, "close", "volume") == [(10, 100), (10, 100), (10, 300)]


def test_news_content_repair_is_idempotent(spark, make_lake):
    lake = make_lake(
        stored_news=[
            rows.article("a", [], content=""),
            rows.article("b", [], content=" "),
        ],
        article_pages=[rows.page(1, "a"), rows.page(2, "b")],
    )
    for is_first_run in (True, False):
        repaired_df = news_content_repair(spark, lake)
        assert values(repaired_df, "content", "repaired") == [
            (" ", False),
            ("Text", is_first_run),
        ]


def test_store_validation_detects_duplicate_keys_and_schema_mismatch(spark, make_lake):
    lake = make_lake(stored_filings=[rows.filing("k", "AAA")] * 2)
    assert values(store_validation(spark, lake)) == [("filings", "k", "duplicate_key")]
    spark.range(1).write.mode("append").parquet(f"{lake.landing}/stored_news.parquet")
    with pytest.raises(SchemaMismatch, match="id:bigint"):
        store_validation(spark, lake)

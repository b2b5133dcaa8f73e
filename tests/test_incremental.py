"""Test incremental runs: late-arriving price bars and pruning of unnecessary reads."""

import json
import math
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests import rows
from tests.files import bar_file, quote_file, write_files
from tests.plans import get_query_plan, find_column_shuffles
from tests.rows import at, append_to_landing, values
from tickerloom import Lake, TableSpec
from tickerloom.ingest import (
    Source,
    apply_daily_runs,
    ingest,
    news_source,
    run_source,
    stock_source,
)
from tickerloom.ingest.page_files import read_pages_for_urls
from tickerloom.schemas import STOCKS
from tickerloom.sources.filing_tree import read_filing_tree
from tickerloom.store.key_index import KEYS_PER_BUCKET, not_stored, lookup_stored_keys
from tickerloom.store.table import Table


@pytest.fixture
def raw_lake(spark, tmp_path):
    append_to_landing(tmp_path / "landing", "watchlist", rows.watchlist("aaa", "BBB"))
    return Lake(spark, str(tmp_path / "landing"), str(tmp_path / "warehouse"))


@pytest.fixture
def small_buckets(spark):
    spark.conf.set(KEYS_PER_BUCKET, "100")
    yield
    spark.conf.unset(KEYS_PER_BUCKET)


def test_late_arriving_data_requires_traced_table():
    with pytest.raises(ValueError, match="traced table"):
        replace(stock_source(), table=replace(STOCKS, traced=False))


def test_daily_run_opens_only_files_for_its_fetches(raw_lake, accesses):
    def ingest_and_get_opened_files(files):
        write_files(raw_lake.landing, files)
        ingest(raw_lake, ["Stock"], daily=True)
        return [re.sub(r"_.*\.", ".", name) for name in accesses.opened()]

    first_batch = (
        quote_file(1, "AAA", 2) | bar_file(1, "AAA", 2) | quote_file(5, "BBB", 3)
    )
    assert ingest_and_get_opened_files(first_batch) == ["1.csv", "1.json", "5.json"]
    # This day's fetch ID range (0-9) also covers the earlier fetch IDs.
    second_batch = (
        quote_file(0, "AAA", 4) | quote_file(9, "AAA", 4) | bar_file(9, "AAA", 4)
    )
    assert ingest_and_get_opened_files(second_batch | bar_file(5, "BBB", 3)) == [
        "0.json",
        "5.csv",
        "9.csv",
        "9.json",
    ]
    assert values(raw_lake.stocks(), "price_history.close") == [([5],), ([9],)]
    assert raw_lake.read("price_bars", since=date(2025, 6, 4)).count() == 1
    assert accesses.opened() == ["9_20250604T090000_AAA.csv"]


def test_excluded_filing_folders_are_never_listed(raw_lake, accesses):
    folders = ["AAA/10-K/k", "AAA/DEF 14A/p", "ZZZ/10-K/z", "aaa/10-K/l"]
    roots = ["filing_files/2025-06-02/", "filing_files/sec-edgar-filings/"]
    paths = [f"{root}{folder}/a.htm" for root in roots for folder in folders]
    write_files(raw_lake.landing, dict.fromkeys(paths, "Report".ljust(2000)))
    ingest(raw_lake, ["SEC"])
    listed_paths = accesses.listed()
    assert values(raw_lake.filings(), "accession_number") == [("k",)]
    assert len(listed_paths) == len(set(listed_paths)) == 9
    assert not re.search("ZZZ|DEF 14A|/aaa", "\n".join(listed_paths))


def test_sidecar_files_provide_fetch_time_and_listing_order(spark, tmp_path):
    metadata = {
        "a.htm": {"fetched_at": "2025-06-02T09:30:00", "listing_seq": 17},
        "gone.htm": {},
    }
    files = {
        "A/8-K/1-25-1/.listing.json": json.dumps(metadata),
        "A/8-K/1-25-2/.listing.json": "{",
    }
    files |= dict.fromkeys(
        ["A/8-K/1-25-1/a.htm", "A/8-K/1-25-1/b.htm", "A/8-K/1-25-2/a.htm"], ""
    )
    files_df = read_filing_tree(spark, write_files(tmp_path, files), at(9))
    assert values(files_df, "file_path", "fetched_at", "listing_seq") == [
        ("A/8-K/1-25-1/a.htm", at(2, 9.5), 17),
        ("A/8-K/1-25-1/b.htm", at(9), 2025_000_000_001),
        ("A/8-K/1-25-2/a.htm", at(9), 2025_000_000_002),
    ]


def test_key_lookup_prunes_buckets_and_does_not_shuffle_index(
    spark, tmp_path, small_buckets, no_broadcasts
):
    spec = TableSpec("t", "id bigint, part string, body string", keys=("id", "part"))
    table = Table(spark, spec, str(tmp_path / "o'dd %41"))
    keys_df = spark.range(20_000).selectExpr(
        "int(id)", "nullif(string(id % 3), '0') AS part"
    )
    for predicate in ("id < 1000", "id BETWEEN 1000 AND 1009"):
        table.add(
            keys_df.filter(predicate).selectExpr("bigint(id)", "part", "'text' AS body")
        )

    plan = get_query_plan(lookup_stored_keys(table, keys_df))
    assert "Bucketed: true" in plan and not find_column_shuffles("part", plan)
    assert not_stored(keys_df, table).count() == 20_000 - 1010

    # Corrupt all buckets except those for these three keys, so an unpruned read fails.
    subset_df = keys_df.filter("id IN (3, 1004, 5000)")
    buckets = values(
        subset_df.selectExpr("pmod(hash(xxhash64(bigint(id), part)), 10) AS bucket")
    )
    files = list(Path(table.location).glob("keys/*/*.parquet"))
    other_files = [
        file for file in files if not any(f"_{n:05}." in file.name for (n,) in buckets)
    ]
    for file in other_files:
        file.write_text("no Parquet")
    assert len(files) == 10 and len(other_files) >= 7
    assert values(not_stored(subset_df, table)) == [(5000, "2")]
    assert not_stored(subset_df.limit(0), table).isEmpty()
    assert not spark.sql("SHOW TABLES LIKE 'tickerloom*'").collect()


def test_scans_only_page_files_for_requested_urls(spark, make_lake, monkeypatch):
    monkeypatch.setattr("tickerloom.ingest.page_files._FEW_FILES", 1)
    lake = make_lake(article_pages=[rows.page(0, "a"), rows.page(1, "b")])

    def get_scanned_request_ids(url):
        return values(
            read_pages_for_urls(lake, rows.frame(spark, [(url,)], "url string")),
            "request_id",
        )

    append_to_landing(lake.landing, "article_pages", [rows.page(2, "c")])
    assert get_scanned_request_ids("c") == [(2,)] and get_scanned_request_ids("d") == []
    append_to_landing(lake.landing, "article_pages", [rows.page(3, "c")])
    assert get_scanned_request_ids("c") == [(2,), (3,)]


def test_summary_does_not_call_count_on_table_or_batch(spark, make_lake, monkeypatch):
    lake = make_lake(
        watchlist=rows.watchlist("AAA", "aaa"), stored_news=[rows.article("u", [])]
    )
    run_source(lake, news_source())
    entries = [
        rows.entry(1, n, url, "AAA gains", summary="Text")
        for n, url in enumerate("uvw")
    ]
    append_to_landing(lake.landing, "feed_entries", entries)

    counted_dfs, df_class = [], type(spark.range(0))
    original_count = df_class.count
    monkeypatch.setattr(
        df_class, "count", lambda df: counted_dfs.append(df) or original_count(df)
    )
    summary = run_source(lake, news_source())
    assert (summary.offered, summary.inserted, summary.skipped, summary.table_rows) == (
        6,
        2,
        4,
        3,
    )
    assert [df.columns for df in counted_dfs] == [["ticker_ord", "ticker_raw"]]


def test_long_backfill_counts_insert_on_first_valid_day(make_lake, monkeypatch):
    monkeypatch.setattr("tickerloom.ingest.runner._DAYS_PER_LOAD", 2)
    payloads = [
        rows.payload(day, "AAA", text, at(day)) for day, text in enumerate("?78", 2)
    ]
    lake = make_lake(watchlist=rows.watchlist("AAA"), quote_payloads=payloads)
    source = Source(
        "Sizes",
        TableSpec("sizes", "ticker string, size int", keys=("ticker",), mode="replace"),
        landed="quote_payloads",
        documents=lambda lake: lake.read("quote_payloads"),
        complete=lambda _, df: df.withColumn("size", df.payload),
    )
    daily_counts = [
        (s.inserted, s.replaced, s.table_rows) for s in apply_daily_runs(lake, source)
    ]
    assert daily_counts == [(0, 0, 0), (1, 0, 1), (0, 1, 1)]
    assert values(lake.table(source.table).read()) == [("AAA", 8)]

"""Test the raw download stream: offsets, out-of-order bars, restarts and file pruning."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from tests import rows
from tests.compare import assert_tables_equal
from tests.files import BAR_HEADER, bar_file, quote_file, write_files
from tests.rows import append_to_landing, values
from tickerloom import Lake
from tickerloom.ingest import Registry, ingest, rss_source, summaries
from tickerloom.ingest.rejects import get_rejects_spec
from tickerloom.schemas import FILINGS, NEWS, STOCKS
from tickerloom.sources.downloads import read_bar_files
from tickerloom.store.table import Table
from tickerloom.streaming.catalog import run_stream

TABLES = (STOCKS, NEWS, FILINGS)


def feed_file(fetch_id, day, url):
    path = f"feed_documents/{fetch_id}_202506{day:02}T090000_2_AAA.xml"
    return {path: f"<rss><item><title>Day {day}</title><link>{url}</link></item></rss>"}


def filing_files(day, *directories):
    report = "Report".ljust(2000)
    return {
        f"filing_files/2025-06-{day:02}/{path}/{day}.htm": report
        for path in directories
    }


@pytest.fixture
def lake(spark, tmp_path):
    append_to_landing(
        tmp_path / "landing", "watchlist", rows.watchlist("aaa", "BBB", "CCC")
    )
    append_to_landing(tmp_path / "landing", "feeds", rows.FEEDS)
    return Lake(spark, str(tmp_path / "landing"), str(tmp_path / "warehouse"))


def test_bars_are_parsed_per_row_across_csv_format_variants(
    spark, tmp_path, written_plans
):
    plain_csv = f"{BAR_HEADER}\n2025-06-01,1,2,3,4,5,0,0\n,x"
    quoted_csv = plain_csv.replace("Date", '"Date"').replace(",4,", ',"4",')
    variants = [
        quoted_csv,
        f"\ufeff{plain_csv}",
        *(plain_csv.replace("\n", eol) for eol in ("\n", "\r\n", "\r")),
    ]
    empty_csvs = [BAR_HEADER, "", "Date"]
    files = {
        f"{n}_20250602T090000_A.csv": text
        for n, text in enumerate(variants + empty_csvs)
    }
    bars_df, (_, rejected_files_df) = read_bar_files(
        spark, write_files(tmp_path, files)
    )
    assert values(bars_df, "fetch_id", "bar_time", "close_price") == [
        (n, *bar)
        for n in range(len(variants))
        for bar in [("", None), ("2025-06-01", 4)]
    ]
    assert values(rejected_files_df, "reject_reason", "raw") == [
        ("empty", "6_20250602T090000_A.csv"),
        ("missing_column", "7_20250602T090000_A.csv"),
    ]
    casts = [line for line in written_plans[-1].splitlines() if "as double" in line]
    assert casts and not any("lambdafunction" in line for line in casts)


def test_stream_output_matches_batch_after_crash_recovery(
    spark, lake, accesses, monkeypatch
):
    first_files = (
        quote_file(1, "AAA", 2, "a/")
        | quote_file(4, "CCC", 3, "a/")
        | quote_file(7, "ZZZ", 2)
    )
    # Bars arrive before the quote for fetch 2 and after it for fetch 1. ZZZ is not watchlisted.
    first_files |= (
        bar_file(2, "BBB", 3, "a/")
        | bar_file(4, "CCC", 3, "a/")
        | bar_file(7, "ZZZ", 2)
    )
    first_files |= feed_file(1, 2, "u") | filing_files(
        2, "AAA/10-K/k", "AAA/S-1/s", "ZZZ/10-K/z"
    )
    completed_dirs = ("quote_payloads/a", "price_bars/a", "filing_files/2025-06-02")
    write_files(
        lake.landing,
        first_files | {f"{directory}/_SUCCESS": "" for directory in completed_dirs},
    )
    assert values(run_stream(lake, "downloads"), "doc_key", "bars") == [
        ("AAA", 0),
        ("CCC", 1),
        ("k", None),
        ("u", None),
    ]
    assert not re.search("ZZZ|S-1|BBB", " ".join(accesses.listed() + accesses.opened()))

    second_files = bar_file(1, "AAA", 2, "b/", more="NaT,1,1,1,1,1") | {
        "price_bars/notes.txt": ""
    }
    second_files |= quote_file(2, "BBB", 3) | quote_file(3, "CCC", 2)
    second_files |= (
        feed_file(2, 3, "u") | feed_file(3, 3, "v") | filing_files(3, "AAA/8-K/e")
    )
    write_files(lake.landing, second_files)
    original_add = Table.add

    def add_and_crash(table, *args, **kwargs):
        original_add(table, *args, **kwargs)
        if table.spec == STOCKS:
            raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="gone"
    ):
        patch.setattr(Table, "add", add_and_crash)
        run_stream(lake, "downloads")
    third_files = feed_file(5, 4, "w")
    write_files(lake.landing, third_files)
    run_stream(lake, "downloads")

    pending_filenames = {
        path.rpartition("/")[2]
        for path in (*second_files, *third_files, *bar_file(2, "BBB", 3))
    }
    assert set(accesses.opened()) == pending_filenames - {"notes.txt"}
    assert not any(
        directory in path for path in accesses.listed() for directory in completed_dirs
    )
    assert values(summaries(lake, [NEWS]), "offered", "inserted") == [
        (1, 1),
        (1, 1),
        (2, 1),
    ]
    reasons = values(lake.table(get_rejects_spec(STOCKS)).read(), "reason")
    assert reasons == [("bad_date",), ("misnamed",)]
    versions = [lake.table(spec).version for spec in TABLES]
    run_stream(lake, "downloads")
    assert [lake.table(spec).version for spec in TABLES] == versions

    batch_lake = Lake.open(spark, lake.landing)
    ingest(batch_lake, ["Stock", "RSS", "SEC"], Registry().register(rss_source()))
    assert values(batch_lake.stocks(), "price_history.close") == [
        ([1],),
        ([2],),
        ([4],),
    ]
    for spec in TABLES:
        assert_tables_equal(lake.table(spec).read(), batch_lake.table(spec).read())

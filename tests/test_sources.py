"""Tests for raw download readers, the ticker configuration and the CLI."""

import json
import math
from datetime import date

import pytest

from tests import rows
from tests.compare import assert_rows_equal
from tests.files import BAR_HEADER, write_files
from tests.rows import at, values
from tickerloom import Lake
from tickerloom.cli import main
from tickerloom.ingest import Registry, ingest, rss_source
from tickerloom.ingest.imports import import_filing_tree, import_price_histories
from tickerloom.ingest.rejects import get_rejects_spec
from tickerloom.operators.filing_text import TRUNCATION_MARKER
from tickerloom.schemas import DAILY_BARS, NEWS, STOCKS
from tickerloom.sources.downloads import (
    read_bar_files,
    read_feed_files,
    read_quote_files,
)
from tickerloom.sources.filing_tree import list_filing_tree, read_filing_tree
from tickerloom.sources.tickers import read_ticker_config


def test_quote_request_metadata_is_parsed_from_filename(spark, tmp_path):
    files = {
        "1_20250602T000000_^a.b.json": '{\n"symbol": "é"\n}',
        "deep/2_20250603T003000.000000_A_B %2F+.json": "<html>",
        "notes.json": "{}",
        "3_20251399T000000_A.json": "{}",
        "4_20250602T000000_A.txt": "{}",
        "_hidden/deeper/5_20250602T000000_%61.json": "",
    }
    payloads, (misnamed,) = read_quote_files(spark, write_files(tmp_path, files))
    assert values(misnamed, "reject_reason", "raw") == [
        ("misnamed", name) for name in sorted(list(files)[2:5])
    ]
    assert values(payloads) == [
        (1, "^A.B", at(2), '{\n"symbol": "é"\n}'),
        (2, "A_B /+", at(3, 0.5), "<html>"),
        (5, "a", at(2), None),
    ]


def test_malformed_csv_values_are_read_as_null(spark, tmp_path):
    lines = "2025-06-02 00:00:00+09:00,1,2,0.5,1.5,7.9,0,0\nNaT,x,,NaN,1\n"
    folder = write_files(tmp_path, {"7_20250602T000000_AAA.csv": BAR_HEADER + lines})
    assert_rows_equal(
        values(read_bar_files(spark, folder).rows),
        [
            (
                7,
                "AAA",
                at(),
                "2025-06-02 00:00:00+09:00",
                1.0,
                2.0,
                0.5,
                1.5,
                7.9,
                0.0,
                0.0,
            ),
            (7, "AAA", at(), "NaT", None, None, math.nan, 1.0, None, None, None),
        ],
    )


def test_price_import_maps_columns_by_header_and_reports_every_file(
    make_lake, tmp_path
):
    files = {
        "1_20250602T000000_A.csv": "Date,Open,High,Low,Close,Adj Close,Volume\n"
        "2025-06-01,1,4,0.5,2,1,7000\nNaT,1,1,1,1,1,1\n\n2025-05-30,9,9,9,9,1,9",
        "2_20250602T000000_B.csv": '\ufeffvolume, Close,Note,Low,High,Open,"Date"\r\n'
        '"7.9",2,"a ""note"",\nwith a break",0.5,4,1,2025-06-01\r\n',
        "3_20250602T000000_C.csv": "Date,Open,High,Low,Close\n2025-06-01,1,4,0.5,2",
        "4_20250602T000000_D.csv": "",
        "5_20250602T000000_E.csv": BAR_HEADER,
        "F.csv": BAR_HEADER,
    }
    lake = make_lake()
    folder = write_files(tmp_path, files)
    for _ in range(2):
        report = import_price_histories(lake, folder)
    assert values(
        report, "ticker", "status", "usable_bars", "rejected_bars", "high", "volume"
    ) == [
        ("A", "loaded", 2, 1, 4, 7000),
        ("B", "loaded", 1, 0, 4, 7),
        ("C", "missing_column", 0, 0, None, None),
        ("D", "empty", 0, 0, None, None),
        ("E", "loaded", 0, 0, None, None),
    ]
    written = values(lake.table(DAILY_BARS).read(), "ticker", "close")
    assert written == [("A", 2), ("A", 9), ("B", 2)]
    reasons = values(lake.table(get_rejects_spec(DAILY_BARS)).read(), "reason")
    assert reasons == [("bad_date",), ("empty",), ("misnamed",), ("missing_column",)]


def test_ingestion_records_unusable_files_as_rejects(spark, tmp_path):
    paths = ["quote_payloads/1_20250602T000000_AAA.json", "quote_payloads/CCC.json"]
    paths += [
        "price_bars/1_20250602T000000_AAA.csv",
        "feed_documents/1_20250602T000000_1.xml",
    ]
    landing = write_files(
        tmp_path / "landing", dict.fromkeys([*paths, "feed_documents/a.xml"], "")
    )
    rows.append_to_landing(landing, "feeds", rows.FEEDS)
    rows.append_to_landing(landing, "watchlist", rows.watchlist("AAA"))
    lake = Lake(spark, landing, str(tmp_path / "warehouse"))
    ingest(lake, ["Stock", "RSS"], Registry().register(rss_source()))
    stock_rejects, news_rejects = (
        values(lake.table(get_rejects_spec(t)).read(), "reason") for t in (STOCKS, NEWS)
    )
    assert stock_rejects == [("empty",), ("misnamed",), ("unreadable",)]
    assert news_rejects == [("misnamed",), ("unreadable",)]


def test_tree_import_warns_on_truncation_and_missing_filings(
    make_lake, tmp_path, caplog
):
    filing_with_marker = rows.filing("old", "AAA", content=f"Stored{TRUNCATION_MARKER}")
    lake = make_lake(
        watchlist=rows.watchlist("AAA"), stored_filings=[filing_with_marker]
    )
    files = {"AAA/10-K/1-24-1/a.htm": "Brief", "AAA/10-K/1-25-1/a.htm": "Far too long"}
    root = write_files(
        tmp_path / "tree", {name: text.ljust(2000) for name, text in files.items()}
    )
    stored = import_filing_tree(lake, root, at(9), max_characters=5)
    assert values(stored, "accession_number", "truncated") == [
        ("1-24-1", False),
        ("1-25-1", True),
        ("old", False),
    ]
    assert caplog.messages == ["Filing 1-25-1 has 12 characters and was truncated to 5"]
    assert import_filing_tree(lake, f"{root}/AAA").count() == 3
    assert "holds no file at" in caplog.text and "yields no filing" in caplog.text


def test_feed_decoding_prefers_detected_over_declared_encoding(spark, tmp_path):
    text = '<?xml version="1.0" encoding="ISO-8859-1"?><rss>Börse</rss>'
    files = {
        "1_20250602T000000_4.xml": text.encode("latin-1"),
        "2_20250602T000000_5_a_b.rss": text.encode("utf-8"),
        "3_20250602T000000_4.xml": text.encode("utf-16"),
    }
    assert values(read_feed_files(spark, write_files(tmp_path, files)).rows) == [
        (1, 4, None, at(), text),
        (2, 5, "A_B", at(), text),
        (3, 4, None, at(), text),
    ]


def test_tree_listing_includes_hidden_and_empty_files_and_skips_invalid_paths(
    spark, tmp_path
):
    files = {
        "2025-06-02/^A/DEF 14A/x/_draft.HTM": "abc",
        "2025-06-02/^A/DEF 14A/x/empty %41.txt": "",
        "2025-06-02/^A/DEF 14A/x/deeper/a.htm": "a",
        "2025-06-02/^A/DEF 14A/shallow.htm": "a",
        "2025-06-03/stray.txt": "a",
        "2025-02-30/A/8-K/x/a.htm": "a",
    }
    filing = (date(2025, 6, 2), "^A", "DEF 14A", "x")
    assert values(list_filing_tree(spark, write_files(tmp_path, files))) == [
        (*filing, "_draft.HTM", 3),
        (*filing, "empty %41.txt", 0),
    ]


def test_missing_tree_returns_no_rows(spark, tmp_path):
    assert read_filing_tree(spark, str(tmp_path / "absent"), at()).collect() == []


def test_ticker_config_preserves_symbols_verbatim(spark, tmp_path):
    configs = {
        "full": "tickers:\n  - ON\n  - 0700\n  - on\n",
        "bare": "tickers:",
        "bad": "tickers: A",
    }
    write_files(tmp_path, configs)
    assert values(read_ticker_config(spark, tmp_path / "full")) == [
        (0, "ON"),
        (1, "0700"),
        (2, "on"),
    ]
    assert read_ticker_config(spark, tmp_path / "bare").count() == 0
    with pytest.raises(ValueError, match="list of symbols"):
        read_ticker_config(spark, tmp_path / "bad")


def test_cli_populates_all_tables_from_raw_downloads(spark, tmp_path, capsys):
    feed_xml = "<rss><item><title>Up & away</title><link>u</link></item></rss>"
    landing = write_files(
        tmp_path / "landing",
        {
            "tickers.yaml": "tickers: [aaa]",
            "quote_payloads/1_20250602T000000_AAA.json": '{"shortName": "Acme"}',
            "price_bars/1_20250602T000000_AAA.csv": BAR_HEADER
            + "2025-06-02,1,2,0.5,1.5,7,0,0",
            "feed_documents/1_20250602T000000_2_AAA.xml": feed_xml,
            "filing_files/2025-06-02/AAA/10-K/1-99-000900/a.htm": "<p>Old</p>".ljust(
                2000
            ),
            "filing_files/2025-06-02/AAA/10-K/1-01-000001/a.htm": "<p>New</p>".ljust(
                2000
            ),
        },
    )
    rows.append_to_landing(landing, "feeds", rows.FEEDS)
    lake = Lake(spark, landing, str(tmp_path / "warehouse"))
    path_args = [
        "--landing",
        landing,
        "--warehouse",
        lake.warehouse,
        "--config",
        f"{landing}/tickers.yaml",
    ]

    main(["ingest", *path_args, "--sources", "Stock", "RSS", "SEC", "--feeds", "rss"])
    summaries = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [summary["total_saved"] for summary in summaries] == [1, 1, 1]
    assert values(lake.stocks(), "company_name", "price_history.close") == [
        ("Acme", [1.5])
    ]
    assert values(lake.filings(), "content") == [("New",)]

    main(
        [
            "run",
            "ticker_dossier",
            *path_args,
            "--set",
            "headlines=1",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    dossier = spark.read.parquet(f"{tmp_path}/out")
    assert values(dossier, "headlines", "latest_annual") == [
        (["Up & away"], "1-01-000001")
    ]


def test_cli_imports_filing_tree_with_given_run_time(make_lake, tmp_path):
    lake = make_lake(watchlist=rows.watchlist("AAA"))
    root = write_files(
        tmp_path, {"sec-edgar-filings/AAA/8-K/1-25-1/a.txt": "Report".ljust(2000)}
    )
    path_args = ["--landing", lake.landing, "--warehouse", lake.warehouse]
    main(["import", "filings", root, *path_args, "--run-time", "2025-06-09"])
    assert values(lake.filings(), "content", "fetched_at") == [("Report", at(9))]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["ingest", "--sources", "Tweets"], "Unknown source"),
        (["ingest"], "holds no"),
        (["run", "price_gaps", "--set", "days=3"], "takes these settings: none"),
    ],
)
def test_cli_reports_usage_errors(spark, tmp_path, capsys, arguments, message):
    with pytest.raises(SystemExit):
        main([*arguments, "--landing", str(tmp_path), "--warehouse", str(tmp_path)])
    assert message in capsys.readouterr().err

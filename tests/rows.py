"""Builders for small test datasets. All companies, articles and filings are fictional."""

import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.schemas import LANDING_SCHEMAS

FEEDS = [
    dict(
        feed_id=1,
        feed_kind=1,
        feed_name="Front Page",
        url_template="https://f.example/all",
    ),
    dict(
        feed_id=2,
        feed_kind=0,
        feed_name="By Symbol",
        url_template="https://f.example/{ticker}",
    ),
]


def at(day: int = 2, hours: float = 0) -> datetime:
    """Return a timestamp for the given day of June 2025, offset by `hours`."""
    return datetime(2025, 6, 1) + timedelta(days=day - 1, hours=hours)


def watchlist(*tickers: str | None) -> list[dict]:
    return [dict(ticker_ord=i, ticker_raw=ticker) for i, ticker in enumerate(tickers)]


def payload(
    fetch_id: int, ticker: str, text: str | None, fetch_time: datetime | None = None
) -> dict:
    return dict(
        fetch_id=fetch_id, ticker=ticker, fetched_at=fetch_time or at(), payload=text
    )


def quote(
    fetch_id: int, ticker: str, fetch_time: datetime | None = None, **fields: Any
) -> dict:
    return payload(
        fetch_id, ticker, json.dumps({"symbol": ticker, **fields}), fetch_time
    )


def bar(
    fetch_id: int, ticker: str, day: Any, close: float | None = 10.0, **overrides: Any
) -> dict:
    prices = dict.fromkeys(
        ("open_price", "high_price", "low_price", "close_price"), close
    )
    request = dict(fetch_id=fetch_id, ticker=ticker, fetched_at=at())
    return {
        **request,
        "bar_time": f"{day} 00:00:00+09:00",
        **prices,
        "volume": 100.0,
        **overrides,
    }


def entry(
    fetch_id: int, position: int, link: str | None, title: str | None, **overrides: Any
) -> dict:
    """Build an entry for the generic feed, or for the ticker feed if `feed_ticker` is given."""
    keys = dict(
        fetch_id=fetch_id,
        entry_pos=position,
        feed_id=2 if "feed_ticker" in overrides else 1,
    )
    return {**keys, "fetched_at": at(), "link": link, "title": title, **overrides}


def document(fetch_id: int, text: str | None, **overrides: Any) -> dict:
    return {
        "fetch_id": fetch_id,
        "feed_id": 1,
        "fetched_at": at(),
        "rss_text": text,
        **overrides,
    }


def page(
    request_id: int, url: str, html: str | None = "<p>Text</p>", **overrides: Any
) -> dict:
    request = dict(request_id=request_id, url=url, fetched_at=at())
    return {**request, "http_status": 200, "html": html, **overrides}


def file(
    file_id: int, path: str, body: str | bytes = "<p>Report</p>", **overrides: Any
) -> dict:
    """Build a filing file row, padding the body with spaces to `size_bytes` (default 2,000)."""
    size = overrides.get("size_bytes", 2000)
    data = (body.encode() if isinstance(body, str) else body).ljust(size)
    listing = dict(file_id=file_id, file_path=path, fetched_at=at(), listing_seq=1)
    return {**listing, "size_bytes": len(data), "file_bytes": data, **overrides}


def stock(ticker: str, **overrides: Any) -> dict:
    defaults = dict(
        company_name=ticker, price_history=[], fetched_at=at(1), source="earlier"
    )
    return {"ticker": ticker, **defaults, **overrides}


def article(url: str, tags: Sequence[str | None], **overrides: Any) -> dict:
    defaults = dict(title="Title", published_at="", source_name="Wire")
    return {
        "url": url,
        "tickers_mentioned": list(tags),
        **defaults,
        "fetched_at": at(1),
        **overrides,
    }


def filing(accession: str, ticker: str, form: str = "10-K", **overrides: Any) -> dict:
    identifiers = dict(
        accession_number=accession, ticker=ticker, company_name=ticker, filing_type=form
    )
    defaults = dict(
        filed_date="20250501", period_of_report="20250331", content="Text", url=""
    )
    return {**identifiers, **defaults, "fetched_at": at(1), **overrides}


def make_arrow_table(rows: Sequence[dict | tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def append_to_landing(
    landing: Path | str, table_name: str, rows: Sequence[dict]
) -> None:
    """Append rows to a landing table as a new Parquet file."""
    table_dir = Path(landing, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, LANDING_SCHEMAS[table_name]),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_landing(landing: Path, **tables: Sequence[dict]) -> Path:
    for name in LANDING_SCHEMAS:
        append_to_landing(
            landing, name, tables.get(name, FEEDS if name == "feeds" else [])
        )
    return landing


def frame(spark: SparkSession, rows: Sequence[dict | tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[str], Column],
    inputs: Sequence,
    data_type: str = "string",
) -> list:
    """Evaluate a column expression on each input and return the results in input order."""
    input_df = frame(
        spark, list(enumerate(inputs)), f"n int, x {data_type}"
    ).repartition(1)
    results = input_df.select("n", expression("x").alias("y")).toArrow().sort_by("n")
    return results["y"].to_pylist()


def assert_expression_results(
    spark: SparkSession,
    expression: Callable[[str], Column],
    cases: dict,
    data_type: str = "string",
) -> None:
    """Assert that a column expression maps each key in `cases` to its expected value."""
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, list(cases), data_type),
                strict=True,
            )
        )
        == cases
    )

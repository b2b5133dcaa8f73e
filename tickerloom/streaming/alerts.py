"""Alerts on large price moves between a ticker's consecutive quotes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickerloom.execution import materialize
from tickerloom.functions.dates import run_day
from tickerloom.functions.numbers import is_positive
from tickerloom.lake import Lake
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.ordered import with_previous_values
from tickerloom.operators.quotes import extract_fundamentals
from tickerloom.schemas import TableSpec
from tickerloom.streaming.batches import Batch, day_range, process_available
from tickerloom.streaming.revisions import compute_changes, read_active_rows

PRICE_ALERTS = TableSpec(
    "price_alerts",
    """
    fetch_id bigint NOT NULL, ticker string, fetched_at timestamp_ntz, previous_price double,
    price double, price_change double, run_day date, withdrawn boolean
    """,
    keys=("fetch_id",),
    mode="replace",
    cluster_by="run_day",
)

# `current_until` is the date of the ticker's next quote. It lets a date-filtered scan find the
# quote preceding a new one, regardless of its age.
_QUOTED_PRICES = TableSpec(
    "quoted_prices",
    """
    fetch_id bigint NOT NULL, ticker string, fetched_at timestamp_ntz, price double,
    current_until date
    """,
    keys=("fetch_id",),
    mode="replace",
    cluster_by="current_until",
)

_QUOTE_COLUMNS = ("fetch_id", "ticker", "fetched_at", "price")


def update_price_alerts(
    lake: Lake, payloads: DataFrame, threshold: float = 0.05
) -> DataFrame:
    """Maintain one alert per quote that moves by at least `threshold` from the previous quote.

    Late quotes are ordered by event time, which may add or withdraw alerts. This requires the full
    price history, so it is stored in a table: per-ticker streaming state would grow without bound
    in one task. Each micro-batch reads the tables only from its earliest quote date onward.
    """

    def upsert_alerts(batch_df: DataFrame, batch: Batch) -> None:
        prices = extract_fundamentals(batch_df).withColumnRenamed(
            "current_price", "price"
        )
        new_quotes = materialize(
            prices.filter(is_positive("price")).select(*_QUOTE_COLUMNS)
        )
        first_day, _ = day_range(new_quotes, "fetched_at")
        affected_tickers = new_quotes.groupBy("ticker").agg(
            F.min("fetched_at").alias("since")
        )

        recent_quotes = (
            lake.table(_QUOTED_PRICES).read().filter(col("current_until") >= first_day)
        )
        existing_quotes = lookup_join(recent_quotes, affected_tickers, "ticker").filter(
            "current_until >= date(since)"
        )
        quotes = (
            existing_quotes.select(*_QUOTE_COLUMNS)
            .union(new_quotes)
            .dropDuplicates(["fetch_id"])
        )
        quotes_with_previous = materialize(
            with_previous_values(
                quotes, ["ticker"], ["fetched_at", "fetch_id"], _QUOTE_COLUMNS
            )
        )
        batch.add_to(lake, _QUOTED_PRICES, _with_current_until(quotes_with_previous))

        active_alerts = read_active_rows(lake, PRICE_ALERTS).filter(
            col("run_day") >= first_day
        )
        existing_alerts, updated_alerts = (
            lookup_join(alerts, affected_tickers, "ticker").filter(
                "fetched_at >= since"
            )
            for alerts in (
                active_alerts,
                _find_large_moves(quotes_with_previous, threshold),
            )
        )
        batch.add_to(
            lake,
            PRICE_ALERTS,
            compute_changes(existing_alerts, updated_alerts, PRICE_ALERTS),
        )

    process_available(lake, PRICE_ALERTS.name, payloads, upsert_alerts)
    return read_active_rows(lake, PRICE_ALERTS).drop("run_day")


def _with_current_until(quotes_with_previous: DataFrame) -> DataFrame:
    superseded = quotes_with_previous.dropna(subset="previous").select(
        "previous.*", run_day()
    )
    end_dates = superseded.union(
        quotes_with_previous.select(*_QUOTE_COLUMNS, lit(date.max))
    )
    return end_dates.groupBy(*_QUOTE_COLUMNS).agg(
        F.min("run_day").alias("current_until")
    )


def _find_large_moves(quotes_with_previous: DataFrame, threshold: float) -> DataFrame:
    moves = quotes_with_previous.withColumn("run_day", run_day()).selectExpr(
        "*",
        "previous.price AS previous_price",
        "price / previous.price - 1 AS price_change",
    )
    return moves.filter(F.abs("price_change") >= threshold)

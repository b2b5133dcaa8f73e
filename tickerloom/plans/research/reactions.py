"""Price reactions and news coverage around each article and filing.

These are range joins on ticker and date. Each date range is exploded into individual days to get
an equi-join on ticker and day, which avoids joining a hot ticker against its entire history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    date_add,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
)

from tickerloom.execution import materialize
from tickerloom.functions.dates import parse_compact_date
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators import bars
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.mentions import mentions, with_published_time
from tickerloom.operators.watchlist import filter_to_watchlist

_FILING_DAY_KEY = ["ticker", "filed_on"]


def news_price_reaction(
    spark: SparkSession, data: LakeLike, reach_days: int = 7
) -> DataFrame:
    """Join each article to the price reaction of every watchlist ticker it mentions.

    The reaction is the return from the last close before the article date to the first close on or
    after it. Both closes must be within `reach_days` of that date.
    """
    lake = Lake.open(spark, data)
    nearest_closes = _nearest_closes_by_day(
        bars.select_valid_closes(lake.read("price_bars")), reach_days
    )
    articles = filter_to_watchlist(
        mentions(with_published_time(lake.news())), lake.symbols()
    )
    return lookup_join(
        articles, nearest_closes, ["ticker", "news_day"], "left"
    ).selectExpr(
        "url", *nearest_closes.columns, "close_after / close_before - 1 AS reaction"
    )


def filing_price_reaction(
    spark: SparkSession, data: LakeLike, trading_days: int = 3, reach_days: int = 10
) -> DataFrame:
    """Sum raw and abnormal returns over the first `trading_days` on or after each filing date.

    `abnormal_return` is the stock's return minus the mean return of all tickers. `event_days`
    counts the trading days found within `reach_days`. Filings without a valid filed date are
    excluded.
    """
    lake = Lake.open(spark, data)
    filings = _read_dated_filings(lake)
    returns = bars.with_market_return(
        materialize(bars.returns(lake.read("price_bars")))
    )
    return_struct = expr(
        "struct(trade_date, daily_return AS own, daily_return - market_return AS excess)"
    )
    event_returns = (
        _explode_filing_window(filings, 0, reach_days, "trade_date")
        .join(returns, ["ticker", "trade_date"])
        .groupBy(_FILING_DAY_KEY)
        .agg(
            F.slice(sort_array(collect_list(return_struct)), 1, trading_days).alias(
                "days"
            )
        )
    )
    return lookup_join(filings, event_returns, _FILING_DAY_KEY, "left").selectExpr(
        *filings.columns,
        "coalesce(array_size(days), 0) AS event_days",
        "aggregate(days.own, 0D, (total, r) -> total + r) AS stock_return",
        "aggregate(days.excess, 0D, (total, r) -> total + r) AS abnormal_return",
    )


def filing_news_window(
    spark: SparkSession, data: LakeLike, reach_days: int = 3
) -> DataFrame:
    """Count the articles shortly before and after each filing, and find the first one after it.

    Articles on the filing date count as after. Heavy coverage before a filing suggests that the
    information was already public.
    """
    lake = Lake.open(spark, data)
    filings = _read_dated_filings(lake)
    daily_coverage = (
        mentions(with_published_time(lake.news()))
        .groupBy("news_day", "ticker")
        .agg(
            count("*").alias("articles"),
            F.min(struct("published_ts", "url")).alias("first"),
        )
    )
    coverage = (
        _explode_filing_window(filings, -reach_days, reach_days, "news_day")
        .join(daily_coverage, ["news_day", "ticker"])
        .groupBy(_FILING_DAY_KEY)
        .agg(
            expr("sum(articles) FILTER (WHERE news_day < filed_on) AS articles_before"),
            expr("sum(articles) FILTER (WHERE news_day >= filed_on) AS articles_after"),
            expr("(min(first) FILTER (WHERE news_day >= filed_on)).url AS first_url"),
        )
    )
    joined = lookup_join(filings, coverage, _FILING_DAY_KEY, "left")
    return joined.select("accession_number", *coverage.columns).fillna(0)


def _read_dated_filings(lake: Lake) -> DataFrame:
    filed_on = parse_compact_date("filed_date").alias("filed_on")
    filings = lake.filings().select(
        "accession_number", "ticker", "filing_type", filed_on
    )
    return filings.filter("filed_on IS NOT NULL")


def _explode_filing_window(
    filings: DataFrame, start: int, end: int, date_col: str
) -> DataFrame:
    """Explode each distinct ticker and filing date over the day offsets `start` through `end`."""
    return (
        filings.select(_FILING_DAY_KEY)
        .distinct()
        .withColumn("offset", explode(sequence(lit(start), lit(end))))
        .select(*_FILING_DAY_KEY, date_add("filed_on", "offset").alias(date_col))
    )


def _nearest_closes_by_day(closes: DataFrame, tolerance_days: int) -> DataFrame:
    """Return one row per ticker and calendar day with a close within `tolerance_days` either side.

    Each close generates rows for the days on which it is the next close. It also generates rows
    for the days after it on which the following close is outside the tolerance.
    """
    ticker_window = bars.ticker_date_window()
    adjacent_closes = closes.withColumn("day", unix_date("trade_date")).withColumns(
        {
            "day_before": lag("day").over(ticker_window),
            "day_after": lead("day").over(ticker_window),
            "last_close": lag("close").over(ticker_window),
        }
    )
    start_day = f"greatest(day - {tolerance_days:d}, day_before + 1)"
    end_day = f"greatest(day, least(day + {tolerance_days:d}, day_after - {tolerance_days:d} - 1))"
    previous_close = f"if(asked - day_before <= {tolerance_days:d}, last_close, NULL)"
    return adjacent_closes.selectExpr(
        "*", f"explode(sequence({start_day}, {end_day})) AS asked"
    ).selectExpr(
        "ticker",
        "date_from_unix_date(asked) AS news_day",
        f"if(asked > day, close, {previous_close}) AS close_before",
        "if(asked <= day, close, NULL) AS close_after",
        "if(asked <= day, trade_date, NULL) AS reaction_date",
    )

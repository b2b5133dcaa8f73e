"""Within-sector stock comparisons. A sector may be too large for a single Spark task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnotnull

from tickerloom.execution import materialize
from tickerloom.functions.numbers import finite_or_null, is_finite, is_positive
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.ordered import compute_exact_medians, compute_value_ranks
from tickerloom.operators.sectors import BUY_RATINGS, UNKNOWN


def sector_valuation(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Aggregate size, valuation and analyst ratings by industry, by sector and overall.

    `level` identifies the aggregation level. The median P/E is exact and excludes loss-making
    companies. The denominator of `buy_share` is all stocks in the group, including unrated ones.
    """
    group_cols = ["level", "sector", "industry"]
    levels = "'industry', sector, industry, 'sector', sector, '', 'all', '', ''"
    stocks = (
        Lake.open(spark, data)
        .stocks()
        .fillna(UNKNOWN, ["sector", "industry"])
        .selectExpr(
            f"stack(3, {levels}) AS ({', '.join(group_cols)})",
            "* EXCEPT (sector, industry)",
        )
    )
    totals = stocks.groupBy(group_cols).agg(
        count("*").alias("stocks"),
        F.sum(finite_or_null("market_cap")).alias("total_market_cap"),
        avg(finite_or_null("profit_margins")).alias("mean_margin"),
        count_if(col("recommendation").isin(*BUY_RATINGS)).alias("buys"),
    )
    medians = compute_exact_medians(
        stocks.filter(is_positive("trailing_pe")), group_cols, "trailing_pe"
    )
    return totals.join(medians, group_cols, "left").selectExpr(
        *group_cols,
        "stocks",
        "total_market_cap",
        "median AS median_pe",
        "mean_margin",
        "buys / stocks AS buy_share",
    )


def peer_ranking(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Rank stocks by how many sector peers they outperform on value, growth and quality.

    A stock wins a pairwise comparison with a lower P/E, faster revenue growth or a higher return on
    equity. Stocks missing any of the three measures are excluded. `score` is the fraction of
    comparisons won. Tied scores get the same `sector_rank`.
    """
    stocks = Lake.open(spark, data).stocks()
    eligible = stocks.filter(
        isnotnull("sector")
        & is_positive("trailing_pe")
        & is_finite("revenue_growth")
        & is_finite("return_on_equity")
    )
    # Unpivot to rank all three measures in one pass. Negate P/E so that higher is always better.
    measures = (
        "'value', -trailing_pe, 'growth', revenue_growth, 'quality', return_on_equity"
    )
    unpivoted = eligible.selectExpr(
        "ticker", "sector", f"stack(3, {measures}) AS (measure, mark)"
    )
    measure_ranks = compute_value_ranks(unpivoted, ["sector", "measure"], "mark")
    wins = materialize(
        lookup_join(unpivoted, measure_ranks, ["sector", "measure", "mark"])
        .groupBy("ticker", "sector")
        .agg(
            expr("max(below + ties + above) - 1 AS peers"),
            *(
                expr(
                    f"max(below) FILTER (WHERE measure = '{measure}') AS {measure}_wins"
                )
                for measure in ("value", "growth", "quality")
            ),
            F.sum("below").alias("wins"),
        )
    )
    return lookup_join(
        wins, compute_value_ranks(wins, ["sector"], "wins"), ["sector", "wins"]
    ).selectExpr(
        *wins.drop("wins").columns,
        "try_divide(wins, 3 * peers) AS score",
        "above + 1 AS sector_rank",
    )

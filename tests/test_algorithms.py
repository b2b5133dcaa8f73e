"""Test the ordered, rolling, graph and sketch operators against brute-force results."""

import itertools
import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import rows
from tests.compare import assert_rows_equal, run_sql
from tests.plans import get_query_plan, find_column_shuffles
from tests.rows import frame, values
from tickerloom.execution import next_pass
from tickerloom.operators import graph, ordered, rolling
from tickerloom.operators.correlation import find_correlated_pairs, hashing_shape
from tickerloom.plans.catalog import prepend_ctes
from tickerloom.plans.news.feed_quality import approx_distinct_articles
from tickerloom.plans.news.network import (
    co_mention_groups,
    co_mention_rank,
    ticker_co_mentions,
)
from tickerloom.plans.news.summaries import approx_frequent_symbols, approx_seen_urls
from tickerloom.plans.prices.measures import approx_turnover_quantiles


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that a hot key spans multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(5)
    keys = ["hot"] * 12 + ["a", "b", "z"]
    return [("lone", 0, 1.0)] + [
        (rng.choice(keys), n, rng.choice([None, 1.0, 1.0, float(n % 37)]))
        for n in range(400)
    ]


def test_runs_are_numbered_across_partition_boundaries(spark, many_blocks, skewed_rows):
    expected = []
    previous_by_key = {}
    run_counts = Counter()
    for key, n, value in skewed_rows:
        run_counts[key] += previous_by_key.get(key) != (value,)
        expected.append((key, n, previous_by_key.get(key), run_counts[key]))
        previous_by_key[key] = (value,)
    input_df = frame(spark, skewed_rows, "key string, n int, value double")
    actual = ordered.with_run_number(input_df, ["key"], ["n"], ["value"]).collect()
    assert_rows_equal(
        [(r.key, r.n, r.previous and tuple(r.previous), r.run) for r in actual],
        expected,
    )


def test_ranks_and_medians_are_exact_across_partitions(spark, many_blocks, skewed_rows):
    input_rows = [*skewed_rows, ("even", 0, 1.0), ("even", 1, 4.0)]
    groups = {
        k: [v for key, _, v in input_rows if key == k and v is not None]
        for k, _, _ in input_rows
    }
    input_df = frame(spark, input_rows, "key string, n int, value double")
    assert_rows_equal(
        values(ordered.compute_value_ranks(input_df, ["key"], "value")),
        [
            (
                key,
                value,
                sum(v < value for v in group),
                ties,
                sum(v > value for v in group),
            )
            for key, group in groups.items()
            for value, ties in Counter(group).items()
        ],
    )
    medians = dict(values(ordered.compute_exact_medians(input_df, ["key"], "value")))
    assert medians == {key: statistics.median(group) for key, group in groups.items()}


def test_rolling_windows_match_brute_force(spark):
    rng = random.Random(2)
    days = [
        date(1969, 6, 1) + timedelta(n) for n in sorted(rng.sample(range(900), 260))
    ]
    closes = [1e200 if n == 9 else rng.uniform(1, 9) for n in range(len(days))]
    expected = []
    for n, day in enumerate(days):
        means = [
            statistics.mean(closes[n + 1 - k : n + 1]) if n + 1 >= k else None
            for k in (7, 123)
        ]
        window = [
            close
            for d, close in zip(days, closes, strict=True)
            if 0 <= (day - d).days < 11
        ]
        expected.append(("A", day, closes[n], *means, max(window), min(window)))
    prices_df = frame(
        spark,
        [row[:3] for row in expected],
        "ticker string, trade_date date, close double",
    )
    averages_df = rolling.with_moving_averages(prices_df, [7, 123])
    assert_rows_equal(
        values(rolling.with_trailing_range(averages_df, 11, "high", "low")), expected
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((250, n) for n in range(200, 300)),
        (7, 7),
        (500, 500),
    ]
    nodes_df = frame(
        spark, [(n,) for n in [*range(100), *range(200, 300), 500, 600]], "n int"
    )
    components_df = graph.label_components(
        nodes_df, "n", frame(spark, edges * 2, "a int, b int")
    )
    sizes = Counter(values(components_df, "component", "component_size"))
    assert sizes == {(0, 100): 100, (200, 100): 100, (500, 1): 1, (600, 1): 1}


def test_bfs_prefers_fewest_hops_then_smallest_origin(spark):
    groups = ["am", "zmn", "np", "mp", "pq", "xy"]
    members_df = frame(
        spark, [(g, node) for g in groups for node in g], "g string, node string"
    )
    origins_df = frame(spark, [("a",), ("z",), ("alone",)], "node string")
    assert values(graph.multi_source_bfs(members_df, origins_df)) == [
        *[("a", 0, "a"), ("alone", 0, "alone"), ("m", 1, "a"), ("n", 1, "z")],
        *[("p", 2, "a"), ("q", 3, "a"), ("z", 0, "z")],
    ]


def test_page_rank_matches_linear_system_solution(spark, make_lake):
    # Path and star graphs are bipartite, the worst case for power iteration convergence.
    rng = random.Random(4)
    tickers = [f"T{n:02}" for n in range(60)]
    tag_lists = [
        *itertools.pairwise(tickers[:20]),
        *((tickers[20], ticker) for ticker in tickers[21:40]),
    ]
    tag_lists += [rng.sample(tickers[40:], 3) for _ in range(80)]
    weights = np.zeros((60, 60))
    for tags in tag_lists:
        for a, b in itertools.permutations(map(tickers.index, tags), 2):
            weights[a, b] += 1
    expected = np.linalg.solve(
        np.eye(60) - 0.85 * weights / weights.sum(0), np.full(60, 0.15 / 60)
    )

    news = [rows.article(str(n), tags) for n, tags in enumerate([*tag_lists, ["LONE"]])]
    lake = make_lake(watchlist=rows.watchlist(*tickers, "LONE"), stored_news=news)
    actual = values(co_mention_rank(spark, lake))
    assert [row[:2] for row in actual] == list(
        zip(tickers, (weights > 0).sum(0), strict=True)
    )
    assert [row[2] for row in actual] == pytest.approx(expected, rel=1e-8)


def test_page_rank_iterations_do_not_broadcast(spark, monkeypatch):
    plans = []

    def next_pass_spy(previous_df, state_df):
        state_df.collect()
        plans.append(get_query_plan(state_df))
        return next_pass(previous_df, state_df)

    monkeypatch.setattr(graph, "next_pass", next_pass_spy)
    cycle_df = frame(
        spark,
        [([n, (n + 1) % 4], 1) for n in range(4)],
        "nodes array<int>, weight long",
    )
    assert dict(values(graph.page_rank(cycle_df))) == pytest.approx(
        dict.fromkeys(range(4), 0.25)
    )
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_co_mentions_count_each_pair_once_per_long_tag_list(spark, make_lake):
    tickers = [f"T{n:03}" for n in range(150)]
    tag_lists = [tickers, tickers[::-1], tickers[60:130]]
    news = [rows.article(str(n), tags) for n, tags in enumerate(tag_lists)]
    pairs_df = ticker_co_mentions(
        spark, make_lake(watchlist=rows.watchlist(*tickers), stored_news=news)
    )
    expected = Counter(
        pair for tags in tag_lists for pair in itertools.combinations(sorted(tags), 2)
    )
    assert {(a, b): n for a, b, n, *_ in values(pairs_df)} == expected


def test_correlated_pairs_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(8)
    trends = rng.normal(size=(120, 12))
    # A third of the series share one trend, so their hash buckets exceed the tile size.
    trend_indices = np.maximum(np.arange(150) // 10 - 4, 0)
    series = trends[:, trend_indices] + 0.47 * rng.normal(size=(120, 150))
    series[rng.random(series.shape) < 0.03] = np.nan
    series[:40, 0], series[:, 1:3] = np.nan, 0.1
    returns_pdf = pd.DataFrame(
        series, pd.date_range("2025-01-01", periods=120).date
    ).add_prefix("T")
    exact_correlations = returns_pdf.corr(min_periods=100).stack()
    expected = {
        (a, b): r for (a, b), r in exact_correlations.items() if a < b and r >= 0.8
    }

    input_rows = [(*key, value) for key, value in returns_pdf.stack().items()]
    returns_df = frame(
        spark, input_rows, "trade_date date, ticker string, daily_return double"
    )
    actual = values(find_correlated_pairs(returns_df, 0.8, 100, tile_size=20))
    assert len(expected) > 500
    assert len({row[:2] for row in actual}) == len(actual) >= 0.97 * len(expected)
    for a, b, overlap_days, correlation in actual:
        assert overlap_days == (returns_pdf[a] + returns_pdf[b]).count()
        assert correlation == pytest.approx(expected[a, b], abs=1e-12)


def test_finds_correlated_pairs_across_long_and_short_histories(spark):
    rng = np.random.default_rng(9)
    series = np.repeat(rng.normal(size=(1250, 20)), 10, 1)
    series += 0.48 * rng.normal(size=series.shape)
    for n in range(1, 200, 2):
        start = 50 * (n // 10)
        series[:start, n] = series[start + 210 :, n] = np.nan
    returns_pdf = pd.DataFrame(
        series, pd.date_range("2020-01-01", periods=1250).date
    ).add_prefix("T")
    exact_correlations = returns_pdf.corr(min_periods=200).stack()
    expected = {
        (a, b) for (a, b), r in exact_correlations.items() if a < b and r >= 0.8
    }

    input_rows = [(*key, value) for key, value in returns_pdf.stack().items()]
    returns_df = frame(
        spark, input_rows, "trade_date date, ticker string, daily_return double"
    )
    with pytest.MonkeyPatch.context() as patch:
        lsh_params = hashing_shape(100_000, 0.8, 125)
        patch.setattr(
            "tickerloom.operators.correlation.hashing_shape", lambda *_: lsh_params
        )
        actual = set(
            values(find_correlated_pairs(returns_df, 0.8, 200), "ticker_a", "ticker_b")
        )
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 500


def test_co_mention_groups_use_pairs_from_repeated_and_unique_tag_sets(
    spark, make_lake
):
    tag_lists = ["ABC", "CBA", "CDX", "CDY", "EF", "FG", "EG", "HIJ", "HI"]
    news = [rows.article(str(n), tags) for n, tags in enumerate(tag_lists)]
    lake = make_lake(watchlist=rows.watchlist(*"ABCDEFGHIJXY"), stored_news=news)
    groups = values(co_mention_groups(spark, lake), "ticker", "group_id")
    assert "".join(group for _, group in groups) == "AAAAEFGHHJXY"


def test_finds_all_correlated_pairs_for_thinly_traded_tickers(spark):
    rng = np.random.default_rng(4)
    series = np.repeat(rng.normal(size=(2200, 10)), 6, 1) + 0.45 * rng.normal(
        size=(2200, 60)
    )
    trade_intervals = [1, 1, 1, 5, 10, 10] * 10
    series[np.arange(2200)[:, None] % trade_intervals > 0] = np.nan
    returns_pdf = pd.DataFrame(
        series, pd.date_range("2019-01-01", periods=2200).date
    ).add_prefix("T")
    exact_correlations = returns_pdf.corr(min_periods=200).stack()
    expected = {
        (a, b) for (a, b), r in exact_correlations.items() if a < b and r >= 0.8
    }
    sparse_pairs = {
        pair for pair in expected if any(returns_pdf[ticker].hasnans for ticker in pair)
    }

    input_rows = [(*key, value) for key, value in returns_pdf.stack().items()]
    returns_df = frame(
        spark, input_rows, "trade_date date, ticker string, daily_return double"
    )
    actual = values(
        find_correlated_pairs(returns_df, 0.8, 200, tile_size=40),
        "ticker_a",
        "ticker_b",
    )
    assert len(sparse_pairs) > 100 and sparse_pairs <= set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected)


def test_common_market_factor_does_not_shuffle_series_per_pair(spark, no_broadcasts):
    rng = np.random.default_rng(11)
    series = 1.3 * rng.normal(size=(260, 1)) + rng.normal(size=(260, 200))
    series[:, 1::2] = series[:, ::2] + rng.normal(size=(260, 100))
    series[rng.random(series.shape) < 0.02] = np.nan
    # Add late listings, and extreme outliers on a day when the paired ticker has no return.
    series[:50, ::7] = np.nan
    series[100, :40:2], series[100, 1:40:2] = np.logspace(1, 20, 20), np.nan
    returns_pdf = pd.DataFrame(
        series, pd.date_range("2025-01-01", periods=260).date
    ).add_prefix("T")
    exact_correlations = returns_pdf.corr(min_periods=200).stack()
    expected = [
        (a, b, int((returns_pdf[a] + returns_pdf[b]).count()), float(r))
        for (a, b), r in exact_correlations.items()
        if a < b and r >= 0.8
    ]

    input_rows = [(*key, value) for key, value in returns_pdf.stack().dropna().items()]
    returns_df = frame(
        spark, input_rows, "trade_date date, ticker string, daily_return double"
    )
    pairs_df = find_correlated_pairs(returns_df, 0.8, 200, tile_size=40)
    assert (
        not find_column_shuffles(r"\w+", get_query_plan(pairs_df))
        and len(expected) > 50
    )
    assert_rows_equal(values(pairs_df), expected)


def test_finds_correlated_pair_with_short_overlap_in_long_history(spark):
    daily_returns = np.random.default_rng(3).normal(size=20_000)
    days = [date(1970, 1, 1) + timedelta(n - 100) for n in range(len(daily_returns))]
    input_rows = [
        ("OLD", day, value) for day, value in zip(days, daily_returns, strict=True)
    ]
    input_rows += [("NEW", day, 2 * value) for _, day, value in input_rows[-200:]]
    returns_df = frame(
        spark, input_rows, "ticker string, trade_date date, daily_return double"
    )
    assert values(find_correlated_pairs(returns_df, 0.8, 200)) == [
        ("NEW", "OLD", 200, pytest.approx(1))
    ]


def test_lsh_candidate_fraction_decreases_with_input_size():
    fractions = [
        bands / 2**bits
        for bits, bands in (hashing_shape(10**n, 0.8, 500) for n in (5, 6, 8))
    ]
    assert fractions == sorted(fractions, reverse=True) and fractions[-1] < 0.01


def test_seen_urls_filter_is_compact_and_has_no_false_negatives(spark, make_lake):
    urls_df = spark.range(200_000).selectExpr(
        "id", "concat('https://a.example/', id) AS url"
    )
    lake = make_lake().using(
        stored_news=urls_df.where("id < 100000"),
        feed_entries=urls_df.selectExpr("'' AS link", "url AS guid"),
    )
    matches_df = (
        approx_seen_urls(spark, lake).join(urls_df, "url").where("maybe_stored")
    )
    true_positives, false_positives = matches_df.selectExpr(
        "count_if(id < 100000)", "count_if(id >= 100000)"
    ).first()
    assert true_positives == 100_000 and false_positives < 300
    bytes_written = sum(
        path.stat().st_size
        for path in Path(lake.warehouse).rglob("*")
        if path.is_file()
    )
    assert bytes_written < 2.5 * 100_000


def test_finds_frequent_symbols_when_cardinality_exceeds_sketch_capacity(
    spark, make_lake
):
    tag_expr = """
        CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 600 IN (1, 2, 4) THEN 'EDGE'
             WHEN id % 300 = 5 THEN 'RARE' ELSE string(id) END
    """
    news_df = spark.range(300_000).selectExpr(
        f"array({tag_expr}, NULL, {tag_expr}) AS tickers_mentioned"
    )
    actual = dict(
        values(approx_frequent_symbols(spark, make_lake().using(stored_news=news_df)))
    )
    assert actual == pytest.approx({"HOT": 100_000, "EDGE": 1500}, abs=150)


def test_distinct_articles_per_day_and_trailing_week(spark, make_lake):
    days = (1, 2, 7, 8, 20)
    entries_df = (
        spark.range(30_000)
        .selectExpr("id", f"explode(array{days * 2}) AS day")
        .selectExpr(
            "1L AS feed_id",
            "string(id + 10000 * day) AS link",
            "string(NULL) AS guid",
            "make_timestamp_ntz(2025, 6, day, 23, 59, 0) AS fetched_at",
        )
    )
    actual = approx_distinct_articles(
        spark, make_lake().using(feed_entries=entries_df)
    ).collect()
    assert {r.run_day.day: r.day_urls for r in actual} == pytest.approx(
        dict.fromkeys(days, 30_000), rel=0.03
    )
    expected_weekly = {1: 30_000, 2: 40_000, 7: 70_000, 8: 70_000, 20: 30_000}
    assert {r.run_day.day: r.week_urls for r in actual} == pytest.approx(
        expected_weekly, rel=0.03
    )


def test_turnover_quantiles_are_within_rank_error_bounds(spark, sample):
    reference_sql = """
        SELECT coalesce(sector, 'unknown') AS sector,
               date_trunc('month', trade_date)::DATE AS month,
               list_sort(list(close * volume)) AS turnovers
        FROM daily_closes LEFT JOIN stored_stocks USING (ticker) GROUP BY ALL
    """
    groups = {
        (g["sector"], g["month"]): g["turnovers"]
        for g in run_sql(sample, prepend_ctes(reference_sql)).to_pylist()
    }
    actual = values(approx_turnover_quantiles(spark, sample))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for sector, month, n, *estimates in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = max(math.floor((q - 0.002) * n), 1)
            high = min(math.ceil((q + 0.002) * n), n)
            assert (
                groups[sector, month][low - 1]
                <= estimate
                <= groups[sector, month][high - 1]
            )

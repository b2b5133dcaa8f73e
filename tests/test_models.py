"""Test ML jobs: holdout performance, data leakage and insufficient training data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tests import rows
from tests.compare import run_sql
from tests.rows import frame, values
from tickerloom.execution import materialize_with_metrics
from tickerloom.learning.supervised import TERM_BUCKETS, with_term_features
from tickerloom.learning.unsupervised import compute_truncated_svd
from tickerloom.plans.catalog import build_standalone_sql
from tickerloom.plans.prices.models import return_factors, volatility_forecast
from tickerloom.plans.research.models import (
    filing_topics,
    headline_tone_model,
    symbol_disambiguation,
)
from tickerloom.plans.stocks.models import (
    PEER_MEASURES,
    fundamental_peer_clusters,
    rating_from_fundamentals,
    sector_from_summary,
)


@pytest.fixture(scope="module")
def many_stocks(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def sample_returns(sample):
    return (
        run_sql(sample, build_standalone_sql("daily_returns"))
        .to_pandas()
        .sort_values("trade_date")
    )


@pytest.fixture
def used_spark(spark):
    """Return a Spark session that has already observed metrics, as it would after any ingest."""
    materialize_with_metrics(spark.range(1), total="1")
    return spark


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_sector_is_predicted_for_held_out_stocks(spark, many_stocks):
    result = sector_from_summary(spark, many_stocks).toPandas()
    labelled = result[result.sector.notna()]
    is_test = labelled.ticker.map(lambda ticker: sum(ticker.encode()) % 5 == 0)
    assert (
        (labelled.split == "test") == is_test
    ).all() and result.predicted_sector.notna().all()
    assert (labelled.sector == labelled.predicted_sector)[is_test].mean() > 0.85


def test_sector_model_ignores_case_and_test_labels(spark, make_lake):
    stocks = [
        rows.stock("B", sector="Mining", business_summary="gold ore"),
        rows.stock("C", sector="Banking", business_summary="loans"),
        rows.stock("A", sector="Held out", business_summary="GOLD"),
        rows.stock("É", business_summary="Loans!"),
        rows.stock("D", sector="Mining", business_summary=""),
    ]
    scored_df = sector_from_summary(spark, make_lake(stored_stocks=stocks)).where(
        "split != 'train'"
    )
    assert values(scored_df, "split", "predicted_sector") == [
        ("test", "Mining"),
        ("unlabelled", "Banking"),
    ]


def test_buy_rating_is_predicted_for_held_out_stocks(spark, many_stocks):
    result = rating_from_fundamentals(spark, many_stocks).toPandas()
    test_set = result[result.split == "test"]
    assert result.buy_probability.between(0, 1).all()
    assert compute_roc_auc(test_set.is_buy, test_set.buy_probability) > 0.85


def test_buy_rating_is_scored_in_session_with_observed_metrics(used_spark, make_lake):
    stocks = [
        rows.stock("B", recommendation="buy", revenue_growth=0.3),
        rows.stock("C", recommendation="sell", revenue_growth=-0.2),
        rows.stock("D", revenue_growth=0.4),
    ]
    scored_df = rating_from_fundamentals(used_spark, make_lake(stored_stocks=stocks))
    probabilities = dict(values(scored_df, "ticker", "buy_probability"))
    assert probabilities["C"] < 0.5 < probabilities["B"] < probabilities["D"]


def test_models_handle_insufficient_training_data(spark, make_lake):
    measures = dict.fromkeys(PEER_MEASURES, 0.1)
    stocks = [rows.stock(ticker, recommendation="buy", **measures) for ticker in "BCD"]
    lake = make_lake(
        stored_stocks=[*stocks, rows.stock("E", beta=math.nan, business_summary="1")]
    )
    assert (
        values(rating_from_fundamentals(spark, lake), "buy_probability") == [(0.8,)] * 4
    )
    assert values(sector_from_summary(spark, lake)) == [("E", "unlabelled", None, None)]
    clusters_df = fundamental_peer_clusters(spark, lake)
    assert values(clusters_df, "cluster_size", "distance") == [(3, 0)] * 3
    assert (
        return_factors(spark, lake).isEmpty() and filing_topics(spark, lake).isEmpty()
    )


def test_peer_clusters_converge_with_low_inertia(spark, sample):
    stocks = run_sql(
        sample, f"SELECT ticker, {', '.join(PEER_MEASURES)} FROM stored_stocks"
    )
    points = (
        stocks.to_pandas()
        .set_index("ticker")
        .replace([np.inf, -np.inf], np.nan)
        .dropna()
    )
    points = (points - points.mean()) / points.std(ddof=0)
    result = fundamental_peer_clusters(spark, sample).toPandas().set_index("ticker")
    result = result.loc[points.index]
    groups = points.groupby(result.cluster)
    centroid_dist = np.linalg.norm(points - groups.transform("mean"), axis=1)
    min_dist = np.linalg.norm(
        points.to_numpy()[:, None] - groups.mean().to_numpy(), axis=2
    ).min(1)
    assert result.distance.to_numpy() == pytest.approx(centroid_dist)
    assert (centroid_dist <= min_dist + 1e-9).mean() >= 0.97 and (
        centroid_dist**2
    ).sum() < 0.15 * points.size


def test_tone_predicts_later_price_moves(spark, sample):
    result = headline_tone_model(spark, sample).toPandas()
    test_set = result[result.split == "test"]
    assert len(test_set) > 100 and compute_roc_auc(test_set.rose, test_set.tone) > 0.7
    with_titles = result.merge(
        run_sql(sample, "SELECT url, title FROM stored_news").to_pandas()
    )
    assert (
        result.tone.between(0, 1).all()
        and (with_titles.groupby("title").tone.nunique() == 1).all()
    )


def test_tone_is_scored_in_session_with_observed_metrics(used_spark, make_lake):
    moves = {"UP": ("Shares soar", 11.0), "DOWN": ("Shares slump", 9.0)}
    news, bars = [], []
    for n, (ticker, (title, close)) in enumerate(moves.items()):
        news.append(
            rows.article(
                ticker, [ticker], title=title, published_at="2025-03-04T12:00:00"
            )
        )
        bars += [
            rows.bar(n, ticker, "2025-03-03"),
            rows.bar(n, ticker, "2025-03-04", close),
        ]
    lake = make_lake(
        watchlist=rows.watchlist(*moves), stored_news=news, price_bars=bars
    )
    tones = dict(
        values(headline_tone_model(used_spark, lake, min_headlines=1), "ticker", "tone")
    )
    assert tones["DOWN"] < 0.5 < tones["UP"]


def test_disambiguation_separates_false_tags_from_unseen_companies(spark, sample):
    result = symbol_disambiguation(spark, sample).toPandas()
    false_tags = result[result.tag.isin(["Q", "EPS", "R", "D", "I", "M", "KY", "EW"])]
    unseen_companies = result[(result.split == "test") & result.is_known]
    assert len(false_tags) > 100 and false_tags.is_company.mean() < 0.05
    assert len(unseen_companies) > 100 and unseen_companies.is_company.mean() > 0.95


def test_symbols_are_scored_in_session_with_observed_metrics(used_spark, make_lake):
    titles = ["Shares of BBB soar", "Weak EPS figures"]
    news = [rows.article(title, [], title=title) for title in titles]
    lake = make_lake(watchlist=rows.watchlist("BBB"), stored_news=news)
    scored_df = symbol_disambiguation(used_spark, lake, min_uses=1)
    assert values(scored_df, "tag", "is_company") == [("BBB", True), ("EPS", False)]


def test_volatility_forecast_beats_mean_baseline(spark, sample, sample_returns):
    is_test = sample_returns.trade_date >= sorted(set(sample_returns.trade_date))[-20]
    train, test = (
        sample_returns[m].groupby("ticker").daily_return for m in (~is_test, is_test)
    )
    expected = pd.DataFrame(
        {
            "past_volatility": train.apply(lambda r: r.tail(20).std()),
            "actual_volatility": test.std(),
        }
    )[(train.size() >= 60) & (test.size() >= 15)]
    result = (
        volatility_forecast(spark, sample).toPandas().set_index("ticker").sort_index()
    )
    pd.testing.assert_frame_equal(result[expected.columns], expected, rtol=1e-9)
    mae = (result.forecast - result.actual_volatility).abs().mean()
    assert (
        mae
        < 0.8 * (result.past_volatility.mean() - result.actual_volatility).abs().mean()
    )


def test_volatility_forecast_has_no_test_period_leakage(spark, make_lake):
    def compute_forecasts(test_noise_scale):
        rng = random.Random(6)
        bars = [
            rows.bar(
                t,
                f"T{t}",
                date(2025, 1, 1) + timedelta(n),
                50 + t * scale * rng.random(),
            )
            for t in range(6)
            for n, scale in enumerate([1] * 130 + [test_noise_scale] * 20)
        ]
        return dict(
            values(
                volatility_forecast(spark, make_lake(price_bars=bars)),
                "ticker",
                "forecast",
            )
        )

    baseline = compute_forecasts(1)
    assert len(baseline) == 6 and 0 <= baseline["T0"] < baseline["T1"] < baseline["T5"]
    assert compute_forecasts(9) == pytest.approx(baseline)


def test_return_factors_match_leading_singular_vectors(spark, sample, sample_returns):
    matrix = sample_returns.pivot(
        index="ticker", columns="trade_date", values="daily_return"
    )
    _, singular_values, components = np.linalg.svd(matrix.fillna(0).to_numpy())
    result = return_factors(spark, sample).toPandas()
    weights = result.pivot(index="factor", columns="trade_date", values="weight")[
        matrix.columns
    ]
    assert np.abs(weights.to_numpy() @ components[:3].T) == pytest.approx(
        np.eye(3), abs=1e-6
    )
    explained_shares = result.groupby("factor").explained_share.first().to_numpy()
    assert explained_shares == pytest.approx(
        singular_values[:3] ** 2 / (singular_values**2).sum()
    )


def test_truncated_svd_handles_wide_matrices_without_gram_matrix(spark):
    matrix = np.random.default_rng(1).normal(size=(100, 2500))
    matrix_df = frame(
        spark, [(list(row),) for row in matrix], "cells array<double>"
    ).coalesce(2)
    squared_singular_values, _ = compute_truncated_svd(matrix_df, 2500, 2)
    assert squared_singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:2] ** 2
    )
    squared_singular_values, components = compute_truncated_svd(
        matrix_df.limit(1), 2500, 3
    )
    assert squared_singular_values[1:] == pytest.approx(0, abs=1e-6)
    assert components @ components.T == pytest.approx(np.eye(3))


def test_term_features_keep_rare_terms(spark):
    common_terms_sql = f"transform(sequence(1, {TERM_BUCKETS + 1}), n -> string(n))"
    terms = expr(f"if(id = 0, array('rarest'), {common_terms_sql})")
    features_df = with_term_features(
        spark.range(3).withColumn("split", lit("train")), terms
    )
    assert features_df.where("id = 0").first().features.numNonzeros() == 2


def test_topics_separate_two_vocabularies(spark, make_lake):
    rng = random.Random(9)
    vocabularies = {
        stem: [stem + letter * 2 for letter in "abcdefghijklmnop"]
        for stem in ("ore", "loan")
    }
    filings = [
        rows.filing(
            f"{stem}{n}",
            stem,
            content="The board " + " ".join(rng.sample(words, 6) * 4),
        )
        for stem, words in vocabularies.items()
        for n in range(40)
    ]
    lake = make_lake(
        stored_filings=[*filings, rows.filing("blank", "blank", content="1 2 3")]
    )
    result = filing_topics(spark, lake, topics=2).toPandas()
    assert result.groupby("accession_number").weight.sum().to_numpy() == pytest.approx(
        np.ones(81)
    )
    dominant_topics = result[result.weight > 0.8]
    assert len(dominant_topics) == 80
    assert all(
        term.startswith(row.ticker)
        for row in dominant_topics.itertuples()
        for term in row.topic_terms.split()
    )

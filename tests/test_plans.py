"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest

from tests import rows
from tests.plans import get_plan_operators, get_query_plan, find_column_shuffles
from tickerloom import Lake, TableSpec
from tickerloom.execution import (
    MAX_BROADCAST_ROWS_KEY,
    hint_build_side,
    run_in_parallel,
    materialize,
    new_scratch_path,
    repartition_if_small,
    scratch_scope,
)
from tickerloom.functions.dates import run_day
from tickerloom.ingest.runner import ingest, get_landed_days
from tickerloom.operators.bars import filter_by_fetch_range
from tickerloom.operators.joins import lookup_join, prefilter_by_keys
from tickerloom.operators.merge import filter_new_rows
from tickerloom.plans.catalog import discover_jobs
from tickerloom.session import configure
from tickerloom.store.files import Folder
from tickerloom.streaming.catalog import run_stream


@pytest.fixture
def large_plan(spark, sample):
    """Yield a function that returns a job's query plan with automatic broadcast joins disabled."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    yield lambda name: get_query_plan(discover_jobs()[name](spark, sample))
    spark.conf.unset(config_key)


@pytest.mark.parametrize(
    "name",
    """
    feed_request_plan news_ticker_matches news_drop_funnel scrape_worklist rss_entries_parse
    quote_fundamentals stock_history_join filing_primary_files filing_header_fields
    watchlist_coverage ticker_co_mentions ticker_dossier news_price_reaction filing_news_window
    recent_news_per_ticker price_indicators sector_daily_returns
    """.split(),
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(large_plan, name):
    operators = " ".join(get_plan_operators(large_plan(name)))
    assert "Scan" in operators and not re.search(
        "Broadcast|Cartesian|Python|Pandas", operators
    )


@pytest.mark.parametrize(
    "name", ["news_ticker_matches", "recent_news_per_ticker", "filings_latest_n"]
)
def test_window_group_limit_is_applied_before_shuffle(large_plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", large_plan(name))


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("filing_primary_files", "file_bytes"),
        ("news_ticker_matches", "summary"),
        ("price_indicators", "open_price"),
        ("ticker_dossier", "price_history"),
        ("ticker_dossier", "content"),
    ],
)
def test_large_unused_columns_are_pruned(large_plan, name, unread):
    read_schemas = re.findall("ReadSchema: .*", large_plan(name))
    assert read_schemas and not any(unread in schema for schema in read_schemas)


def test_filters_are_pushed_down_to_scans(large_plan):
    assert "LessThan(entry_pos,50)" in large_plan("news_ticker_matches")
    assert "LessThan(http_status,400)" in large_plan("article_paragraph_text")


def test_fetch_id_range_is_pushed_down_to_price_bars_scan(spark, sample):
    fetches = spark.range(5, 8).toDF("fetch_id")
    plan = get_query_plan(
        filter_by_fetch_range(Lake.open(spark, sample).read("price_bars"), fetches)
    )
    assert "GreaterThanOrEqual(fetch_id,5), LessThanOrEqual(fetch_id,7)" in plan


def test_expensive_expressions_are_evaluated_once(large_plan):
    assert large_plan("quote_fundamentals").count("parseJson") == 1
    for name in ("filing_plain_text", "filing_noise_filter"):
        assert get_plan_operators(large_plan(name)).count("ArrowEvalPython") == 1


def test_price_indicator_partition_sizes_are_bounded(spark, sample, monkeypatch):
    monkeypatch.setattr("tickerloom.operators.bars._BARS_PER_TASK", 1000, raising=False)
    indicators = discover_jobs()["price_indicators"](spark, sample)
    partition_ids = (
        indicators.selectExpr("*", "spark_partition_id() AS task").toPandas().task
    )
    assert len(partition_ids) > 20_000 and partition_ids.value_counts().max() < 2500
    assert get_plan_operators(get_query_plan(indicators)).count("Sort") <= 6


def test_skewed_partition_is_split_when_joined_with_aggregate(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts = session.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "sha2(string(id), 256) AS text"
    )
    joined = lookup_join(facts, facts.groupBy("key").count(), "key")
    aggregated = joined.groupBy("key", "count").agg({"text": "max"})
    assert len(aggregated.collect()) == 500
    assert "skew=true" in get_query_plan(aggregated)


def test_small_batch_is_deduplicated_without_shuffling_large_table(spark):
    spec = TableSpec("large", "id bigint NOT NULL", keys=("id",))
    stored = spark.range(20_000_000)
    batch = spark.range(19_999_998, 20_000_001)
    new_rows = filter_new_rows(batch, stored, spec)
    assert [row.id for row in new_rows.collect()] == [20_000_000]
    final_plan = get_query_plan(new_rows).partition("== Initial Plan ==")[0]
    assert (
        "BroadcastHashJoin LeftSemi" in final_plan and "SortMergeJoin" not in final_plan
    )


def test_daily_runs_use_partition_pruning(spark, sample, tmp_path):
    sample_lake = Lake.open(spark, sample)
    landing = str(tmp_path / "a b%")
    entries = sample_lake.read("feed_entries").withColumn("run_day", run_day())
    entries.write.partitionBy("run_day").parquet(f"{landing}/feed_entries.parquet")
    lake = Lake(spark, landing, f"{landing}/warehouse").using(
        watchlist=sample_lake.read("watchlist"), feeds=sample_lake.read("feeds")
    )
    days = get_landed_days(entries)[:2]
    pending = lake.read("feed_entries", until=days[-1])
    assert re.search(r"PartitionFilters: .*run_day#\d+ <=", get_query_plan(pending))
    summaries = ingest(lake, ["RSS"], daily=True, until=days[-1])
    assert [summary.run_day for summary in summaries] == days
    assert repartition_if_small(lake.news(), "url").count() == lake.news().count() > 0


def test_build_side_is_broadcast_only_within_row_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_KEY, "100")
    joined = (
        session.range(5).join(hint_build_side(session.range(n)), "id")
        for n in (100, 101)
    )
    small_ops, large_ops = (get_plan_operators(get_query_plan(df)) for df in joined)
    assert (
        "BroadcastHashJoin" in small_ops
        and "ShuffledHashJoin" in large_ops
        and "Sort" not in large_ops
    )


def test_large_merge_scans_filing_bodies_once_and_applies_bloom_filter_before_shuffle(
    spark, sample, written_plans
):
    ingest(Lake.open(spark, sample), ["SEC"])
    (plan,) = (
        plan for plan in written_plans if re.search("ReadSchema: .*file_bytes", plan)
    )
    (scan,) = re.finditer("ReadSchema: .*file_bytes", plan)
    (shuffle,) = find_column_shuffles("file_bytes", plan)
    bloom_filter = re.search(r"(?i)condition ?: .*word_0#\d+L & ", plan)
    assert scan.start() < bloom_filter.start() < plan.index(shuffle)


def test_large_merge_shuffles_page_bodies_once(spark, sample, written_plans):
    ingest(Lake.open(spark, sample), ["RSS"])
    (plan,) = (plan for plan in written_plans if re.search("ReadSchema: .*html", plan))
    assert (
        len(re.findall("ReadSchema: .*html", plan))
        == len(find_column_shuffles("html", plan))
        == 1
    )
    assert "GreaterThanOrEqual(request_id" in plan


def test_bloom_filter_has_low_false_positive_rate(spark, no_broadcasts):
    filtered = prefilter_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 100), "id", 1000
    )
    assert filtered.where("id % 100 = 0").count() == 1000 and filtered.count() < 1300


@pytest.mark.parametrize(
    ("job", "filters"),
    [
        ("price_alerts", ["(current_until,2025-06-09)", "(run_day,2025-06-09)"]),
        ("entry_pages", ["(run_day,2025-06-08)"]),
        ("news_bursts", ["(last_day,2025-06-08)"]),
    ],
)
def test_micro_batch_pushes_date_filters_down_to_history_scan(
    make_lake, written_plans, job, filters
):
    lake = make_lake(watchlist=rows.watchlist("AAA"))
    for day in (2, 9):
        overrides = dict(fetched_at=rows.at(day))
        rows.append_to_landing(
            lake.landing,
            "quote_payloads",
            [rows.quote(day, "AAA", currentPrice=day) | overrides],
        )
        rows.append_to_landing(
            lake.landing,
            "feed_entries",
            [rows.entry(day, 0, "u", "Title", **overrides)],
        )
        rows.append_to_landing(
            lake.landing, "article_pages", [rows.page(day, "u", **overrides)]
        )
        rows.append_to_landing(
            lake.landing, "stored_news", [rows.article(f"u{day}", ["AAA"], **overrides)]
        )
        run_stream(lake, job)
    assert all(
        f"GreaterThanOrEqual{bound}" in "".join(written_plans) for bound in filters
    )


def test_only_scans_with_few_files_are_repartitioned(spark, sample):
    cores = spark.sparkContext.defaultParallelism
    multi_file_df = materialize(spark.range(cores, numPartitions=cores))
    assert repartition_if_small(multi_file_df, "id") is multi_file_df
    single_file_df = Lake.open(spark, sample).read("watchlist")
    assert (repartition_if_small(single_file_df, "ticker_ord") is single_file_df) == (
        cores == 1
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_scope_deletes_only_files_materialized_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_in_parallel(spark, lambda: materialize(outer_df))
        scratch_files = [Folder(spark, file) for file in scoped_df.inputFiles()]
        assert scratch_files and all(file.exists() for file in scratch_files)
    assert not any(file.exists() for file in scratch_files)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "stage")

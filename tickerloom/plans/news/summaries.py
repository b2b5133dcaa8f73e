"""Compact, approximate summaries of the news table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, spark_partition_id

from tickerloom.execution import materialize
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators import bloom
from tickerloom.operators.articles import with_url
from tickerloom.operators.mentions import mentions
from tickerloom.schemas import TableSpec

SEEN_URLS = TableSpec("seen_urls", bloom.BLOOM_SCHEMA, keys=("block",))

# Per-task sketches are merged in this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 64


def approx_frequent_symbols(
    spark: SparkSession, data: LakeLike, share: float = 0.005
) -> DataFrame:
    """Find the tags that make up at least `share` of all mentions, with estimated counts.

    The count error is less than `0.1 * share` of all mentions, so there are no false negatives and
    no tag with a frequency below `0.8 * share` is returned.
    """
    # A frequent-items sketch tracking m items has a maximum error of about 5.3 / m of its input count.
    max_items_tracked = math.ceil(60 / share)
    sketches = materialize(
        mentions(Lake.open(spark, data).news())
        .withColumn("merge_group", pmod(spark_partition_id(), _MERGE_GROUPS))
        .groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k(ticker, {max_items_tracked}, {max_items_tracked}) AS top"
            ),
            count("*").alias("n"),
        )
    )
    return (
        sketches.selectExpr("inline(top) AS (tag, estimate)")
        .groupBy("tag")
        .agg(F.sum("estimate").alias("mentions"))
        .filter(col("mentions") >= 0.9 * share * sketches.agg(F.sum("n")).scalar())
    )


def approx_seen_urls(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Write a Bloom filter of the stored URLs and check incoming URLs against it.

    The filter uses just over two bytes per URL. It has no false negatives, so a crawler can fetch
    any URL that is not in the filter without querying the news table.
    """
    lake = Lake.open(spark, data)
    stored_urls = lake.news().select("url")
    num_blocks = bloom.compute_num_blocks(stored_urls.count())
    bloom_filter = lake.table(SEEN_URLS).overwrite(
        bloom.build_filter(stored_urls, "url", num_blocks), notes={"blocks": num_blocks}
    )
    incoming_urls = with_url(lake.read("feed_entries")).select("url").distinct()
    return bloom.probe_filter(incoming_urls, "url", bloom_filter, num_blocks).toDF(
        "url", "maybe_stored"
    )

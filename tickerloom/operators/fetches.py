"""Deduplicate raw responses to one row per request."""

from pyspark.sql import DataFrame

from tickerloom.execution import repartition_if_small


def deduplicate_fetches(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `fetch_id`, repartitioning small inputs to parallelize parsing."""
    return repartition_if_small(responses.dropDuplicates(["fetch_id"]), "fetch_id")

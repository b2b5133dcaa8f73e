"""Quarantine rows rejected during ingestion."""

from functools import reduce

from pyspark.sql import DataFrame

from tickerloom.execution import materialize_with_metrics
from tickerloom.lake import Lake
from tickerloom.schemas import TableSpec
from tickerloom.store.key_index import not_stored


def get_rejects_spec(table: TableSpec) -> TableSpec:
    """Return the rejects table spec for `table`, keyed by row digest so reruns are idempotent."""
    return TableSpec(
        f"{table.name}_rejects",
        """
        digest string NOT NULL, fetch_id bigint, ticker string, fetched_at timestamp_ntz,
        reason string NOT NULL, raw string
        """,
        keys=("digest",),
    )


def quarantine_rejects(lake: Lake, table: TableSpec, *rejects: DataFrame) -> int:
    """Append new rejected rows, with their reasons and raw values, to the rejects table.

    Return the number of distinct rejects in the input, including any already stored.
    """
    if not rejects:
        return 0
    rejects_df = reduce(DataFrame.union, map(_normalize_rejects, rejects)).distinct()
    hashed_df, metrics = materialize_with_metrics(
        rejects_df.selectExpr("sha2(to_json(struct(*)), 256) AS digest", "*"), n="1"
    )
    if metrics["n"]:
        rejects_table = lake.table(get_rejects_spec(table))
        rejects_table.add(not_stored(hashed_df, rejects_table))
    return metrics["n"]


def _normalize_rejects(rows: DataFrame) -> DataFrame:
    request_column_types = {
        "fetch_id": "bigint",
        "ticker": "string",
        "fetched_at": "timestamp_ntz",
    }
    cast_exprs = (
        f"try_cast({column if column in rows.columns else 'NULL'} AS {data_type}) AS {column}"
        for column, data_type in request_column_types.items()
    )
    return rows.selectExpr(*cast_exprs, "reject_reason AS reason", "raw")

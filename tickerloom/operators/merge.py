"""Merge strategies: insert-or-skip, insert-or-replace and append.

Results are equivalent to writing the source rows one at a time in a given order. Insert-or-skip
keeps the first row for a new key and never updates it. With insert-or-replace, the last row for a
key overwrites every column, even with nulls. Rows are never deleted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from tickerloom.operators.joins import prepare_for_skew_join
from tickerloom.operators.picks import first_per_key, last_per_key
from tickerloom.schemas import TableSpec


def upsert(
    target: DataFrame, source: DataFrame, spec: TableSpec, order_by: Sequence[str] = ()
) -> DataFrame:
    """Merge `source` into `target` and return the resulting table."""
    return apply_changes(target, rows_to_write(source, target, spec, order_by), spec)


def rows_to_write(
    source: DataFrame,
    target: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str] = (),
    batch_by: Sequence[str] = (),
) -> DataFrame:
    """Return the source rows to write under the table's merge strategy.

    The `batch_by` columns split the rows into successive merges. Each batch has its own last row
    per key, whereas a key's first row is the same regardless of batching.
    """
    if not spec.keys:
        return source
    if spec.replaces:
        return last_per_key(source, [*spec.keys, *batch_by], order_by or spec.keys)
    return first_per_key(
        filter_new_rows(source, target, spec),
        spec.keys,
        [*batch_by, *order_by] or spec.keys,
    )


def apply_changes(target: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the target table with the output of `rows_to_write` applied."""
    unchanged = _anti_join_on_keys(target, changes, spec) if spec.replaces else target
    return unchanged.selectExpr(_quote_identifiers(spec.columns)).union(
        changes.selectExpr(_quote_identifiers(spec.columns))
    )


def drop_superseded_rows(
    df: DataFrame, layers: DataFrame, spec: TableSpec
) -> DataFrame:
    """Drop rows whose key appears in a higher `_layer` of `layers`.

    Only the key columns and `_layer` are read from `layers`.
    """
    latest_layers = layers.groupBy(*_quote_identifiers(spec.keys)).agg(
        F.max("_layer").alias("_last")
    )
    is_superseded = _key_match_condition(spec) & expr("_layer < _last")
    return df.join(
        _alias_keys(latest_layers, spec, "_last"), is_superseded, "left_anti"
    )


def filter_new_rows(source: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """Return source rows whose key is not in `target`. Only the target's key columns are read."""
    return _anti_join_on_keys(source, _find_existing_keys(source, target, spec), spec)


def with_new_flag(
    source: DataFrame, target: DataFrame, spec: TableSpec, flag_col: str = "is_new"
) -> DataFrame:
    """Add a boolean column `flag_col` that is true for rows whose key is not in `target`."""
    existing_keys = (
        _find_existing_keys(source, target, spec)
        .distinct()
        .withColumn(flag_col, lit(False))
    )
    flagged = source.join(
        _alias_keys(existing_keys, spec, flag_col), _key_match_condition(spec), "left"
    )
    return flagged.selectExpr(
        *_quote_identifiers(source.columns), f"coalesce({flag_col}, true) AS {flag_col}"
    )


def with_action(
    source: DataFrame, target: DataFrame, spec: TableSpec, order_by: Sequence[str]
) -> DataFrame:
    """Label each source row with its merge `action`: insert, replace or skip.

    `order_by` must be unique within each key. The inserted row is found with an aggregation rather
    than `row_number`, which would send all rows of a hot key to one task.
    """
    if not spec.keys:
        return source.withColumn("action", lit("insert"))
    sort_key = struct(*order_by)
    first_occurrences = source.groupBy(*spec.keys).agg(F.min(sort_key).alias("_first"))
    new_keys = prepare_for_skew_join(
        filter_new_rows(first_occurrences, target, spec), spec.keys[0]
    )
    inserts = _alias_keys(new_keys, spec, "_first")
    action = when(sort_key == col("_first"), "insert").otherwise(
        "replace" if spec.replaces else "skip"
    )
    return source.join(inserts, _key_match_condition(spec), "left").select(
        *source.columns, action.alias("action")
    )


def _find_existing_keys(
    source: DataFrame, target: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the target keys that also appear in `source`.

    An anti-join cannot broadcast its left side, so even a small batch would shuffle every target
    key. A semi-join can broadcast the batch, so it is used to filter the target keys first.
    """
    source_keys = _alias_keys(source, spec).distinct()
    existing_keys = target.select(*spec.keys).join(
        source_keys, _key_match_condition(spec), "left_semi"
    )
    return prepare_for_skew_join(existing_keys, spec.keys[0])


def _anti_join_on_keys(left: DataFrame, right: DataFrame, spec: TableSpec) -> DataFrame:
    return left.join(_alias_keys(right, spec), _key_match_condition(spec), "left_anti")


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in names]


def _alias_keys(df: DataFrame, spec: TableSpec, *extra_cols: str) -> DataFrame:
    return df.selectExpr(
        *(f"`{key}` AS `_other_{key}`" for key in spec.keys), *extra_cols
    )


def _key_match_condition(spec: TableSpec) -> Column:
    """Build the join condition on the key columns, using null-safe equality for nullable ones."""
    comparisons = (
        f"`{key}` {'<=>' if spec.schema[key].nullable else '='} `_other_{key}`"
        for key in spec.keys
    )
    return expr(" AND ".join(comparisons))
